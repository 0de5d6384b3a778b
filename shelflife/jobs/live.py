"""Plan against live storage by listing the directories and tables targeted by policy entries at run time."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelflife import files
from shelflife.functions.paths import DIRECTORY_URI_PATTERN
from shelflife.operators.unions import union_by_name
from shelflife.plans.planner import Planner
from shelflife.plans.policies import (
    FOLDER_ROUTES,
    PARTITION_ROUTES,
    WEEK_ROUTES,
    validate_entries,
)
from shelflife.session import run_concurrently, new_temp_dir_uri, create_local_df
from shelflife.sources import catalog
from shelflife.sources.catalog import CATALOG_ERRORS
from shelflife.sources.listing import LISTING_SCHEMA, Lister, children, list_objects
from shelflife.sources.snapshot import SCHEMAS

logger = logging.getLogger(__name__)

_TABLES_SCHEMA = """table_id bigint, full_name string, db_name string, table_name string, table_type string,
    is_temporary boolean, created_at timestamp, location string"""


class PolicyEntry(NamedTuple):
    """A raw, unvalidated config entry."""

    path: str | None
    archival_cadence: str | None
    duration: str | None
    partition_col: str | None
    date_table: str | None = None
    entry_key: str = "0"
    config_name: str = ""


def _qualify_absolute_path(spark: SparkSession, path: str | None) -> str | None:
    """Prefix an absolute path with the default file system URI, leaving the path itself unchanged for validation."""
    if path and path.startswith("/"):
        return files.qualify_path(spark, "/") + path[1:]
    return path and files.normalize_uri(path)


class LiveLake:
    """The current inventory of the directories and tables targeted by validated policies.

    A target that can't be listed contributes partial or no results and is reported in ``errors``. In both cases
    less data expires than with a full listing. Calendars are read from the catalog tables named by the policies,
    unless supplied in ``dates``.
    """

    def __init__(
        self,
        spark: SparkSession,
        policies: Sequence[Row],
        dates: DataFrame | None,
        lister: Lister,
    ):
        self.spark = spark
        self._lister = lister
        self._policies = policies
        self._dates = dates
        self._catalog_errors: list[tuple[str, str]] = []
        targets = self._targets(*PARTITION_ROUTES, "AGED_TABLES")
        matches = self._ask_catalog(
            {target: partial(catalog.find_tables, spark, target) for target in targets}
        )
        self._tables = list(
            {table.full_name: table for tables in matches for table in tables}.values()
        )
        partition_targets = set(self._targets(*PARTITION_ROUTES))
        missing_tables = (
            partition_targets
            - {table.full_name for table in self._tables}
            - dict(self._catalog_errors).keys()
        )
        self._catalog_errors += [
            (target, f"there is no table {target}") for target in sorted(missing_tables)
        ]
        self._spec_folders = self._ask_catalog(
            {
                table.full_name: partial(self._store_specs, table_id, table.full_name)
                for table_id, table in enumerate(self._tables)
                if table.partitioned and table.full_name in partition_targets
            }
        )

    def _targets(self, *routes: str) -> list[str]:
        return sorted(
            {policy.target for policy in self._policies if policy.route in routes}
        )

    def _ask_catalog(self, requests: dict[str, Callable[[], Any]]) -> list:
        """Run one catalog request per target concurrently. Return the successful results and record any errors."""

        def try_request(target: str) -> Any:
            try:
                return requests[target]()
            except CATALOG_ERRORS as error:
                self._catalog_errors.append((target, str(error)))
                return None

        results = run_concurrently(
            self.spark, [partial(try_request, target) for target in requests]
        )
        return [result for result in results if result is not None]

    def _store_specs(self, table_id: int, table: str) -> str:
        """Write a table's partition specs to shared storage, so the driver never holds all tables' specs at once."""
        specs_dir = new_temp_dir_uri(self.spark, "partitions")
        catalog.list_partition_specs(self.spark, table).selectExpr(
            f"{table_id}L AS table_id", "*"
        ).write.parquet(specs_dir)
        return specs_dir

    @cached_property
    def dates(self) -> DataFrame:
        if self._dates is not None:
            return self._dates
        date_tables = {
            policy.date_table
            for policy in self._policies
            if policy.route in WEEK_ROUTES and policy.date_table
        }
        calendars = []
        for name in sorted(date_tables):
            try:
                calendars.append(catalog.read_calendar(self.spark, name))
            except CATALOG_ERRORS as error:
                logger.warning(
                    "calendar %s can't be read, so its week policies expire nothing: %s",
                    name,
                    error,
                )
        return union_by_name(
            create_local_df(self.spark, [], SCHEMAS["fiscal_dates"]), *calendars
        )

    @cached_property
    def objects(self) -> DataFrame:
        roots = [(target,) for target in self._targets(*FOLDER_ROUTES)]
        if not roots:
            return create_local_df(self.spark, [], LISTING_SCHEMA)
        return list_objects(
            create_local_df(self.spark, roots, "root string"), lister=self._lister
        )

    @cached_property
    def tables(self) -> DataFrame:
        rows = [
            (
                table_id,
                t.full_name,
                t.db_name,
                t.table_name,
                t.table_type,
                False,
                t.created_at,
                t.location,
            )
            for table_id, t in enumerate(self._tables)
        ]
        return create_local_df(self.spark, rows, _TABLES_SCHEMA)

    @cached_property
    def partitions(self) -> DataFrame:
        """The partitions without their locations, which are only needed when dropping external partitions."""
        if not self._spec_folders:
            return create_local_df(self.spark, [], SCHEMAS["catalog_partitions"])
        return self.spark.read.schema(SCHEMAS["catalog_partitions"]).parquet(
            *self._spec_folders
        )

    @cached_property
    def errors(self) -> DataFrame:
        """One ``error_text`` for each ``target`` that could not be fully listed."""
        listing_errors = (
            self.objects.filter("error_text IS NOT NULL")
            .groupBy("root")
            .agg(F.min("error_text"))
        )
        return create_local_df(
            self.spark, self._catalog_errors, "target string, error_text string"
        ).union(listing_errors)


class LivePlanner(Planner):
    """A planner for a list of entries, numbered from 0, over the data that they name. Folders may lie in any store."""

    def __init__(
        self,
        spark: SparkSession,
        entries: Sequence[PolicyEntry],
        run_time: datetime,
        dates: DataFrame | None = None,
        lister: Lister = children,
    ):
        rows = [
            (policy_id, *entry._replace(path=_qualify_absolute_path(spark, entry.path)))
            for policy_id, entry in enumerate(entries)
        ]
        schema = ", ".join(
            ["policy_id bigint", *(f"{field} string" for field in PolicyEntry._fields)]
        )
        validated = validate_entries(
            create_local_df(spark, rows, schema), DIRECTORY_URI_PATTERN
        )
        policies = validated.collect()
        routes = tuple({policy.route for policy in policies if policy.route})
        lake = LiveLake(spark, policies, dates, lister)
        super().__init__(
            create_local_df(spark, policies, validated.schema.toDDL()),
            lake,
            run_time,
            routes,
        )

    def expiries(self) -> DataFrame:
        """Return the base planner's expired units, with a null ``location`` for partitions and store roots."""
        plan = super().expiries()
        return plan.withColumn(
            "location",
            F.when(F.col("location").rlike(DIRECTORY_URI_PATTERN), F.col("location")),
        )
