"""Retention planner that evaluates all policies against the whole lake in a single set of joins."""

from copy import copy
from datetime import datetime
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.clock import EPOCH, resolve_run_time
from shelflife.operators.directories import directories, count_rows_per_directory
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import PrefixIndex
from shelflife.operators.unions import union_by_name
from shelflife.plans.cutoffs import (
    IS_EXPIRED,
    get_strictest_cutoffs,
    with_clock_cutoffs,
    with_latest_week,
    with_week_cutoffs,
)
from shelflife.plans.policies import (
    ALL_ROUTES,
    DATASET_KEY,
    DIRECTORY_ROUTES,
    PARTITION_ROUTES,
    WEEK_ROUTES,
    get_datasets,
    route_in,
    validate_entries,
)
from shelflife.plans.units import (
    get_folder_units,
    get_folder_weeks,
    get_partition_units,
    get_table_units,
)
from shelflife.session import checkpointed, run_concurrently, create_local_df
from shelflife.sinks.tables import written
from shelflife.sources.snapshot import Snapshot

PLAN_COLUMNS = ["policy_id", "unit", "route", "unit_kind", "location"]
_UNIT_SCHEMA = """route string, target string, partition_col string, unit_kind string, unit string, location string,
    week_id int, dated bigint, table_id bigint, num_rows bigint"""
# Predicate matching the rows a rule expires. A null ``since`` means there is no lower bound.
IN_BAND = "dated < cutoff AND (dated < since) IS NOT TRUE"
# Identifies a deletion scope: all objects under a location or, if ``by_age``, only those dated in [since, cutoff).
LOCATION_KEY = ["location", "by_age", "since", "cutoff"]


class Inventory(Protocol):
    """Lake metadata required by the planner, backed by either a stored snapshot or a live listing."""

    dates: DataFrame
    objects: DataFrame
    tables: DataFrame
    partitions: DataFrame


class Planner:
    """Applies validated policies to an inventory at a given run time.

    Units are discovered once per dataset and joined to policies last, so extra policies on a target are cheap.
    ``routes`` lists the routes used by the policies; parts of the inventory that none of them needs are never
    read. Policies are evaluated independently, so a unit expired by several policies appears once for each.
    """

    def __init__(
        self,
        policies: DataFrame,
        lake: Inventory,
        run_time: datetime,
        routes: tuple[str, ...] = ALL_ROUTES,
    ):
        self.policies = with_clock_cutoffs(policies, run_time)
        self.lake = lake
        self.run_time = run_time
        self.routes = routes

    @classmethod
    def of_snapshot(
        cls,
        spark: SparkSession,
        data_dir: str,
        run_time: datetime | None = None,
        routes: tuple[str, ...] = ALL_ROUTES,
    ) -> "Planner":
        """Create a planner for all policies in a snapshot, including invalid ones, or only for the given routes.

        Week-based routes derive their cutoffs from the data and do not require a run time.
        """
        week_routes_only = set(routes) <= set(WEEK_ROUTES)
        run_time = (
            EPOCH
            if week_routes_only and run_time is None
            else resolve_run_time(run_time)
        )
        lake = Snapshot(spark, data_dir)
        policies = validate_entries(lake.entries)
        if routes != ALL_ROUTES:
            policies = policies.filter(route_in(*routes))
        return cls(checkpointed(policies), lake, run_time, routes)

    def _has(self, *routes: str) -> bool:
        return any(route in self.routes for route in routes)

    @cached_property
    def directories(self) -> DataFrame:
        """Listing row counts per directory, used to discover units and to detect hot keys in listing joins."""
        return written(count_rows_per_directory(self.lake.objects))

    def _listed_under(
        self,
        listing: DataFrame,
        locations: DataFrame,
        location_col: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join each row of the full listing to its ancestor locations."""
        directory_counts = (
            self.directories
            if self._has(*DIRECTORY_ROUTES)
            else count_rows_per_directory(self.lake.objects)
        )
        return PrefixIndex(locations, location_col).above(
            listing, how=how, directories=directory_counts
        )

    def _folders(self, datasets: DataFrame) -> DataFrame:
        return get_folder_units(self.directories, datasets).selectExpr(
            *DATASET_KEY,
            "'FOLDER' AS unit_kind",
            "folder AS unit",
            "folder AS location",
            "week_id",
            "dated",
        )

    def _partitions(self, datasets: DataFrame) -> DataFrame:
        unit_expr = "concat(target, '/', partition_spec) AS unit"
        return get_partition_units(
            self.lake.tables, self.lake.partitions, datasets
        ).selectExpr(
            *DATASET_KEY,
            "'PARTITION' AS unit_kind",
            unit_expr,
            "location",
            "week_id",
            "dated",
            "table_id",
            "num_rows",
        )

    def _tables(self, datasets: DataFrame) -> DataFrame:
        return get_table_units(self.lake.tables, datasets).selectExpr(
            *DATASET_KEY,
            "'TABLE' AS unit_kind",
            "full_name AS unit",
            "location",
            "dated",
            "table_id",
        )

    @cached_property
    def units(self) -> DataFrame:
        """The directories, partitions and tables of every dataset.

        Materialized for week-based routes, where both the cutoffs and the expiry checks read them.
        """
        finders = {
            DIRECTORY_ROUTES: self._folders,
            PARTITION_ROUTES: self._partitions,
            ("AGED_TABLES",): self._tables,
        }
        spark = self.policies.sparkSession
        active_route_groups = [routes for routes in finders if self._has(*routes)]
        unit_dfs = run_concurrently(
            spark,
            [
                partial(finders[routes], get_datasets(self.policies, *routes))
                for routes in active_route_groups
            ],
        )
        units = union_by_name(create_local_df(spark, [], _UNIT_SCHEMA), *unit_dfs)
        return written(units) if self._has(*WEEK_ROUTES) else units

    @cached_property
    def cutoffs(self) -> DataFrame:
        """Every policy with its final ``status``, ``latest_week`` and ``cutoff``."""
        cutoffs = self.cutoffs_from(self.units)
        return checkpointed(cutoffs) if self._has(*WEEK_ROUTES) else cutoffs

    def narrowed(self, units: DataFrame, cutoffs: DataFrame) -> "Planner":
        """Return a copy restricted to the given ``units`` and ``cutoffs``, without recomputing any cutoff."""
        planner = copy(self)
        planner.units, planner.cutoffs, planner.policies = (
            units,
            cutoffs,
            cutoffs.select(*self.policies.columns),
        )
        return planner

    def cutoffs_alone(self) -> DataFrame:
        """Compute ``cutoffs`` for jobs that do not need units. Only looks up weeks and materializes nothing."""
        weeks = get_folder_weeks(
            directories(self.lake.objects),
            get_datasets(self.policies, "PATH_WEEK", "SCORE_FOLDERS"),
        )
        if self._has("TABLE_WEEK"):
            weeks = union_by_name(
                weeks, self._partitions(get_datasets(self.policies, "TABLE_WEEK"))
            )
        return self.cutoffs_from(weeks)

    def cutoffs_from(self, units: DataFrame) -> DataFrame:
        """Derive policy cutoffs from the ``week_id`` of the given units."""
        if not self._has(*WEEK_ROUTES):
            return self.policies.selectExpr(
                "*", "int(NULL) AS latest_week", "int(NULL) AS cutoff_week"
            )
        return with_week_cutoffs(
            with_latest_week(self.policies, units), self.lake.dates
        ).selectExpr("* EXCEPT (cutoff)", "coalesce(cutoff_week, cutoff) AS cutoff")

    def with_rules(
        self, df: DataFrame, rules: DataFrame, stored: bool = False
    ) -> DataFrame:
        """Join ``df`` to ``rules`` on the dataset key. Set ``stored`` if ``df`` is already materialized."""
        return lookup_join(df, rules, DATASET_KEY, stored=stored)

    def verdicts(self, units: DataFrame) -> DataFrame:
        """Join units to their policies and add an ``expired`` flag. Requires all units of each included dataset."""
        cutoffs = self.cutoffs_from(units).select(
            *DATASET_KEY, "policy_id", "cutoff", "cutoff_week", "cutoff_date"
        )
        return self.with_rules(units, cutoffs).selectExpr(
            "*", f"{IS_EXPIRED} AS expired"
        )

    def dropped_tables(self) -> DataFrame:
        """Return the distinct tables expired by at least one policy."""
        patterns = get_strictest_cutoffs(self.policies.filter(route_in("AGED_TABLES")))
        expired = get_table_units(self.lake.tables, patterns).filter("dated < cutoff")
        return expired.select("table_id", "full_name", "location").distinct()

    def aged_files(self) -> DataFrame:
        """Return the distinct objects of each ``AGED_FILES`` dataset, with the dataset's strictest ``cutoff``."""
        targets = get_strictest_cutoffs(
            self.policies.filter(route_in("AGED_FILES"))
        ).select("target", "cutoff")
        return (
            self._listed_under(
                self.lake.objects.select("uri", "size_bytes", "time_created"),
                targets,
                "target",
            )
            .distinct()
            .selectExpr(
                "*",
                "'AGED_FILES' AS route",
                "'' AS partition_col",
                "unix_micros(time_created) AS dated",
            )
        )

    def expired_files(self) -> DataFrame:
        """Return one row per ``AGED_FILES`` policy and distinct object older than its cutoff."""
        cutoffs = self.policies.filter(route_in("AGED_FILES")).select(
            *DATASET_KEY, "policy_id", "cutoff", "cutoff_time"
        )
        candidates = self.aged_files().filter("dated < cutoff").drop("cutoff")
        return self.with_rules(candidates, cutoffs).filter("dated < cutoff")

    def expiries(self) -> DataFrame:
        """Return the plan rows, each with the ``cutoff_week`` or ``cutoff_time`` that caused it to expire."""
        cutoff_cols = ["cutoff_week", "cutoff_time"]
        cutoffs = self.cutoffs.select(*DATASET_KEY, "policy_id", "cutoff", *cutoff_cols)
        units_with_cutoffs = self.with_rules(
            self.units, cutoffs, stored=self._has(*WEEK_ROUTES)
        )
        expired = units_with_cutoffs.filter("dated < cutoff").select(
            *PLAN_COLUMNS, *cutoff_cols
        )
        if not self._has("AGED_FILES"):
            return expired
        files = self.expired_files().selectExpr(
            "policy_id",
            "uri AS unit",
            "route",
            "'FILE' AS unit_kind",
            "uri AS location",
            "cutoff_time",
        )
        return union_by_name(expired, files)

    def plan(self) -> DataFrame:
        """Return one row per policy and expired table, partition, directory or file."""
        return self.expiries().select(*PLAN_COLUMNS)

    def places(self, rules: DataFrame, *label_cols: str) -> DataFrame:
        """Return each rule's deletion scopes (``LOCATION_KEY``) with its ``label_cols``. May contain duplicates.

        A rule has a dataset key, a ``cutoff`` and an optional ``since``, as returned by ``get_strictest_cutoffs``
        and ``build_expiry_bands``. It deletes the objects under units dated in [since, cutoff). For ``AGED_FILES``,
        the range applies to the objects themselves.
        """
        since_expr = "since" if "since" in rules.columns else "bigint(NULL) AS since"
        aged_file_datasets = get_datasets(self.policies, "AGED_FILES").selectExpr(
            "*", "target AS location", "true AS by_age"
        )
        age_bounds = [
            f"CASE WHEN by_age THEN {bound} END AS {bound}"
            for bound in ("since", "cutoff")
        ]
        bands = rules.selectExpr(*DATASET_KEY, since_expr, "cutoff", *label_cols)
        return (
            self.with_rules(
                union_by_name(self.units, aged_file_datasets),
                bands,
                stored=self._has(*WEEK_ROUTES),
            )
            .filter(f"location IS NOT NULL AND (by_age OR {IN_BAND})")
            .selectExpr(
                "location", "by_age IS NOT NULL AS by_age", *age_bounds, *label_cols
            )
        )

    def expired_places(self) -> DataFrame:
        """Return the distinct deletion scopes (``LOCATION_KEY``) across all policies."""
        return self.places(get_strictest_cutoffs(self.cutoffs)).distinct()

    def removals(
        self,
        locations: DataFrame,
        columns: list[str],
        among: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join the given listing ``columns`` to each row of ``locations`` whose deletion scope covers the object.

        Merge the rules per scope first to get one row per object and scope, regardless of how many datasets share
        that scope. ``among`` restricts the join to a materialized subset of the listing. With ``how="left"``,
        non-matching rows are kept with null ``locations`` columns; retained objects have only such rows.
        """
        objects = self.lake.objects if among is None else among
        listing = objects.selectExpr(
            *dict.fromkeys(["uri", *columns]), "unix_micros(time_created) AS dated"
        )
        if among is None:
            joined = self._listed_under(listing, locations, "location", how)
        else:
            joined = PrefixIndex(locations, "location").above(
                listing, how=how, stored=True
            )
        should_delete = F.expr(f"NOT by_age OR {IN_BAND}")
        if how == "inner":
            return joined.filter(should_delete).select(*columns, *locations.columns)
        return joined.select(
            *columns,
            *(
                F.when(should_delete, F.col(name)).alias(name)
                for name in locations.columns
            ),
        )
