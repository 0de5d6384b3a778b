"""Drop tables and partitions, and delete the files they leave orphaned.

Only the driver can access the catalog. It makes a few requests per table and one per statement, but none per
partition. The catalog deletes the files of managed tables itself, so their locations are not needed.
Joins match planned units to the catalog and assign their outcomes; the driver streams the drop statements.
"""

import math
from collections.abc import Callable, Iterator
from datetime import UTC
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelflife import files
from shelflife.functions.paths import DIRECTORY_URI_PATTERN
from shelflife.jobs.deletes import DeleteLimits, delete_locations
from shelflife.operators.prefixes import join_on_ancestor
from shelflife.operators.unions import union_by_name
from shelflife.session import (
    checkpointed,
    run_concurrently,
    new_temp_dir_uri,
    create_local_df,
    materialize_with_metric,
)
from shelflife.sinks.audit import Audit
from shelflife.sinks.store import Store
from shelflife.sinks.tables import written
from shelflife.sources import catalog
from shelflife.sources.catalog import CATALOG_BATCH, CATALOG_ERRORS

PARTITIONS_PER_STATEMENT = 200
# Session config: a pattern for databases whose tables may share directories with dropped ones. Defaults to all.
NEIGHBOUR_DATABASES_KEY = "spark.shelflife.neighbourDatabases"

_LOCATIONS_SCHEMA = "unit string, location string"
_LISTING_SCHEMA = "table string, spec string, location string"
_INSPECTION_SCHEMA = "table string, outcome string, error_text string, is_external boolean, home string, listing string"
_FAILURES_SCHEMA = "unit string, failure string"
_REFERENCED_LOCATIONS_SCHEMA = "holder string, held string, has_partitions boolean"

# Maps each unit to its outcome and, on failure, the error message.
_Outcomes = dict[str, tuple[str, str | None]]


class _TableInspection(NamedTuple):
    """Either one ``outcome`` for all of a table's planned units, or its location and partition listing path."""

    table: str
    outcome: str | None = None
    error_text: str | None = None
    is_external: bool = False
    home: str | None = None
    listing: str | None = None


def _write_partition_listing(spark: SparkSession, table: str, is_external: bool) -> str:
    if is_external:
        spec_locations = list(catalog.partition_locations(spark, table).items())
        partitions = create_local_df(
            spark, spec_locations, "spec string, location string"
        )
    else:
        partitions = catalog.list_partition_specs(spark, table).selectExpr(
            "partition_spec AS spec", "string(NULL) AS location"
        )
    listing_dir = new_temp_dir_uri(spark, "partitions")
    partitions.withColumn("table", F.lit(table)).write.parquet(listing_dir)
    return listing_dir


def _inspect_table(spark: SparkSession, planned: Row) -> _TableInspection:
    """Inspect a table just before the drop. Its units fail on a catalog error and are skipped if it was recreated."""
    table = planned.table
    try:
        if not spark.catalog.tableExists(catalog.quote_name(table)):
            return _TableInspection(table, "MISSING")
        info = catalog.describe_table(spark, table)
        if planned.goes_whole and not (
            info.created_at and info.created_at < planned.cutoff_time.astimezone(UTC)
        ):
            return _TableInspection(table, "REWRITTEN")
        is_external = info.table_type != "MANAGED"
        listing_dir = (
            _write_partition_listing(spark, table, is_external)
            if planned.loses_partitions
            else None
        )
    except CATALOG_ERRORS as error:
        return _TableInspection(table, "FAILED", str(error))
    return _TableInspection(
        table, is_external=is_external, home=info.location, listing=listing_dir
    )


def _match_plan_to_catalog(
    planned: DataFrame, inspections: list[_TableInspection]
) -> DataFrame:
    """Join planned units to their catalog metadata. Units still to be dropped have a null ``outcome``."""
    spark = planned.sparkSession
    listing_dirs = [
        inspection.listing for inspection in inspections if inspection.listing
    ]
    reader = spark.read.schema(_LISTING_SCHEMA)
    partitions = (
        reader.parquet(*listing_dirs)
        if listing_dirs
        else create_local_df(spark, [], _LISTING_SCHEMA)
    )
    return (
        planned.select("unit", "table")
        .distinct()
        .join(
            create_local_df(spark, inspections, _INSPECTION_SCHEMA).drop("listing"),
            "table",
        )
        .join(
            partitions.selectExpr(
                "concat(table, '/', spec) AS unit", "spec", "location"
            ),
            "unit",
            "left",
        )
        .withColumn("location", F.expr("if(unit = table, home, location)"))
        .withColumn(
            "outcome",
            F.expr(
                "coalesce(outcome, if(unit != table AND spec IS NULL, 'MISSING', NULL))"
            ),
        )
    )


def _try_drop(drop: Callable[[], None], units: list[str]) -> _Outcomes:
    try:
        drop()
    except CATALOG_ERRORS as error:
        return dict.fromkeys(units, ("FAILED", str(error)))
    return dict.fromkeys(units, ("DELETED", None))


def _drop_partitions(
    spark: SparkSession, store: Store, table: str, specs: list[str]
) -> _Outcomes:
    """Drop partitions in one statement. On failure, bisect the batch to isolate the failing partitions."""
    outcomes = _try_drop(
        partial(store.drop_partitions, spark, table, specs),
        [f"{table}/{spec}" for spec in specs],
    )
    if len(specs) == 1 or ("DELETED", None) in outcomes.values():
        return outcomes
    middle = len(specs) // 2
    return _drop_partitions(spark, store, table, specs[:middle]) | _drop_partitions(
        spark, store, table, specs[middle:]
    )


def _iter_partition_drops(
    store: Store, to_drop: DataFrame, n_partitions: int
) -> Iterator[Callable[[], _Outcomes]]:
    """Yield one callable per drop statement, fetching partition specs in batches even within a single table."""
    if not n_partitions:
        return
    specs = to_drop.filter("spec IS NOT NULL").select("table", "spec")
    batches = specs.repartitionByRange(
        math.ceil(n_partitions / CATALOG_BATCH), "table", "spec"
    )
    for table, rows in groupby(
        batches.sortWithinPartitions("table", "spec").toLocalIterator(),
        itemgetter("table"),
    ):
        while statement_specs := [
            row.spec for row in islice(rows, PARTITIONS_PER_STATEMENT)
        ]:
            yield partial(
                _drop_partitions, to_drop.sparkSession, store, table, statement_specs
            )


def _execute_drop_phases(
    spark: SparkSession, *phases: Iterator[Callable[[], _Outcomes]]
) -> DataFrame:
    """Run the drop statements one phase at a time. Return each failed unit with its ``failure`` message."""
    failures = [create_local_df(spark, [], _FAILURES_SCHEMA)]
    for statements in phases:
        while batch := list(
            islice(statements, math.ceil(CATALOG_BATCH / PARTITIONS_PER_STATEMENT))
        ):
            results = (
                item
                for outcomes in run_concurrently(spark, batch)
                for item in outcomes.items()
            )
            if failed := [
                (unit, error)
                for unit, (outcome, error) in results
                if outcome == "FAILED"
            ]:
                failures.append(
                    written(create_local_df(spark, failed, _FAILURES_SCHEMA))
                )
    return union_by_name(*failures)


def drop_catalog_entries(units: DataFrame, store: Store, audit: Audit) -> DataFrame:
    """Drop a batch of tables and partitions, and return them with ``outcome`` and ``error_text``.

    ``location`` is set only for units that left orphaned files. Locations are journaled in the run's state before
    the drop, so an interrupted run can still find the files when it resumes.
    """
    spark = units.sparkSession
    journal_path = f"{audit.state_dir}/locations/{audit.run_id}"
    units = units.drop("location")
    planned = units.selectExpr(
        "unit", "substring_index(unit, '/', 1) AS table", "cutoff_time"
    )
    tables = (
        planned.groupBy("table")
        .agg(
            F.expr("bool_or(unit = table) AS goes_whole"),
            F.expr("bool_or(unit != table) AS loses_partitions"),
            F.expr("max(if(unit = table, cutoff_time, NULL)) AS cutoff_time"),
        )
        .collect()
    )
    inspections = run_concurrently(
        spark, [partial(_inspect_table, spark, row) for row in tables]
    )
    matched, n_partitions = materialize_with_metric(
        _match_plan_to_catalog(planned, inspections), "count(spec)", written
    )
    to_drop = matched.filter("outcome IS NULL")
    if any(inspection.is_external for inspection in inspections):
        to_drop.filter("is_external").selectExpr(
            "unit", "location", "now() AS seen_at"
        ).write.parquet(journal_path, "append")
    tables_to_drop = [
        row.table
        for row, inspection in zip(tables, inspections)
        if row.goes_whole and not inspection.outcome
    ]
    failures = _execute_drop_phases(
        spark,
        _iter_partition_drops(store, to_drop, n_partitions),
        (
            partial(_try_drop, partial(store.drop_table, spark, table), [table])
            for table in tables_to_drop
        ),
    )
    outcomes = matched.join(failures, "unit", "left").selectExpr(
        "unit",
        "coalesce(outcome, if(failure IS NULL, 'DELETED', 'FAILED')) AS outcome",
        "coalesce(error_text, failure) AS error_text",
    )
    dropped = units.join(outcomes, "unit")
    if not files.exists(spark, journal_path):
        return checkpointed(dropped).selectExpr("*", "string(NULL) AS location")
    journal = spark.read.schema(f"{_LOCATIONS_SCHEMA}, seen_at timestamp").parquet(
        journal_path
    )
    has_files = F.col("outcome").isin("DELETED", "MISSING") & F.col("location").rlike(
        DIRECTORY_URI_PATTERN
    )
    latest_locations = journal.groupBy("unit").agg(
        F.expr("max_by(location, seen_at) AS location")
    )
    with_locations = dropped.join(latest_locations, "unit", "left").withColumn(
        "location", F.when(has_files, F.col("location"))
    )
    return checkpointed(with_locations)


def _list_referenced_locations(spark: SparkSession) -> DataFrame:
    """List the location (``held``) of each current table and partition, flushing to storage in batches of tables."""
    temp_dir, rows = new_temp_dir_uri(spark, "catalog"), []

    def flush_rows() -> None:
        create_local_df(spark, rows, _REFERENCED_LOCATIONS_SCHEMA).write.parquet(
            temp_dir, "append"
        )
        rows.clear()

    for database in catalog.find_databases(
        spark, spark.conf.get(NEIGHBOUR_DATABASES_KEY, "*")
    ):
        for table, location, has_partitions in catalog.list_table_locations(
            spark, database
        ):
            rows.append((table, location, has_partitions))
            if has_partitions:
                partitions = catalog.partition_locations(spark, table)
                rows += [
                    (f"{table}/{spec}", uri, False) for spec, uri in partitions.items()
                ]
            if len(rows) >= CATALOG_BATCH:
                flush_rows()
    flush_rows()
    return (
        spark.read.schema(_REFERENCED_LOCATIONS_SCHEMA)
        .parquet(temp_dir)
        .filter(F.col("held").rlike(DIRECTORY_URI_PATTERN))
    )


def _find_location_conflicts(locations: DataFrame) -> DataFrame:
    """Return each ``location`` still in use by a table or partition, naming one of them as ``holder``.

    A location is in use if it equals or contains a referenced directory, or is inside the directory of a partition
    or an unpartitioned table.
    """
    referenced = _list_referenced_locations(locations.sparkSession)
    ancestor_conflicts = join_on_ancestor(
        referenced, locations, "location", "concat(held, '/')"
    )
    leaf_dirs = (
        referenced.filter("NOT has_partitions")
        .groupBy("held")
        .agg(F.expr("min(holder) AS holder"))
    )
    descendant_conflicts = join_on_ancestor(locations, leaf_dirs, "held", "location")
    return (
        union_by_name(ancestor_conflicts, descendant_conflicts)
        .groupBy("location")
        .agg(F.expr("min(holder) AS holder"))
    )


def delete_orphaned_files(
    dropped: DataFrame, store: Store, limits: DeleteLimits
) -> DataFrame:
    """Delete the locations of dropped units, and return the units with their final outcomes.

    Call this after all drops have finished, so the catalog contains only retained entries. Locations still in use
    are skipped as ``FILES_KEPT``. If the catalog can't be read, nothing is deleted and all units are marked ``FAILED``.
    """
    units = dropped.withColumnRenamed("outcome", "dropped").drop("error_text")
    try:
        conflicts = _find_location_conflicts(units.select("location").distinct())
    except CATALOG_ERRORS as error:
        return units.withColumns(
            {"outcome": F.lit("FAILED"), "error_text": F.lit(str(error))}
        )
    checked_units = checkpointed(units.join(conflicts, "location", "left"))
    delete_results = delete_locations(
        checked_units.filter("holder IS NULL"), store, limits
    )
    return union_by_name(
        delete_results.withColumn(
            "outcome", F.expr("if(outcome = 'MISSING', dropped, outcome)")
        ),
        checked_units.filter("holder IS NOT NULL").selectExpr(
            "*",
            "'FILES_KEPT' AS outcome",
            "concat('the location holds data of ', holder) AS error_text",
        ),
    )
