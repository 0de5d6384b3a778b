"""Detection of deletes that violated a legal hold."""

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.paths import OBJECT_URI_SQL
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import BUCKET_LEVEL, PrefixIndex
from shelflife.operators.unions import union_by_name
from shelflife.plans.holds import UNIT_TABLE_EXPR, get_held_locations, get_held_tables
from shelflife.plans.planner import Inventory
from shelflife.session import checkpointed
from shelflife.sources.snapshot import Snapshot


def get_recorded_deletes(deletion_log: DataFrame, events: DataFrame) -> DataFrame:
    """Union the deletes logged by retention runs with the object store's delete events from any client."""
    logged_deletes = deletion_log.filter("outcome = 'DELETED'").selectExpr(
        "'LOG' AS source",
        "log_id AS record_id",
        "unit_kind",
        "unit",
        "logged_at AS deleted_at",
    )
    delete_events = events.filter("event_type = 'DELETE'")
    return logged_deletes.union(
        delete_events.selectExpr(
            "'EVENT'", "event_id", "'FILE'", OBJECT_URI_SQL, "event_time"
        )
    )


def find_hold_violations(
    holds: DataFrame, lake: Inventory, deletes: DataFrame
) -> DataFrame:
    """Match each hold to the deletes that affected it in ``[placed_at, released_at)``; a null time imposes no bound.

    File and folder deletes match the held locations that contain them. Folder deletes also match held locations at
    or under the folder. Table and partition deletes only match holds on their table name.
    """
    held_locations = checkpointed(get_held_locations(holds, lake))
    held_prefixes = held_locations.selectExpr(
        "*", "explode(sequence(1, size(split(place, '/')))) AS level"
    ).selectExpr("hold_id", "substring_index(place, '/', level) AS unit")
    matched_deletes = union_by_name(
        PrefixIndex(held_locations, "place", BUCKET_LEVEL).above(
            deletes.filter("unit_kind IN ('FILE', 'FOLDER')"), "unit"
        ),
        lookup_join(
            deletes.filter("unit_kind = 'FOLDER'"), held_prefixes.distinct(), ["unit"]
        ),
        lookup_join(
            deletes.selectExpr("*", UNIT_TABLE_EXPR),
            get_held_tables(holds),
            ["full_name"],
        ),
    )
    return (
        lookup_join(matched_deletes, holds.drop("path"), ["hold_id"])
        .filter("(deleted_at < placed_at OR deleted_at >= released_at) IS NOT TRUE")
        .select("hold_id", *deletes.columns)
        .distinct()
    )


def legal_hold_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every recorded delete, by a retention run or any other client, of data under a folder or table hold.

    Returns one row per hold and delete. ``source`` is ``LOG`` for a run's deletion log or ``EVENT`` for an object
    store event. A violation is still reported if the data was later recreated.
    """
    lake = Snapshot(spark, data_dir)
    deletes = get_recorded_deletes(
        lake.table("deletion_log"), lake.table("object_events")
    )
    return find_hold_violations(lake.table("legal_holds"), lake, deletes)
