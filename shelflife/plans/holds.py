"""Legal holds: orders to preserve a folder or table regardless of its retention policy."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import object_totals, sum_columns
from shelflife.functions.clock import timestamp_literal
from shelflife.functions.paths import OBJECT_URI_SQL, directory_of
from shelflife.operators.joins import Lookup, lookup_join
from shelflife.operators.prefixes import (
    BUCKET_LEVEL,
    PrefixIndex,
    join_on_ancestor,
    explode_ancestors,
)
from shelflife.operators.unions import union_by_name
from shelflife.plans.cutoffs import get_strictest_cutoffs
from shelflife.plans.manifest import (
    MANIFEST_COLUMNS,
    count_policies_per_location,
    deleting_policy_aggs,
)
from shelflife.plans.planner import Inventory, Planner
from shelflife.session import checkpointed, run_concurrently, new_temp_dir_uri
from shelflife.sinks.tables import write_table, written
from shelflife.sources.snapshot import Snapshot

# The full table name of a table or partition unit.
UNIT_TABLE_EXPR = "CASE WHEN unit_kind IN ('TABLE', 'PARTITION') THEN substring_index(unit, '/', 1) END AS full_name"
_UNIT_KEY = ["unit_kind", "unit", "unit_location"]
_UNIT_LOCATION_EXPR = "coalesce(location, '') AS unit_location"
_DIRECTORY_EXPR = f"{directory_of(OBJECT_URI_SQL)} AS directory"


def get_held_tables(holds: DataFrame) -> DataFrame:
    """Return ``hold_id`` and ``full_name`` for holds whose path has no slash. These are table names, never patterns."""
    return holds.filter("NOT contains(path, '/')").selectExpr(
        "hold_id", "lower(path) AS full_name"
    )


def get_held_locations(holds: DataFrame, inventory: Inventory) -> DataFrame:
    """Map each ``hold_id`` to every location (``place``) it covers: its folder, or its table and partition locations.

    Unlike a policy, a hold may cover a whole bucket.
    """
    tables = get_held_tables(holds).join(
        inventory.tables.select("full_name", "table_id", "stored_location"), "full_name"
    )
    partitions = lookup_join(
        inventory.partitions, tables.select("table_id", "hold_id"), ["table_id"]
    )
    return (
        union_by_name(
            holds.selectExpr("hold_id", "path AS stored_location"), tables, partitions
        )
        .selectExpr("hold_id", "trim(TRAILING '/' FROM stored_location) AS place")
        .filter("place RLIKE '^gs://[^/]'")
        .distinct()
    )


class LegalHoldPlan:
    """A retention plan with legal holds applied.

    An active hold blocks every plan row that drops its table or one of that table's partitions, or that would delete
    an object under a held location. A blocked row is excluded from the plan entirely. Blocking is resolved per
    directory, so an individual object is matched against the holds only if it is itself a unit.
    """

    def __init__(self, planner: Planner, holds: DataFrame):
        run_time_expr = timestamp_literal(planner.run_time)
        self.planner = planner
        self.holds = holds.selectExpr(
            "*",
            f"(placed_at > {run_time_expr} OR released_at <= {run_time_expr}) IS NOT TRUE AS in_force",
        )
        self._in_force = self.holds.filter("in_force")
        self._holds_at = Lookup(get_held_locations(self._in_force, planner.lake))
        self._places = PrefixIndex(
            self._holds_at.frame.select("place").distinct(), "place", BUCKET_LEVEL
        )
        self._plan = written(planner.plan()).selectExpr("*", _UNIT_LOCATION_EXPR)

    @cached_property
    def _blocks(self) -> Lookup:
        """Lookup of blocked units, with one row per unit and blocking ``hold_id``."""
        units = self._plan.select(*_UNIT_KEY)
        held_directories = self._places.above(
            self.planner.directories.select("directory"), "directory", stored=True
        )
        non_file_units = units.filter("unit_kind != 'FILE'")
        held_ancestors = explode_ancestors(
            held_directories, "unit_location", "directory"
        ).select("unit_location", "place")
        matched_locations, _ = Lookup(non_file_units.select("unit_location")).split(
            held_ancestors, ["unit_location"]
        )
        matched_units = union_by_name(
            lookup_join(
                non_file_units,
                matched_locations.distinct(),
                ["unit_location"],
                stored=True,
            ),
            self._places.above(units.filter("unit_kind = 'FILE'"), "unit", stored=True),
        )
        blocked_by_location = self._holds_at.join(matched_units.distinct(), ["place"])
        units_with_table = units.selectExpr("*", UNIT_TABLE_EXPR)
        blocked_by_table = lookup_join(
            units_with_table,
            get_held_tables(self._in_force),
            ["full_name"],
            stored=True,
        )
        return Lookup(
            union_by_name(blocked_by_location, blocked_by_table)
            .select(*_UNIT_KEY, "hold_id")
            .distinct()
        )

    def blocked_rows(self) -> DataFrame:
        """Return the blocked plan rows, once per blocking ``hold_id``."""
        blocked = self._blocks.join(self._plan, _UNIT_KEY, stored=True)
        return blocked.select(*self._plan.columns, "hold_id").drop("unit_location")

    def free_rows(self) -> DataFrame:
        """Return the plan rows that are not blocked by any hold."""
        unblocked = self._blocks.join(self._plan, _UNIT_KEY, "left_anti", stored=True)
        return unblocked.select(*self._plan.columns).drop("unit_location")

    @cached_property
    def _expired_units(self) -> DataFrame:
        """The units expired by at least one policy, with a ``blocked`` flag."""
        planner = self.planner
        units_with_cutoffs = planner.with_rules(
            planner.units, get_strictest_cutoffs(planner.cutoffs), stored=True
        )
        expired_units = units_with_cutoffs.filter("dated < cutoff").selectExpr(
            *planner.units.columns, _UNIT_LOCATION_EXPR
        )
        blocked_units = self._blocks.frame.selectExpr(
            *_UNIT_KEY, "true AS blocked"
        ).distinct()
        joined = lookup_join(
            expired_units, blocked_units, _UNIT_KEY, "left", stored=True
        )
        return written(
            joined.selectExpr(*planner.units.columns, "blocked IS NOT NULL AS blocked")
        )

    @property
    def free_units(self) -> DataFrame:
        """The expired units that are not blocked by any hold."""
        return self._expired_units.filter("NOT blocked")

    def _planned_places(
        self, trusted_cutoffs: DataFrame, flagged_cutoffs: DataFrame | None
    ) -> DataFrame:
        """Return the full plan's locations, marked ``free`` for unblocked rows. Only trusted policies are counted."""
        planner = self.planner
        blocked_locations = planner.narrowed(
            self._expired_units.filter("blocked"), planner.cutoffs
        ).expired_places()
        unblocked_locations = count_policies_per_location(
            planner.narrowed(self.free_units, trusted_cutoffs)
        )
        if flagged_cutoffs is not None:
            unblocked_locations = union_by_name(
                unblocked_locations,
                planner.narrowed(self.free_units, flagged_cutoffs).expired_places(),
            )
        return union_by_name(
            unblocked_locations.selectExpr("*", "true AS free"),
            blocked_locations.filter("NOT by_age"),
        )

    def planned_objects(
        self,
        trusted_cutoffs: DataFrame | None = None,
        flagged_cutoffs: DataFrame | None = None,
        **extra_indexes: PrefixIndex,
    ) -> DataFrame:
        """Return the full manifest's objects with flags ``by_age`` (expires by age) and ``free`` (delete not blocked).

        The planner's cutoffs may be split into ``trusted_cutoffs`` and ``flagged_cutoffs``. ``policy_id`` and
        ``n_policies`` come from the unblocked rows of trusted policies, and are null if there are none. Each of the
        ``extra_indexes`` adds a boolean column indicating whether the object is under one of its prefixes. The object
        listing is joined and grouped only once.
        """
        locations = self._planned_places(
            self.planner.cutoffs if trusted_cutoffs is None else trusted_cutoffs,
            flagged_cutoffs,
        )
        objects = written(
            self.planner.removals(locations, MANIFEST_COLUMNS)
            .groupBy(*MANIFEST_COLUMNS)
            .agg(
                F.expr("any(by_age) AS by_age"),
                F.expr("count(free) > 0 AS free"),
                *deleting_policy_aggs(),
            )
        ).selectExpr("*", _DIRECTORY_EXPR)
        prefix_indexes = {"held": self._places} | extra_indexes
        prefix_matches = (
            index.above(
                objects.select("directory"), "directory", stored=True
            ).withColumn(name, F.lit(True))
            for name, index in prefix_indexes.items()
        )
        directory_flags = (
            union_by_name(*prefix_matches)
            .groupBy("directory")
            .agg(*(F.bool_or(name).alias(name) for name in prefix_indexes))
        )
        unblocked_expr = "free AND held IS NULL"
        return lookup_join(
            objects, directory_flags, ["directory"], "left", stored=True
        ).selectExpr(
            *MANIFEST_COLUMNS,
            "by_age",
            f"{unblocked_expr} AS free",
            *(
                f"CASE WHEN {unblocked_expr} AND policy_id IS NOT NULL THEN {name} END AS {name}"
                for name in ("policy_id", "n_policies")
            ),
            *(f"{name} IS NOT NULL AS {name}" for name in extra_indexes),
        )

    def spared(self, planned_objects: DataFrame) -> DataFrame:
        """Count each hold's blocked units, and their ``planned_objects`` and bytes that no unblocked row deletes."""
        directory_totals = checkpointed(
            planned_objects.filter("NOT free")
            .groupBy(F.expr(_DIRECTORY_EXPR), "by_age")
            .agg(*object_totals())
        )
        blocked_units = self._blocks.frame
        blocked_locations = blocked_units.filter(
            "unit_kind != 'FILE' AND unit_location != ''"
        ).select("unit_location", "hold_id")
        object_counts = union_by_name(
            join_on_ancestor(
                directory_totals,
                blocked_locations.distinct(),
                "unit_location",
                "directory",
            ),
            self._holds_at.join(
                self._places.above(directory_totals.filter("by_age"), "directory"),
                ["place"],
            ),
        ).select("hold_id", *directory_totals.columns)
        unit_counts = blocked_units.selectExpr(
            "hold_id", "unit_kind", "unit", "1L AS n_units"
        )
        return (
            union_by_name(self.holds, unit_counts.distinct(), object_counts.distinct())
            .groupBy("hold_id")
            .agg(
                F.expr("any(in_force) AS in_force"),
                *sum_columns("n_units", "n_objects", "n_bytes"),
            )
        )


def legal_hold_exclusions(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Exclude data under legal hold from the plan and the manifest, and report what each hold preserves.

    One row per hold, with its ``in_force`` flag and the units, objects and bytes that it preserves; overlapping holds
    are each counted in full. Writes ``plan`` and ``manifest`` without the blocked rows, and ``blocked_units``.
    """
    hold_plan = LegalHoldPlan(
        Planner.of_snapshot(spark, data_dir, run_time),
        Snapshot(spark, data_dir).table("legal_holds"),
    )
    output_dir = output_dir or new_temp_dir_uri(spark, "output")
    unblocked_rows = hold_plan.free_rows()
    blocked_rows = hold_plan.blocked_rows()
    planned_objects, *_ = run_concurrently(
        spark,
        [
            hold_plan.planned_objects,
            lambda: write_table(unblocked_rows, output_dir, "plan"),
            lambda: write_table(blocked_rows, output_dir, "blocked_units"),
        ],
    )
    write_table(
        planned_objects.filter("free").select(
            *MANIFEST_COLUMNS, "policy_id", "n_policies"
        ),
        output_dir,
        "manifest",
    )
    return hold_plan.spared(planned_objects)
