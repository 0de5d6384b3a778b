"""Equi-joins for skewed data, where one key, such as a huge folder or table, may hold a large share of the rows.

Policies, catalogs and plans all grow with the lake, so neither side is assumed to be small. Paths compress too well
for file size to be a useful estimate, so a lookup is broadcast only after its rows have been measured. If it is too
large, only its key hashes are broadcast, to avoid shuffling unmatched rows. Hot keys in the remaining rows are
salted, and Spark chooses the join strategy.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from shelflife.operators.unions import union_by_name
from shelflife.session import checkpointed, materialize_with_metric
from shelflife.sinks.tables import written

# ``spark.sql.autoBroadcastJoinThreshold`` is tuned for compressed files, so it is scaled by this factor when compared
# with measured, uncompressed sizes.
MEASURED_SIZE_FACTOR = 8
# A key with at most this many rows is never salted.
ROWS_PER_SALT = 500_000
# Salts are hash-partitioned across tasks, so several small ones spread more evenly than one large one.
SALTS_PER_SHARE = 4
# Rows are counted in this many key groups per task, which bounds the number of counts regardless of key cardinality.
GROUPS_PER_TASK = 256
# A lookup's two-byte key hashes are broadcast in lists: the target list length, and the effective bytes per hash.
HASHES_PER_LIST = 32
HASH_BYTES = 3


def _uncompressed_size_sql(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the uncompressed size of ``df`` in bytes."""
    variable_width_types = StringType | BinaryType | ArrayType | StructType
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    size_terms = [
        f"{8 * (len(df.columns) + 1)}L",
        *(
            f"coalesce(octet_length(string(`{name}`)), 0)"
            for name in variable_width_cols
        ),
    ]
    return f"coalesce(sum({' + '.join(size_terms)}), 0)"


def _hash_join_key(df: DataFrame, join_keys: list[str]) -> Column:
    """Hash the join keys of either side, cast to their types in ``df`` because the hash depends on the type."""
    dtypes = dict(df.dtypes)
    return F.xxhash64(*(F.col(name).cast(dtypes[name]) for name in join_keys))


class Lookup:
    """The lookup side of a join, usually much smaller, materialized and measured once for reuse across joins."""

    def __init__(self, df: DataFrame):
        self.frame, (self._n_rows, n_bytes) = materialize_with_metric(
            df, f"array(count(*), {_uncompressed_size_sql(df)})"
        )
        max_broadcast_bytes = (
            MEASURED_SIZE_FACTOR * df.sparkSession._jconf.autoBroadcastJoinThreshold()
        )
        self.fits = n_bytes <= max_broadcast_bytes
        self._hashes_fit = HASH_BYTES * self._n_rows <= max_broadcast_bytes
        self._hashes: dict[str, DataFrame] = {}

    def split(self, df: DataFrame, join_keys: list[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        if not self._hashes_fit:
            return df, df.limit(0)
        key_hash = _hash_join_key(df, join_keys).alias("_key")
        list_id_sql = f"pmod(_key, {self._n_rows // HASHES_PER_LIST + 1}) AS _list"
        short_hash_sql = "smallint(shiftright(_key, 48))"
        if str(key_hash) not in self._hashes:
            hashes_df = self.frame.select(key_hash).selectExpr(
                list_id_sql, f"{short_hash_sql} AS _hash"
            )
            self._hashes[str(key_hash)] = checkpointed(
                hashes_df.groupBy("_list").agg(F.expr("collect_set(_hash) AS _hashes"))
            )
        probe_df = df.select("*", key_hash).selectExpr("*", list_id_sql)
        probe_df = probe_df.join(
            F.broadcast(self._hashes[str(key_hash)]), "_list", "left"
        )
        might_match = F.expr(
            f"coalesce(array_contains(_hashes, {short_hash_sql}), false)"
        )
        return probe_df.filter(might_match).select(*df.columns), probe_df.filter(
            ~might_match
        ).select(*df.columns)

    def join(
        self,
        df: DataFrame,
        join_keys: list[str],
        how: str = "inner",
        counts_df: DataFrame | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Join ``df`` to the lookup; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Salting needs the hot keys in advance. They can come from ``counts_df``, a summary of ``df`` with the join
        keys and ``n_rows``. Without it, input that is already materialized (``stored``) is scanned a second time.
        Any other input is materialized first, so it is computed only once.
        """
        if self.fits:
            return df.join(F.broadcast(self.frame), join_keys, how)
        keep_unmatched = how in ("left", "left_anti")
        must_materialize = counts_df is None and not stored
        candidates_df, unmatched_df = self.split(
            written(df) if must_materialize and keep_unmatched else df, join_keys
        )
        if must_materialize and not keep_unmatched:
            candidates_df = written(candidates_df)
        counts_df = (
            candidates_df.selectExpr(*join_keys, "1L AS n_rows")
            if counts_df is None
            else self.split(counts_df, join_keys)[0]
        )
        joined_df = _salted_join(candidates_df, self.frame, counts_df, join_keys, how)
        return (
            union_by_name(joined_df, unmatched_df)
            if keep_unmatched and self._hashes_fit
            else joined_df
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join ``df`` to a :class:`Lookup`, using a broadcast join if it fits and a salted shuffle join otherwise."""
    return Lookup(lookup_df).join(df, join_keys, how, stored=stored)


def _find_skewed_groups(counts_df: DataFrame, n_partitions: int) -> DataFrame:
    """Return the number of ``_salts`` for each key ``_group`` with more than one partition's share of the rows.

    There are fewer such groups than shuffle partitions, so the result can be broadcast. The group sizes are
    materialized so that both sides of the join get the same salts.
    """
    group_sizes_df, total_rows = materialize_with_metric(
        counts_df.groupBy("_group").agg(F.expr("sum(n_rows) AS n_rows")), "sum(n_rows)"
    )
    skew_threshold = max(ROWS_PER_SALT, math.ceil((total_rows or 0) / n_partitions))
    n_salts_sql = f"{SALTS_PER_SHARE} * int(ceil(n_rows / {skew_threshold})) AS _salts"
    return group_sizes_df.filter(f"n_rows > {skew_threshold}").selectExpr(
        "_group", n_salts_sql
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    counts_df: DataFrame,
    join_keys: list[str],
    how: str,
) -> DataFrame:
    """Join with the hot keys of ``df`` salted across tasks, replicating only the lookup rows in skewed groups.

    The salt is a hash of the row, so it is deterministic across task retries.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = _hash_join_key(df, join_keys).alias("_key")
    group_sql = f"pmod(_key, {GROUPS_PER_TASK * n_partitions}) AS _group"

    def add_key_and_group(side_df: DataFrame) -> DataFrame:
        return side_df.select("*", key_hash).selectExpr("*", group_sql)

    skewed_groups_df = F.broadcast(
        _find_skewed_groups(add_key_and_group(counts_df), n_partitions)
    )
    n_salts = F.expr("coalesce(_salts, 1)")
    row_salt = F.pmod(F.hash(*df.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_df, replicated_df = (
        add_key_and_group(side_df)
        .join(skewed_groups_df, "_group", "left")
        .select(*side_df.columns, "_key", salt.alias("_salt"))
        for side_df, salt in ((df, row_salt), (lookup_df, all_salts))
    )
    # Paths share long prefixes and are slow to sort, so the hash is the first join key.
    return salted_df.join(replicated_df, ["_key", "_salt", *join_keys], how).drop(
        "_key", "_salt"
    )
