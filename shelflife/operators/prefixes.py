"""URI prefix joins implemented as equi-joins.

A ``startswith`` condition would compare every object with every folder. Instead, each URI is truncated to its
ancestor folders, which are used as join keys, so the cost depends only on the number of rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.joins import Lookup

# The number of slash-separated segments in ``scheme://bucket`` and in ``scheme://bucket/folder``.
BUCKET_LEVEL = 3
FOLDER_LEVEL = 4
INDEX_ROWS = 1 << 21


def explode_ancestors(
    df: DataFrame, output_col: str, uri_col: str = "uri"
) -> DataFrame:
    """Emit one row per ancestor folder of ``uri_col`` below the bucket, in ``output_col`` with no trailing slash."""
    levels_sql = f"CASE WHEN _deepest >= {FOLDER_LEVEL} THEN sequence({FOLDER_LEVEL}, _deepest) END"
    return (
        df.selectExpr("*", f"size(split({uri_col}, '/')) - 1 AS _deepest")
        .selectExpr("*", f"explode({levels_sql}) AS _level")
        .select(
            *df.columns,
            F.expr(f"substring_index({uri_col}, '/', _level) AS {output_col}"),
        )
    )


class PrefixIndex:
    """An index of the location URIs in column ``place``, for finding those that equal or contain another URI.

    Within a top-level folder, locations occur at only a few depths. These depths are indexed by a short hash of the
    first ``anchor_level`` segments, so a URI is truncated only where a location could match. The depth index is
    always broadcast: it is no larger than the locations when those fit in a broadcast, and otherwise the hash range
    is reduced to cap it at ``INDEX_ROWS`` rows. Every location must have at least ``anchor_level`` segments.
    """

    def __init__(
        self, locations_df: DataFrame, place: str, anchor_level: int = FOLDER_LEVEL
    ):
        self._place = place
        self._anchor = anchor_level
        self._columns = locations_df.columns
        self._places = Lookup(
            locations_df.filter(f"{place} IS NOT NULL").selectExpr(
                "*", f"octet_length({place}) AS _bytes"
            )
        )
        levels_df = self._places.frame.selectExpr(
            place, f"size(split({place}, '/')) AS _level"
        )
        n_levels = (
            1
            if self._places.fits
            else levels_df.select("_level").distinct().count() or 1
        )
        self._regions = max(INDEX_ROWS // n_levels, 1)
        self._depths = F.broadcast(
            levels_df.selectExpr(self._region(place), "_level").distinct()
        )

    def _region(self, uri_col: str) -> str:
        return f"pmod(xxhash64(substring_index({uri_col}, '/', {self._anchor})), {self._regions}) AS _region"

    def _cut(self, df: DataFrame, uri_col: str, how: str) -> DataFrame:
        # Make the prefix non-nullable so the optimizer does not recompute it for a null check.
        prefix_sql = (
            f"coalesce(substring_index({uri_col}, '/', _level), '') AS {self._place}"
        )
        with_levels_df = df.selectExpr("*", self._region(uri_col)).join(
            self._depths, "_region", how
        )
        return with_levels_df.selectExpr("* EXCEPT (_region)", prefix_sql)

    def above(
        self,
        df: DataFrame,
        uri_col: str = "uri",
        how: str = "inner",
        directories: DataFrame | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Join each row to every location that, with a trailing slash added, is a prefix of its ``uri_col``.

        A ``left`` join keeps unmatched rows with nulls, and may also emit extra null-padded rows for matched ones.
        Passing ``directories`` (``n_rows`` per ``directory``) saves a salted join one pass over ``df``. Set
        ``stored`` if ``df`` is already materialized, to avoid copying it.
        """
        counts_df = (
            None if directories is None else self._cut(directories, "directory", how)
        )
        joined_df = self._places.join(
            self._cut(df, uri_col, how), [self._place], how, counts_df, stored
        )
        is_ancestor = F.expr(f"_bytes < octet_length({uri_col})")
        if how == "inner":
            return joined_df.filter(is_ancestor).drop("_bytes", "_level")
        return joined_df.select(
            *df.columns,
            *(F.when(is_ancestor, F.col(name)).alias(name) for name in self._columns),
        )

    def touched_by(self, df: DataFrame, stored: bool = False) -> DataFrame:
        """Join like :meth:`above`, but a location whose ``unit_kind`` is ``FILE`` matches only its exact URI."""
        is_exact_match_sql = (
            "_bytes = octet_length(uri) AND _level = size(split(uri, '/'))"
        )
        is_match_sql = (
            f"if(unit_kind = 'FILE', {is_exact_match_sql}, _bytes < octet_length(uri))"
        )
        joined_df = self._places.join(
            self._cut(df, "uri", "inner"), [self._place], stored=stored
        )
        return joined_df.filter(is_match_sql).drop("_bytes", "_level")


def join_on_ancestor(
    df: DataFrame, locations_df: DataFrame, place: str, uri_col: str = "uri"
) -> DataFrame:
    """Join each row to every row of ``locations_df`` whose ``place`` is an ancestor folder of its URI, at any depth."""
    return PrefixIndex(locations_df, place).above(df, uri_col)


def join_on_file_or_ancestor(
    df: DataFrame, units_df: DataFrame, place: str, stored: bool = False
) -> DataFrame:
    """Join each row to the ``FILE`` units that equal its ``uri`` and to the other units that are its ancestors."""
    return PrefixIndex(units_df, place, BUCKET_LEVEL).touched_by(df, stored)


def join_on_prefix(
    df: DataFrame, text_col: str, prefixes_df: DataFrame, prefix_col: str, within: str
) -> DataFrame:
    """Join ``df`` to ``prefixes_df`` where ``within`` is equal and ``text_col`` starts with ``prefix_col``.

    A prefix may end in the middle of a name. Each text is truncated once per distinct prefix length in its group,
    so the cost per row is bounded by the byte length of the longest prefix, however many prefixes the group has.
    """
    prefix_lookup = Lookup(
        prefixes_df.selectExpr(
            "*",
            f"binary({prefix_col}) AS _start",
            f"octet_length({prefix_col}) AS _bytes",
        )
    )
    length_lookup = Lookup(prefix_lookup.frame.select(within, "_bytes").distinct())
    truncated_df = length_lookup.join(df, [within]).selectExpr(
        "*", f"substring(binary({text_col}), 1, _bytes) AS _start"
    )
    return prefix_lookup.join(truncated_df, [within, "_bytes", "_start"]).drop(
        "_bytes", "_start"
    )
