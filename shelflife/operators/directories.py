"""Reduce an object listing to its directories, which is sufficient for most location queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.paths import directory_of
from shelflife.operators.joins import lookup_join
from shelflife.operators.prefixes import PrefixIndex

_DIRECTORY_EXPR = f"{directory_of('uri')} AS directory"


def directories(objects_df: DataFrame) -> DataFrame:
    """Return the distinct ``directory`` URIs, with a trailing slash, that directly contain an object."""
    return objects_df.selectExpr(_DIRECTORY_EXPR).distinct()


def count_rows_per_directory(objects_df: DataFrame) -> DataFrame:
    """Return the rows of :func:`directories` with each directory's listing row count as ``n_rows``."""
    return objects_df.groupBy(F.expr(_DIRECTORY_EXPR)).agg(F.expr("count(*) AS n_rows"))


def exclude_locations(
    df: DataFrame, locations_df: DataFrame, location_col: str, stored: bool = False
) -> DataFrame:
    """Return the distinct rows whose ``directory`` is not under any of the locations.

    Set ``stored`` if ``df`` is already materialized.
    """
    joined_df = PrefixIndex(
        locations_df.select(location_col).distinct(), location_col
    ).above(df, "directory", "left", stored=stored)
    return (
        joined_df.groupBy(*df.columns)
        .agg(F.count(location_col).alias("_places"))
        .filter("_places = 0")
        .drop("_places")
    )


def get_directories_outside(
    objects_df: DataFrame, locations_df: DataFrame, location_col: str
) -> DataFrame:
    """Return the rows of :func:`directories` that are not under any of the locations.

    A single aggregation both deduplicates the directories and counts their matches, to save memory.
    """
    return exclude_locations(
        objects_df.selectExpr(_DIRECTORY_EXPR), locations_df, location_col, stored=True
    )


def join_objects_to_directories(
    objects_df: DataFrame, directories_df: DataFrame
) -> DataFrame:
    """Join objects to ``directories_df`` on their immediate parent ``directory`` and deduplicate the result.

    Filtering at the directory level first means only the matching objects need to be shuffled.
    """
    return lookup_join(
        objects_df.selectExpr("*", _DIRECTORY_EXPR),
        directories_df,
        ["directory"],
        stored=True,
    ).distinct()


def explode_parent_folders(df: DataFrame, prefix: str) -> DataFrame:
    """Emit one row per ``folder`` and ``depth``, from the bucket root (an empty string) to the directory ``prefix``."""
    return df.selectExpr(
        "*", f"explode(sequence(0, size(split({prefix}, '/')) - 1)) AS depth"
    ).selectExpr(
        "*",
        f"if(depth = 0, '', concat(substring_index({prefix}, '/', depth), '/')) AS folder",
    )
