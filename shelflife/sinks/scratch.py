"""A sandbox data lake for testing a config with real deletes against copies of real data."""

import os
import stat
import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelflife import files
from shelflife.session import new_temp_dir_uri
from shelflife.sources.catalog import (
    describe_table,
    quote_literal,
    partition_clause,
    partition_locations,
    quote_name,
)
from shelflife.sources.listing import get_mounted_path, open_uri

_INVALID_PATH_SEGMENTS = frozenset({"", ".", ".."})


def _partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    # Rebalancing writes one file per small partition while still splitting large partitions across tasks.
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    return rebalanced_df.write.format("parquet").partitionBy(*partition_by)


def _is_absent(path: str) -> bool:
    try:
        os.lstat(path)
    except FileNotFoundError:
        return True
    return False


class ScratchLake:
    """A sandboxed store restricted to its own databases and a new directory under the checkpoint directory.

    It cannot be pointed at an existing path, and raises ``PermissionError`` on any delete outside the sandbox.
    """

    def __init__(self, spark: SparkSession):
        self._root = new_temp_dir_uri(spark, "lake")
        self._databases: set[str] = set()
        files.create_directory(spark, self._root)

    def uri(self, name: str) -> str:
        """Return the URI of a file or directory in the lake."""
        return f"{self._root}/{name}"

    def add_folder(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write ``df`` to a new Parquet directory and return its URI."""
        _partitioned_writer(df, partition_by).save(self._own(self.uri(name)))
        return self.uri(name)

    def add_database(self, spark: SparkSession) -> str:
        """Create an empty database whose managed tables are stored in the lake, and return its name."""
        name = f"scratch_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE DATABASE {name} LOCATION {quote_literal(self.uri(f'{name}.db'))}"
        )
        self._databases.add(name)
        return name

    def add_table(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        external: bool = False,
    ) -> str:
        """Save ``df`` as the new Parquet table ``db.table`` in one of the lake's databases and return its name."""
        self._own_database(table)
        writer = _partitioned_writer(df, partition_by)
        if external:
            writer = writer.option("path", self.uri(f"external/{table}"))
        writer.saveAsTable(quote_name(table))
        return table

    def remove_file(self, uri: str) -> bool:
        mounted_path = get_mounted_path(uri or "")
        if mounted_path and self._names_below(uri) and _is_absent(mounted_path):
            return False
        self._own(uri)
        try:
            if mounted_path:
                os.unlink(mounted_path)
            else:
                filesystem, path = open_uri(uri)
                filesystem.delete_file(path)
        except FileNotFoundError:
            return False
        return True

    def remove_folder(self, uri: str) -> bool:
        filesystem, path = open_uri(self._own(uri))
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            return False
        filesystem.delete_dir(path)
        return True

    def drop_table(self, spark: SparkSession, table: str) -> None:
        self._own_database(table)
        self._own(describe_table(spark, table).location)
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")

    def drop_partitions(
        self, spark: SparkSession, table: str, specs: list[str]
    ) -> None:
        self._own_database(table)
        if describe_table(spark, table).table_type == "MANAGED":
            self._check_managed(partition_locations(spark, table), set(specs))
        spark.sql(
            f"ALTER TABLE {quote_name(table)} DROP IF EXISTS {', '.join(map(partition_clause, specs))}"
        )

    def relocate_table(self, spark: SparkSession, table: str, location: str) -> None:
        self._own_database(table)
        spark.sql(
            f"ALTER TABLE {quote_name(table)} SET LOCATION {quote_literal(self._own(location))}"
        )

    def _check_managed(
        self, locations: dict[str, str | None], specs_to_drop: set[str]
    ) -> None:
        """Check that each partition to drop is inside the lake and contains no retained partition.

        The catalog deletes a managed partition's directory wherever it is, including any other partitions inside it.
        """
        retained_dirs = sorted(
            f"{locations[spec]}/" for spec in locations.keys() - specs_to_drop
        )
        for spec in locations.keys() & specs_to_drop:
            partition_dir = f"{self._own(locations[spec])}/"
            index = bisect_left(retained_dirs, partition_dir)
            if index < len(retained_dirs) and retained_dirs[index].startswith(
                partition_dir
            ):
                raise PermissionError(
                    f"{partition_dir} also holds a partition that stays"
                )

    def _own_database(self, table: str) -> None:
        if table.partition(".")[0] not in self._databases:
            raise PermissionError(f"{table} is not a table of the scratch lake")

    def _own(self, uri: str | None) -> str:
        """Validate and return a URI. It must be strictly inside the lake, with no ``..`` segments or symlinks."""
        if not (segments := self._names_below(uri or "")) or self._is_linked(segments):
            raise PermissionError(f"{uri} is outside the scratch lake")
        return uri

    def _names_below(self, uri: str) -> list[str]:
        """Return a URI's path segments relative to the lake root, or ``[]`` if it is invalid or lexically outside."""
        rel_path = uri.removeprefix(f"{self._root}/")
        return (
            segments
            if rel_path != uri
            and _INVALID_PATH_SEGMENTS.isdisjoint(segments := rel_path.split("/"))
            else []
        )

    def _is_linked(self, segments: list[str]) -> bool:
        if not self._root.startswith("file://"):
            return False
        path = self._root.removeprefix("file://")
        try:
            for segment in segments:
                if stat.S_ISLNK(os.lstat(path := f"{path}/{segment}").st_mode):
                    return True
        except (OSError, ValueError):
            # A path that fails lstat cannot be traversed either, so it cannot lead outside the lake.
            pass
        return False
