"""Upserts into plain Parquet for streaming jobs."""

from pyspark.sql import DataFrame

from shelflife import files
from shelflife.operators.latest import latest_per_key
from shelflife.sinks.tables import commit_once

COMPACTION_INTERVAL = 32
# The base is rewritten only once the deltas reach this fraction of its size.
MERGE_THRESHOLD_RATIO = 0.25


class ChangeLog:
    """A merge-on-read table stored as a base plus one delta directory per batch.

    The current row for each key is the one with the highest ``order`` values. Write cost is proportional to the batch
    size, and a batch replayed after a restart is skipped. Every ``compact_every`` batches, the deltas are compacted
    into one directory or, if they are large enough, merged into a new base.

    Superseded directories are retained for one more compaction interval for in-flight readers. After that, those
    written by this instance are deleted. Those left by an earlier run of the job are ignored but not deleted.
    """

    def __init__(
        self,
        path: str,
        key: list[str],
        order: list[str],
        start: DataFrame,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.spark = start.sparkSession
        self.path = path
        self.key = key
        self.order = order
        self.schema = start.schema
        self.compact_every = compact_every
        self._own = files.OwnedDirectories(self.spark)
        self._commit(start, -1, "merged")

    def _folder(self, batch_id: int, kind: str) -> str:
        """Return a batch directory path. Its ``changes`` sort before ``folded`` and ``merged``, which include them."""
        return f"{self.path}/{batch_id + 1:012d}-{kind}"

    def _commit(self, df: DataFrame, batch_id: int, kind: str) -> None:
        with self._own.creating(folder := self._folder(batch_id, kind)):
            commit_once(df.select(*self.schema.names), folder)

    def _current_folders(self) -> list[str]:
        """Return the paths of the latest base and all subsequent deltas, using compacted deltas where available."""
        names = [
            name
            for name in files.list_child_names(self.spark, self.path)
            if name[0].isdigit()
        ]
        latest_base = max(name for name in names if name.endswith("merged"))
        latest_compaction = max(name for name in names if not name.endswith("changes"))
        return [
            f"{self.path}/{name}"
            for name in names
            if name == latest_base or name >= latest_compaction
        ]

    def _open(self, *folders: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _compact(self, batch_id: int, folders: list[str]) -> None:
        base_bytes, *delta_bytes = (
            files.get_total_bytes(self.spark, folder) for folder in folders
        )
        should_merge = sum(delta_bytes) >= MERGE_THRESHOLD_RATIO * base_bytes
        kind, input_folders = (
            ("merged", folders) if should_merge else ("folded", folders[1:])
        )
        self._own.remove(lambda folder: folder not in folders)
        self._commit(
            latest_per_key(self._open(*input_folders), self.key, self.order),
            batch_id,
            kind,
        )

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Write a batch's changed rows unless they are already committed, and compact if needed."""
        self._commit(changes, batch_id, "changes")
        if len(folders := self._current_folders()) > self.compact_every:
            self._compact(batch_id, folders)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a recent batch."""
        return self._open(self._folder(batch_id, "changes"))

    def versions(self) -> DataFrame:
        """Read the stored rows, including outdated versions. This avoids a shuffle and allows predicate pushdown."""
        return self._open(*self._current_folders())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return latest_per_key(self.versions(), self.key, self.order)
