"""The audit trail: an append-only Parquet table, partitioned by run, that records every cutoff and outcome."""

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife import files
from shelflife.functions.clock import to_epoch_micros, run_stamp
from shelflife.operators.latest import latest_per_key
from shelflife.session import create_local_df

# Each record describes one unit of one policy. Columns that do not apply to it are null.
UNIT_KEY = ["policy_id", "unit_kind", "unit"]
_RECORD_FIELDS = {
    "policy_id": "bigint",
    "unit_kind": "string",
    "unit": "string",
    "location": "string",
    "outcome": "string",
    "cutoff_week": "int",
    "cutoff_time": "timestamp",
    "n_rows": "bigint",
    "bytes_freed": "bigint",
    "attempts": "int",
    "error_text": "string",
}
_METADATA_FIELDS = {
    "logged_at": "timestamp",
    "run_stamp": "string",
    "log_id": "bigint",
    "run_id": "string",
}
AUDIT_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in (_RECORD_FIELDS | _METADATA_FIELDS).items()
)


def read_audit(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the audit records of all runs: cutoffs, planned units, copies and deletes."""
    path = f"{state_dir}/audit"
    if not files.exists(spark, path):
        return create_local_df(spark, [], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


def read_deletion_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the delete attempts of all runs, in the format that ``reports.history`` expects."""
    return read_audit(spark, state_dir).filter(
        "outcome IN ('DELETED', 'MISSING', 'FAILED')"
    )


class Audit:
    """One run's partition of the audit trail in ``state_dir/audit``. A restarted run reuses its ``run_id``."""

    def __init__(
        self, spark: SparkSession, state_dir: str, run_time: datetime, label: str
    ):
        self.spark = spark
        self.state_dir = state_dir
        self.run_time = run_time
        self.run_stamp = run_stamp(run_time)
        self.run_id = f"{self.run_stamp}-{label}"
        self._path = f"{state_dir}/audit/run_id={self.run_id}"

    @classmethod
    def of_job(
        cls, spark: SparkSession, state_dir: str, run_time: datetime, *settings: object
    ) -> "Audit":
        """Create an audit whose run ID is derived deterministically from ``run_time`` and ``settings``.

        The settings must be plain values with a stable ``repr``.
        """
        fingerprint = hashlib.sha256(
            repr((to_epoch_micros(run_time), settings)).encode()
        )
        return cls(spark, state_dir, run_time, fingerprint.hexdigest()[:12])

    def append(self, records: DataFrame) -> None:
        """Add metadata columns to the records and append them to the audit trail. Missing columns are set to null."""
        columns = set(records.columns)
        audit_records = records.selectExpr(
            *(
                f"CAST({name if name in columns else 'NULL'} AS {data_type}) AS {name}"
                for name, data_type in _RECORD_FIELDS.items()
            ),
            "current_timestamp() AS logged_at",
            f"'{self.run_stamp}' AS run_stamp",
            "xxhash64(policy_id, unit_kind, unit, current_timestamp()) AS log_id",
        )
        audit_records.write.mode("append").parquet(self._path)

    def append_unsettled(self, records: DataFrame) -> None:
        """Append records, skipping units that already have a non-failed outcome from an earlier attempt at this run."""
        pending = self.unsettled(records)
        if not self._begun() or not pending.isEmpty():
            self.append(pending)

    def _begun(self) -> bool:
        return files.exists(self.spark, self._path)

    def records(self) -> DataFrame:
        """Return the records this run has written so far."""
        if not self._begun():
            return create_local_df(self.spark, [], AUDIT_SCHEMA)
        return (
            self.spark.read.schema(AUDIT_SCHEMA)
            .parquet(self._path)
            .withColumn("run_id", F.lit(self.run_id))
        )

    def last_records(self, without: tuple[str, ...] = ()) -> DataFrame:
        """Return this run's latest record per unit, dropping the ``without`` columns first to reduce shuffle size."""
        return latest_per_key(self.records().drop(*without), UNIT_KEY, ["logged_at"])

    def unsettled(self, units: DataFrame) -> DataFrame:
        """Return the units that have no records in this run, or only failures."""
        if not self._begun():
            return units
        return units.join(
            self.records().filter("outcome != 'FAILED'").select(*UNIT_KEY),
            UNIT_KEY,
            "left_anti",
        )
