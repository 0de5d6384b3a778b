"""Read a snapshot: a directory of Parquet tables describing a data lake and its catalog, policies and logs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.paths import OBJECT_URI_SQL, bucket_folder
from shelflife.functions.values import as_catalog_time

SCHEMAS = {
    "retention_policies": """policy_id bigint, config_name string, entry_key string, date_table string,
        path string, archival_cadence string, duration string, partition_col string""",
    "config_revisions": "revision_id bigint, config_name string, submitted_at timestamp, body string",
    "fiscal_dates": "date_table string, date_short_name string, fis_week_id int",
    "lake_objects": """bucket_name string, object_name string, size_bytes bigint, time_created timestamp,
        time_updated timestamp, storage_class string""",
    "catalog_tables": """table_id bigint, db_name string, table_name string, table_type string,
        is_temporary boolean, created_time string, location string, reads_from array<string>""",
    "catalog_partitions": "table_id bigint, partition_spec string, location string, num_rows bigint",
    "score_rows": """score_id bigint, shopper_id bigint, market string, category string, cadence_week int,
        score_date date, scored_at timestamp, score double, note string""",
    "object_events": """event_id bigint, event_type string, bucket_name string, object_name string,
        size_bytes bigint, event_time timestamp, published_at timestamp""",
    "object_reads": """read_id bigint, bucket_name string, object_name string, read_at timestamp,
        http_status int, bytes_sent bigint, reader_id bigint""",
    "deletion_log": """log_id bigint, run_id bigint, policy_id bigint, unit_kind string, unit string,
        outcome string, bytes_freed bigint, error_text string, logged_at timestamp""",
    "legal_holds": "hold_id bigint, path string, placed_at timestamp, released_at timestamp",
}


class Snapshot:
    """Lazily loads the tables in a snapshot directory and adds the derived columns shared by all jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table without derived columns."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The active config entries, raw and unvalidated."""
        return self.table("retention_policies")

    @cached_property
    def dates(self) -> DataFrame:
        """The dates in all fiscal calendars."""
        return self.table("fiscal_dates")

    @cached_property
    def objects(self) -> DataFrame:
        """The object listing with each object's ``uri``. May contain duplicate objects."""
        return self.table("lake_objects").selectExpr("*", f"{OBJECT_URI_SQL} AS uri")

    @cached_property
    def tables(self) -> DataFrame:
        """Tables and views with ``full_name``, ``created_at`` and ``location`` normalized to a directory or null."""
        return self.table("catalog_tables").selectExpr(
            "* EXCEPT (location)",
            "location AS stored_location",
            "concat_ws('.', db_name, table_name) AS full_name",
            f"{as_catalog_time('created_time')} AS created_at",
            f"{bucket_folder('location')} AS location",
        )

    @cached_property
    def partitions(self) -> DataFrame:
        """Partitions with ``location`` normalized to a directory or null, and its raw value in ``stored_location``."""
        return self.table("catalog_partitions").selectExpr(
            "* EXCEPT (location)",
            "location AS stored_location",
            f"{bucket_folder('location')} AS location",
        )

    @cached_property
    def reads(self) -> DataFrame:
        """The access log with each request's ``uri``. May contain duplicate requests."""
        return self.table("object_reads").selectExpr("*", f"{OBJECT_URI_SQL} AS uri")

    @cached_property
    def served_reads(self) -> DataFrame:
        """Successful read requests that returned full or partial content."""
        return self.reads.filter("http_status IN (200, 206)")
