"""Read table metadata, partitions and fiscal calendars from the Spark session catalog."""

import json
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelflife import files
from shelflife.functions.clock import to_utc
from shelflife.functions.values import NULL_PARTITION
from shelflife.session import run_concurrently

# Exceptions that indicate a failed catalog request rather than a bug in the job.
CATALOG_ERRORS = (OSError, PySparkException, Py4JJavaError)
# Only the driver can access the catalog, so table and partition names are processed there in batches of this size.
CATALOG_BATCH = 50_000
# A metastore migration resets a table's creation time. When set, this property (an ISO timestamp) overrides it.
CREATED_AT_PROPERTY = "shelflife.created_at"


class TableInfo(NamedTuple):
    db_name: str
    table_name: str
    table_type: str
    created_at: datetime | None
    location: str | None
    provider: str | None
    partitioned: bool

    @property
    def full_name(self) -> str:
        return f"{self.db_name}.{self.table_name}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_name(name: str) -> str:
    """Quote a database name or ``db.table`` for use in SQL."""
    return ".".join(map(_quote_identifier, name.split(".", 1)))


def quote_literal(value: str) -> str:
    """Quote a SQL string literal, also escaping ``$`` to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _levels(spec: str) -> list[tuple[str, str]]:
    """Parse a catalog partition spec into (lowercase column, decoded value) pairs."""
    pairs = (
        [unquote(part, encoding="latin-1") for part in segment.split("=", 1)]
        for segment in spec.split("/")
    )
    return [(column.lower(), value) for column, value in pairs]


def partition_clause(spec: str) -> str:
    """Build the ``PARTITION (...)`` clause for a spec, including every partition column."""
    values = {
        column: "NULL" if value == NULL_PARTITION else quote_literal(value)
        for column, value in _levels(spec)
    }
    return f"PARTITION ({', '.join(f'{_quote_identifier(column)} = {value}' for column, value in values.items())})"


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_name(table)} AS JSON").collect()[0][0]
    )


def _parse_location(metadata: dict) -> str | None:
    return (
        files.normalize_uri(metadata["location"]).rstrip("/")
        if metadata.get("location")
        else None
    )


def _parse_created_at(metadata: dict) -> datetime | None:
    raw_time = metadata.get("table_properties", {}).get(
        CREATED_AT_PROPERTY, metadata.get("created_time", "")
    )
    try:
        return to_utc(datetime.fromisoformat(raw_time))
    except ValueError:
        return None


def describe_table(spark: SparkSession, table: str) -> TableInfo:
    """Return catalog metadata for the table or view ``db.table``."""
    metadata = _describe_table(spark, table)
    return TableInfo(
        *table.lower().split(".", 1),
        table_type=metadata["type"],
        created_at=_parse_created_at(metadata),
        location=_parse_location(metadata),
        provider=metadata.get("provider"),
        partitioned=bool(metadata.get("partition_columns")),
    )


def find_tables(spark: SparkSession, pattern: str) -> list[TableInfo]:
    """Return the permanent tables and views matching ``db.pattern``. Raises if the database does not exist."""
    database, name = pattern.split(".", 1)
    table_rows = spark.sql(
        f"SHOW TABLES IN {quote_name(database)} LIKE {quote_literal(name)}"
    ).collect()
    full_names = [
        f"{database}.{row.tableName}" for row in table_rows if not row.isTemporary
    ]
    return run_concurrently(
        spark, [partial(describe_table, spark, name) for name in full_names]
    )


def list_partition_specs(spark: SparkSession, table: str) -> DataFrame:
    """Return the ``partition_spec`` of every partition in a table."""
    return spark.sql(f"SHOW PARTITIONS {quote_name(table)}").toDF("partition_spec")


def _get_session_catalog(spark: SparkSession):
    """Return the JVM session catalog, needed because Spark SQL cannot fetch locations in bulk."""
    return spark._jsparkSession.sessionState().catalog()


def _to_records(spark: SparkSession, jvm_entries) -> list[dict]:
    """Convert JVM catalog entries to dicts, transferring them as a single JSON payload."""
    jackson = spark._jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper().registerModule(
        jackson.module.scala.DefaultScalaModule()
    )
    return json.loads(mapper.writeValueAsString(jvm_entries))


def _normalise_storage_uri(uri: str | None) -> str | None:
    return files.normalize_uri(unquote(uri)).rstrip("/") if uri else None


def partition_locations(spark: SparkSession, table: str) -> dict[str, str | None]:
    """Map each partition spec of ``db.table`` to its location, using two requests regardless of partition count."""
    database, name = table.split(".", 1)
    identifier = spark._jvm.org.apache.spark.sql.catalyst.TableIdentifier(
        name, spark._jvm.scala.Some(database)
    )
    specs_by_key = {
        frozenset(_levels(spec)): spec
        for (spec,) in list_partition_specs(spark, table).collect()
    }
    locations = {}
    jvm_entries = _get_session_catalog(spark).listPartitions(
        identifier, spark._jvm.scala.Option.empty()
    )
    for entry in _to_records(spark, jvm_entries):
        key = frozenset(
            (column.lower(), value or NULL_PARTITION)
            for column, value in entry["spec"].items()
        )
        # A partition added between the two requests is missing from SHOW PARTITIONS, so build its spec here.
        spec = specs_by_key.get(key) or "/".join(
            f"{column}={value}" for column, value in entry["spec"].items()
        )
        locations[spec] = _normalise_storage_uri(entry["storage"]["locationUri"])
    return locations


def list_table_locations(
    spark: SparkSession, database: str
) -> Iterator[tuple[str, str | None, bool]]:
    """Yield (full name, location, whether the catalog tracks its partitions) for each table that has a location."""
    catalog = _get_session_catalog(spark)
    tables = catalog.getTablesByName(
        catalog.listTables(database, "*", False)
    ).iterator()
    while tables.hasNext():
        table = tables.next()
        if (location := table.storage().locationUri()).isDefined():
            partitioned = (
                table.partitionColumnNames().nonEmpty()
                and table.tracksPartitionsInCatalog()
            )
            yield f"{database}.{table.identifier().table()}", _normalise_storage_uri(
                location.get().toString()
            ), partitioned


def find_databases(spark: SparkSession, pattern: str) -> list[str]:
    return [
        name.strip("`")
        for (name,) in spark.sql(
            f"SHOW DATABASES LIKE {quote_literal(pattern)}"
        ).collect()
    ]


def read_calendar(spark: SparkSession, table: str) -> DataFrame:
    """Read a fiscal calendar into the snapshot schema. The date column is optional, as cutoffs only need weeks."""
    calendar_df = spark.table(table)
    date_expr = (
        "date_short_name"
        if "date_short_name" in map(str.lower, calendar_df.columns)
        else "NULL"
    )
    return calendar_df.selectExpr(
        f"{quote_literal(table)} AS date_table",
        f"string({date_expr}) AS date_short_name",
        "try_cast(fis_week_id AS int) AS fis_week_id",
    )
