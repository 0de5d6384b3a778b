"""Parse retention config documents into one row per entry.

A document specifies its calendar table and maps entry keys to entries::

    {"date_table": "mart.dates",
     "archival_list": {"0": {"path": "sales.orders", "archival_cadence": "week",
                             "duration": "15", "partition": "week_id"}}}

Spark's JSON parser is permissive by default, which is unsafe for a config that controls deletion. Each nesting
level is therefore read as a string and validated as a JSON object before it is parsed with its schema.
"""

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.columns import project_once
from shelflife.operators.latest import latest_per_key
from shelflife.sinks.tables import write_table
from shelflife.sources.snapshot import Snapshot

DOCUMENT_SCHEMA = "date_table string, archival_list string"
ENTRY_MAP_SCHEMA = "map<string, string>"
ENTRY_SCHEMA = "path string, archival_cadence string, duration string, partition string"
ENTRY_FIELDS = ["date_table", "path", "archival_cadence", "duration", "partition_col"]


def _from_json_sql(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"


def _from_json_type_probe_sql(json_expr: str, schema: str) -> str:
    """Like ``_from_json_sql``, but prefix object-like strings with a space so only real objects start with a brace."""
    return _from_json_sql(f"""replace({json_expr}, '"{{', '" {{')""", schema)


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Parse ``body`` to add ``date_table`` and ``entry_map``, a JSON string that is null for invalid documents."""
    # The parser stops after the first JSON value and ignores trailing content. To detect that, wrap the body in an
    # array followed by its checksum. The checksum is the second element only if the body is exactly one JSON value.
    values_expr = _from_json_sql(
        """concat('[', body, ',"', md5(body), '"]')""", "array<string>"
    )
    valid_json_expr = r"CASE WHEN body RLIKE r'\A\s*\{' AND get(_values, 1) = md5(body) THEN get(_values, 0) END"
    has_entry_map = f"startswith({_from_json_type_probe_sql('_json', DOCUMENT_SCHEMA)}.archival_list, '{{')"
    fields_expr = project_once(
        date_table="_fields.date_table",
        entry_map=f"CASE WHEN {has_entry_map} THEN _fields.archival_list END",
    )
    return (
        documents_df.selectExpr("*", f"{values_expr} AS _values")
        .selectExpr("*", f"{valid_json_expr} AS _json")
        .selectExpr("*", f"{_from_json_sql('_json', DOCUMENT_SCHEMA)} AS _fields")
        .selectExpr(*documents_df.columns, fields_expr)
    )


def explode_entries(parsed_df: DataFrame, document_id_col: str) -> DataFrame:
    """Explode parsed documents into one row per ``entry_key``, with state ``ENTRY`` and the entry's ``position``.

    For duplicate keys within a document, the last occurrence is kept. A document with no entries produces a single
    ``EMPTY`` row, and an invalid document produces a single ``UNREADABLE`` row.
    """
    members_expr = f"""arrays_zip(map_entries({_from_json_sql("entry_map", ENTRY_MAP_SCHEMA)}),
                             map_values({_from_json_type_probe_sql("entry_map", ENTRY_MAP_SCHEMA)}))"""
    entry_expr = _from_json_sql(
        "CASE WHEN startswith(member.`1`, '{') THEN member.`0`.value END", ENTRY_SCHEMA
    )
    entries_df = (
        parsed_df.selectExpr(
            document_id_col,
            "date_table",
            "entry_map IS NOT NULL AS usable",
            f"posexplode_outer({members_expr}) AS (position, member)",
        )
        .selectExpr("*", "member.`0`.key AS entry_key", f"{entry_expr} AS entry")
        .selectExpr(
            document_id_col,
            "entry_key",
            "position",
            "CASE WHEN entry_key IS NOT NULL THEN 'ENTRY' WHEN usable THEN 'EMPTY' ELSE 'UNREADABLE' END AS state",
            "CASE WHEN entry_key IS NOT NULL THEN date_table END AS date_table",
            "entry.path",
            "entry.archival_cadence",
            "entry.duration",
            "entry.partition AS partition_col",
        )
    )
    return latest_per_key(entries_df, [document_id_col, "entry_key"], ["position"])


def read_config(spark: SparkSession, config_path: str) -> DataFrame:
    """Read a config file, directory or glob into entry rows. See :func:`explode_entries` for the output."""
    documents_df = spark.read.text(config_path, wholetext=True).selectExpr(
        "_metadata.file_path AS config_name", "value AS body"
    )
    return explode_entries(parse_documents(documents_df), "config_name")


def config_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every submitted config into entries and quarantine invalid configs with their raw text.

    Returns one row per revision and entry, with entry fields as strings. A config with no entries produces one ``EMPTY``
    row. An invalid config produces one ``UNREADABLE`` row and is also written to ``unreadable_configs``.
    """
    revisions_df = Snapshot(spark, data_dir).table("config_revisions")
    parsed_df = parse_documents(revisions_df)
    write_table(
        parsed_df.filter("entry_map IS NULL").select(*revisions_df.columns),
        output_dir,
        "unreadable_configs",
    )
    return explode_entries(parsed_df, "revision_id").drop("position")
