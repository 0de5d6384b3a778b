"""Test helpers for scratch lake files and store fault injection."""

import json
import os
import sys
from pathlib import Path

from pyspark import cloudpickle

from shelflife.session import create_local_df
from shelflife.sinks.scratch import ScratchLake
from tests.lakes import days_ago

# Pickle by value: stores run in Spark tasks, whose Python workers may not be able to import the tests package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_path(lake: ScratchLake, name: str) -> Path:
    return Path(lake.uri(name).removeprefix("file://"))


def create_files(lake: ScratchLake, *names: str, age_days: float = 0) -> None:
    """Create four-byte files with a modification time of ``age_days`` days ago."""
    for name in names:
        path = local_path(lake, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("data")
        os.utime(path, (days_ago(age_days).timestamp(),) * 2)


def list_files(lake: ScratchLake, directory: str) -> set[str]:
    root = local_path(lake, directory)
    return {str(path.relative_to(root)) for path in root.rglob("*") if path.is_file()}


def write_config(directory: Path, *entries: tuple, date_table: str = "cal") -> str:
    fields = ("path", "archival_cadence", "duration", "partition")
    archival_list = {
        str(key): dict(zip(fields, map(str, entry)))
        for key, entry in enumerate(entries)
    }
    (directory / "config.json").write_text(
        json.dumps({"date_table": date_table, "archival_list": archival_list})
    )
    return str(directory / "config.json")


def make_manifest(spark, lake: ScratchLake, *names: str, age_days: float = 0):
    """Build a manifest for objects in bucket ``gs://b`` whose locations point to the scratch lake."""
    schema = """bucket_name string, object_name string, size_bytes bigint, time_created timestamp, policy_id bigint,
        location string"""
    return create_local_df(
        spark,
        [("b", name, 4, days_ago(age_days), 1, lake.uri(name)) for name in names],
        schema,
    )
