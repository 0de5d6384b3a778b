"""Builders for small test snapshots. All names, policies and log records are synthetic, and most are edge cases."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelflife.sources.snapshot import SCHEMAS

# Listing timestamp of both the sample snapshots and the snapshots generated here.
LISTED_AT = datetime(2026, 3, 18, 9, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

WEEKS = [
    "202551",
    "202552",
    "202601",
    "202602",
    "202604",
    "202605",
    "0202601",
    "202609",
]
DATES = [
    "2026-03-17",
    "20260317",
    "2026-03-16",
    "20260311",
    "2026-03-10",
    "2026-02-16",
    "20251231",
    "2026-04-01",
]
INVALID_PARTITION_VALUES = [
    "",
    "17",
    "-1",
    "2026-02-30",
    "2026-3-1",
    "99999999999",
    "２０２６０１",
    "a=b",
    "__HIVE_DEFAULT_PARTITION__",
]
BUCKETS = ["a", "a.b", "ü"]
FOLDERS = [
    "x",
    "x_v2",
    "x/y",
    "x/y/z",
    "category_scores",
    "scores_1/subcategory_scores",
    "é 😀",
    "x//y",
    "wh",
    "wh/t1",
]
DATABASES = ["db", "db2"]
TABLES = [
    "t1",
    "t10",
    "t2",
    "tmp_",
    "tmp_a",
    "tmp_ab",
    "tmpxa",
    "a_old",
    "b_old",
    "v1",
    "v2",
    "v3",
    "v4",
    "v5",
    "v6",
]
PATTERNS = [
    "tmp_*",
    "TMP_*",
    "*_old",
    "t1|t1*|t*",
    "*",
    "t1",
    "tmp_a|b_old",
    "|v*",
    "t*a*",
]


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet snapshot. Omitted columns are null and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def days_ago(days: float) -> datetime:
    return LISTED_AT - timedelta(days=days)


def make_iso_calendar(
    name: str = "cal", start_date: date = date(2025, 9, 1), n_days: int = 240
) -> list[dict]:
    days = [start_date + timedelta(days=offset) for offset in range(n_days)]
    return [
        {
            "date_table": name,
            "date_short_name": str(day),
            "fis_week_id": int(f"{day:%G%V}"),
        }
        for day in days
    ]


def make_object(uri: str, age_days: float | None = 1, size: int = 10) -> dict:
    bucket, name = uri.removeprefix("gs://").split("/", 1)
    created_at = None if age_days is None else days_ago(age_days)
    return {
        "bucket_name": bucket,
        "object_name": name,
        "size_bytes": size,
        "time_created": created_at,
    }


def make_policy(
    policy_id: int,
    path: str,
    cadence: str,
    duration: int | str,
    partition_col: str | None = "",
) -> dict:
    return {
        "policy_id": policy_id,
        "config_name": "config",
        "entry_key": str(policy_id),
        "date_table": "cal",
        "path": path,
        "archival_cadence": cadence,
        "duration": str(duration),
        "partition_col": partition_col,
    }


class EdgeCaseLake:
    """A random lake generated from a small pool of names, so nested paths, shared locations and duplicates are common."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self.tables = [self._table(db, name) for db in DATABASES for name in TABLES]
        for table_id, table in enumerate(self.tables):
            table["table_id"] = table_id
        self.partitions = self._unique(
            [self._partition() for _ in range(250)], "table_id", "partition_spec"
        )
        self.objects = self._unique(
            [self._object() for _ in range(1500)], "bucket_name", "object_name"
        )
        self.policies = [
            self._policy(policy_id)
            for policy_id in self._random.sample(range(1000), 160)
        ]
        self._add_accidents()

    def _add_accidents(self) -> None:
        """Add cases rarely generated at random: stalled loads, a future week, orphans and a dropped table still in use."""
        self.policies += [
            make_policy(1000, "gs://a/stalled", "day", 7, "d"),
            make_policy(1001, "gs://a/ahead", "week", 2, "w"),
            make_policy(1002, "ops.old|older", "day", 30),
        ]
        folders = [
            "stalled/d=20260101",
            "ahead/w=202610",
            "ahead/w=202616",
            "ops/w=202601",
            "ops/w=202602",
            "ops/old",
        ]
        self.objects += [make_object(f"gs://a/{folder}/part") for folder in folders]
        self.partitions.append(
            {"table_id": 100, "partition_spec": "w=202602", "location": None}
        )
        common = {
            "db_name": "ops",
            "is_temporary": False,
            "created_time": "Mon Jan 05 14:03:09 UTC 2026",
        }
        self.tables += [
            common
            | {
                "table_id": 100,
                "table_name": "facts",
                "table_type": "EXTERNAL",
                "location": "gs://a/ops",
            },
            common
            | {
                "table_id": 101,
                "table_name": "old",
                "table_type": "MANAGED",
                "location": "gs://a/ops/old",
            },
            common
            | {
                "table_id": 102,
                "table_name": "recent",
                "table_type": "VIEW",
                "reads_from": ["ops.old"],
            },
        ]

    def write(self, folder: Path) -> str:
        null_week_row = {
            "date_table": "cal",
            "date_short_name": "soon",
            "fis_week_id": None,
        }
        calendars = [
            *make_iso_calendar(),
            *make_iso_calendar("short", date(2026, 2, 16), 21),
            null_week_row,
        ]
        retail_calendar = make_iso_calendar("mart_retail.dates")
        return write_snapshot(
            folder,
            retention_policies=self.policies,
            config_revisions=[self._revision(revision_id) for revision_id in range(12)],
            fiscal_dates=self._repeated(
                [
                    day
                    for day in calendars + retail_calendar
                    if day["fis_week_id"] != 202603
                ]
            ),
            lake_objects=self._repeated(self.objects),
            catalog_tables=self.tables,
            catalog_partitions=self.partitions,
            object_events=self._repeated(
                [self._event(event_id) for event_id in range(400)]
            ),
            object_reads=self._repeated(
                [self._read(read_id) for read_id in range(900)]
            ),
            deletion_log=self._repeated(
                [self._log_record(log_id) for log_id in range(400)]
            ),
            score_rows=self._repeated([self._score() for _ in range(200)]),
            legal_holds=[self._hold(hold_id) for hold_id in range(24)],
        )

    def _repeated(self, rows: list[dict]) -> list[dict]:
        return [
            *rows,
            *self._random.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 2),
        ]

    @staticmethod
    def _unique(rows: list[dict], *key_columns: str) -> list[dict]:
        return list(
            {tuple(row[column] for column in key_columns): row for row in rows}.values()
        )

    def _mostly(self, common_values: list, *rare_values):
        return self._pick(
            rare_values if self._random.random() < 0.12 else common_values
        )

    def _time(self) -> datetime:
        """Return the run time offset by whole days, with up to a microsecond of jitter, to test cutoff boundaries."""
        days = self._pick([-1, 0, 1, 2, 7, 14, 21, 30, 40, 60, 110])
        return days_ago(days) + self._pick([-1, 0, 0, 1]) * timedelta.resolution

    def _place(self) -> str:
        return f"gs://{self._pick(BUCKETS)}/{self._pick(FOLDERS)}"

    def _level(self) -> str:
        prefix, values = self._pick(
            [("w=", WEEKS), ("w=", WEEKS), ("d=", DATES), ("scores_", WEEKS)]
        )
        return self._mostly(
            [prefix + self._mostly(values, *INVALID_PARTITION_VALUES)],
            "W=202601",
            "aw=202551",
            "k=%2F%25+%zz",
            "sub",
            "",
        )

    def _levels(self) -> str:
        return "/".join(self._level() for _ in range(self._pick([1, 1, 1, 2, 3])))

    def _source(self) -> str:
        return self._pick([str.lower, str.upper])(
            f"{self._pick(DATABASES)}.{self._pick(TABLES)}"
        )

    def _table(self, db: str, name: str) -> dict:
        is_view = name.startswith("v")
        created_time = f"{self._time().replace(hour=0, minute=0, second=0):%a %b %d %H:%M:%S UTC %Y}"
        unparseable_times = [
            None,
            created_time.replace("UTC", "CET"),
            "Mon Feb 30 00:00:00 UTC 2026",
        ]
        sources = [self._source(), self._source()]
        return {
            "db_name": db,
            "table_name": name,
            "table_type": "VIEW" if is_view else self._pick(["MANAGED", "EXTERNAL"]),
            "is_temporary": self._mostly([False], True),
            "created_time": self._mostly([created_time], *unparseable_times),
            "location": (
                None
                if is_view
                else self._mostly(
                    [self._place()], None, "gs://a/", "hdfs://x/y", "gs://a/x//"
                )
            ),
            "reads_from": (
                self._mostly([sources[:1], sources, [*sources, None, "no.such"]], None)
                if is_view
                else None
            ),
        }

    def _partition(self) -> dict:
        table = self._pick(self.tables[:4])
        spec = self._levels()
        default_location = f"{(table['location'] or 'gs://a/wh').rstrip('/')}/{spec}"
        return {
            "table_id": self._mostly([table["table_id"]], 999),
            "partition_spec": spec,
            "location": self._mostly(
                [default_location],
                None,
                f"{default_location}/",
                f"{self._place()}/{self._level()}",
                "gs://a",
            ),
            "num_rows": self._mostly([3, 50], None, -1),
        }

    def _object(self) -> dict:
        partition_path = f"{self._place()}/{self._levels()}"
        folder = self._pick(
            [partition_path] * 3
            + [self._place(), self._pick(self.partitions)["location"]]
        )
        folder = folder if (folder or "").startswith("gs://") else "gs://a"
        name = self._mostly(
            ["part-0", "part-1"], "_SUCCESS", "", "w=202551", "scores_202551", "a\nb"
        )
        row = make_object(
            f"{folder}/{name or ('' if folder != 'gs://a' else 'top')}",
            size=self._pick([0, 1, 20, 300]),
        )
        storage_class = self._pick(
            ["STANDARD", "NEARLINE", "COLDLINE", "ARCHIVE", None]
        )
        return row | {
            "time_created": self._mostly([self._time()], None),
            "storage_class": storage_class,
        }

    def _entry(self) -> dict:
        table = f"{self._pick(DATABASES)}.{self._pick(TABLES[:4])}"
        path, cadence, partition_col = self._pick(
            [
                (self._place(), "week", "w"),
                (self._place(), "day", "d"),
                (self._place(), self._pick(["week", "day"]), ""),
                (f"gs://a/{self._pick(FOLDERS[4:6])}", "week", ""),
                ("gs://a/x", *self._pick([("week", "w"), ("day", "")])),
                (
                    self._pick([table, table.upper()]),
                    *self._pick([("week", "w"), ("day", "d")]),
                ),
                (f"{self._pick(DATABASES)}.{self._pick(PATTERNS)}", "week", ""),
            ]
        )
        durations = (
            ["8", "9", "9999"]
            if "/" not in path and not partition_col
            else ["1", "2", "3", "7", " 8 ", "030"]
        )
        return {
            "path": self._mostly(
                [path],
                f"{path}/",
                f"{path}\n",
                None,
                "",
                "gs://a/",
                "db.t1.x",
                "s3://a/x",
            ),
            "archival_cadence": self._mostly([cadence] * 2, None, "Week", cadence),
            "duration": self._mostly(
                durations, None, "0", "-1", "two", "10000", "9999", "1\t"
            ),
            "partition_col": self._mostly(
                [partition_col], None, "W", "w=", "w/d", ".", "k"
            ),
        }

    def _policy(self, policy_id: int) -> dict:
        return self._entry() | {
            "policy_id": policy_id,
            "config_name": f"config-{policy_id % 5}",
            "entry_key": str(policy_id // 5),
            "date_table": self._mostly(["cal"], "short", "unknown", None),
        }

    def _revision(self, revision_id: int) -> dict:
        entries = {}
        for key in self._random.sample(range(200), 25):
            entry = self._entry()
            entry["partition"] = entry.pop("partition_col")
            non_object_entries = ["text", [entry], json.dumps(entry), None]
            entries[str(key)] = self._mostly(
                [entry], entry | {"duration": 15}, *non_object_entries
            )
        body = json.dumps({"date_table": "cal", "archival_list": entries})
        invalid_bodies = [
            None,
            "",
            body[:-9],
            f"{body} x",
            f"[{body}]",
            '{"archival_list": []}',
            '{"archival_list": "{}"}',
        ]
        return {
            "revision_id": revision_id,
            "config_name": f"config-{self._pick([0, 1, 2, 9])}",
            "submitted_at": days_ago(self._pick([1, 2])),
            "body": self._pick(
                [body, body, self._pick([*invalid_bodies, '{"archival_list": {}}'])]
            ),
        }

    def _name(self) -> dict:
        row = self._mostly([self._pick(self.objects[:300])], self._object())
        return {"bucket_name": row["bucket_name"], "object_name": row["object_name"]}

    def _event(self, event_id: int) -> dict:
        return self._pick([self._name(), self._object() | {"time_created": None}]) | {
            "event_id": event_id,
            "event_type": self._mostly(["CREATE", "CREATE", "DELETE"], "METADATA"),
            "size_bytes": self._mostly([5, 70], None),
            "event_time": self._time(),
            "published_at": self._time(),
        }

    def _read(self, read_id: int) -> dict:
        status = self._pick([200, 200, 206, 404, 403])
        reader_id = self._mostly([1, 2, 3, 4], None)
        return self._name() | {
            "read_id": read_id,
            "read_at": self._time(),
            "http_status": status,
            "reader_id": reader_id,
        }

    def _score(self) -> dict:
        week = self._mostly(range(202538, 202553), None, -1, 202604, 202611)
        scored_at = self._mostly([self._time()], None)
        return {
            "score_id": self._random.randrange(150),
            "market": self._mostly(["north", "south"], None, "", "a/b=c %", "é"),
            "cadence_week": week,
            "score_date": scored_at and scored_at.date(),
            "scored_at": scored_at,
            "score": self._mostly([0.5], None),
            "note": self._pick([None, "", "two\nlines"]),
        }

    def _hold(self, hold_id: int) -> dict:
        directory = "gs://{bucket_name}/{object_name}".format(
            **self._pick(self.objects[:40])
        ).rpartition("/")[0]
        paths = [directory, directory, f"{directory}/", self._source(), self._place()]
        return {
            "hold_id": hold_id,
            "path": self._mostly(
                paths, None, "", "gs://", "gs://ü", "db.t*", directory[:-1]
            ),
            "placed_at": self._mostly([self._time()], None),
            "released_at": self._pick([self._time(), None]),
        }

    def _log_record(self, log_id: int) -> dict:
        uri = "gs://{bucket_name}/{object_name}".format(**self._pick(self.objects[:40]))
        partition = f"db.{self._pick(TABLES[:4])}/{self._pick(self.partitions[:20])['partition_spec']}"
        table = f"db.{self._pick(TABLES)}"
        units = {
            "FILE": uri,
            "FOLDER": uri.rpartition("/")[0],
            "TABLE": table,
            "PARTITION": partition,
        }
        kind = self._pick(list(units))
        return {
            "log_id": log_id,
            "run_id": self._pick([1, 2, 3]),
            "policy_id": self._pick([1, 2]),
            "unit_kind": self._mostly([kind], "FILE", "FOLDER", "OTHER"),
            "unit": units[kind],
            "outcome": self._mostly(["DELETED", "MISSING", "FAILED"], "deleted"),
            "bytes_freed": self._mostly([8], None),
            "error_text": self._pick([None, "", "denied\nat line 2"]),
            "logged_at": self._time(),
        }
