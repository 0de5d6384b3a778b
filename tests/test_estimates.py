"""Tests comparing approximate aggregates with exact results, and models with held-out data. All logs are synthetic."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from shelflife.models.reread import reread_risk_model
from shelflife.models.suggestions import suggest_policies
from shelflife.reports.inventory import approx_object_age_quantiles
from shelflife.reports.usage import approx_read_age_quantiles, approx_working_set
from tests.lakes import LISTED_AT, days_ago, make_object, make_policy, write_snapshot

DAY = timedelta(days=1)


def make_read(
    row: dict, age_days: float, status: int = 200, reader_id: int | None = None
) -> dict:
    return row | {
        "read_at": days_ago(age_days),
        "http_status": status,
        "reader_id": reader_id,
    }


def numbered(reads: list[dict]) -> list[dict]:
    """Assign sequential read IDs and append 500 duplicates of the first read."""
    reads = [read | {"read_id": i} for i, read in enumerate(reads)]
    return reads + reads[:1] * 500


def assert_quantile(estimate: float, values: list[float], quantile: float) -> None:
    """Assert that the quantile estimate has a rank error of at most 1%."""
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - 0.01) * n))
    max_rank = min(n, math.ceil((quantile + 0.01) * n))
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


@pytest.fixture(scope="module")
def busy_lake(tmp_path_factory) -> tuple[str, list[dict], list[dict]]:
    rng = random.Random(3)
    objects = [
        make_object(
            f"gs://{bucket}/{n % 2}/{n}",
            None if n % 50 == 7 else rng.expovariate(0.02) - 2,
            n**2 % 9973,
        )
        for bucket, count in {"large": 20_000, "small": 30, "single": 1}.items()
        for n in range(count)
    ]
    requested_objects = [
        *rng.choices(objects, k=30_000),
        *objects[-31:],
        make_object("gs://large/0/unlisted"),
    ]
    reads = [
        make_read(
            row,
            rng.uniform(0, 20),
            rng.choice([200, 206, 404]),
            rng.choice([None, n % 3000]),
        )
        for n, row in enumerate(requested_objects)
    ]
    policies = [
        make_policy(1, "gs://large/0", "week", 2),
        make_policy(2, "gs://large/0/", "day", 3, "d"),
        make_policy(3, "gs://large/1", "day", 0),
    ]
    folder = tmp_path_factory.mktemp("busy")
    listing = objects + objects[:1] * 5000
    write_snapshot(
        folder,
        lake_objects=listing,
        object_reads=numbered(reads),
        retention_policies=policies,
    )
    return str(folder), objects, [read for read in reads if read["http_status"] != 404]


def test_age_and_size_quantiles_are_within_rank_error(spark, busy_lake):
    snapshot, objects, _ = busy_lake
    rows = approx_object_age_quantiles(spark, snapshot).collect()
    assert {row.bucket_name for row in rows} == {"large", "small", "single", None}
    for row in rows:
        group_objects = [
            o
            for o in objects
            if o["time_created"] and row.bucket_name in (None, o["bucket_name"])
        ]
        assert row.n_objects == len(group_objects)
        ages = [(LISTED_AT - o["time_created"]) / DAY for o in group_objects]
        for percentile in (50, 90, 99):
            assert_quantile(row[f"age_p{percentile}"], ages, percentile / 100)
        for percentile in (50, 99):
            assert_quantile(
                row[f"size_p{percentile}"],
                [o["size_bytes"] for o in group_objects],
                percentile / 100,
            )


def test_read_age_quantiles_are_within_rank_error(spark, busy_lake):
    snapshot, _, reads = busy_lake
    dated_reads = [r for r in reads if r["time_created"]]
    policy_reads = [
        r
        for r in dated_reads
        if r["bucket_name"] == "large" and r["object_name"].startswith("0/")
    ]
    ages = [
        (r["read_at"] - r["time_created"]) / DAY
        for r in policy_reads
        if "unlisted" not in r["object_name"]
    ]
    ages = [age for age in ages if age >= 0]
    rows = approx_read_age_quantiles(spark, snapshot).orderBy("policy_id").collect()
    assert [(row.policy_id, row.n_reads, row.kept_days) for row in rows] == [
        (1, len(ages), 14),
        (2, len(ages), 3),
    ]
    for percentile in (50, 95, 99):
        assert_quantile(rows[0][f"age_p{percentile}"], ages, percentile / 100)


def test_working_set_approximates_exact_distinct_counts(spark, busy_lake):
    snapshot, _, reads = busy_lake
    groups = defaultdict(list)
    for read in reads:
        week_start = read["read_at"].date() - read["read_at"].weekday() * DAY
        for key in [
            (read["bucket_name"], week_start),
            (read["bucket_name"], None),
            (None, None),
        ]:
            groups[key].append(read)
    rows = {
        (row.bucket_name, row.week_start): row
        for row in approx_working_set(spark, snapshot).collect()
    }
    assert rows.keys() == groups.keys()
    for key, group_reads in groups.items():
        objects = {(r["bucket_name"], r["object_name"]) for r in group_reads}
        assert rows[key].n_objects == pytest.approx(len(objects), 0.05, 2)
        assert rows[key].n_readers == pytest.approx(
            len({r["reader_id"] for r in group_reads} - {None}), 0.05, 2
        )


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def test_reread_model_beats_recency_baseline_without_data_leakage(spark, tmp_path):
    rng = random.Random(4)
    objects, reads = [
        make_object("gs://b/top", 99),
        make_object("gs://b/timeless/part", None),
    ], []
    for dataset in range(40):
        popularity = rng.choice([0.01, 0.3, 1.0])
        for week in range(30):
            objects.append(
                make_object(f"gs://b/set{dataset}/w={week}/part", age_days=7 * week + 1)
            )
            read_probs = (
                (day, popularity * 0.2 * math.exp((day - 7 * week) / 60))
                for day in range(min(84, 7 * week))
            )
            reads += [
                make_read(objects[-1], day + 0.5)
                for day, prob in read_probs
                if rng.random() < prob
            ]

    def train_and_score(name: str, listing: list[dict], read_log: list[dict]) -> dict:
        (folder := tmp_path / name).mkdir()
        write_snapshot(folder, lake_objects=listing, object_reads=numbered(read_log))
        scores_df = reread_risk_model(
            spark, str(folder), output_dir=str(folder / "out")
        )
        return {row.folder: row for row in scores_df.collect()}

    rows = train_and_score("all", objects, reads)
    cutoff = days_ago(28)
    past_objects = [
        row for row in objects if row["time_created"] and row["time_created"] < cutoff
    ]
    created_at = {
        row["object_name"].removesuffix("part").removesuffix("top"): row["time_created"]
        for row in past_objects
    }
    assert rows.keys() == created_at.keys()
    labels, probabilities = (
        [row[name] for row in rows.values()] for name in ("was_read", "probability")
    )
    assert sum(labels) == len(
        {
            r["object_name"]
            for r in reads
            if r["read_at"] >= cutoff and r["time_created"] < cutoff
        }
    )
    auc = area_under_roc(probabilities, labels)
    assert (
        auc
        > area_under_roc([created_at[folder].timestamp() for folder in rows], labels)
        + 0.05
    )
    assert 0.5 < sum(probabilities) / sum(labels) < 2
    assert pq.read_table(tmp_path / "all/out/evaluation")["area_under_roc"][
        0
    ].as_py() == pytest.approx(auc, abs=0.01)
    assert PipelineModel.load(str(tmp_path / "all/out/model")).stages

    past_only_rows = train_and_score(
        "past", past_objects, [read for read in reads if read["read_at"] < cutoff]
    )
    assert [past_only_rows[folder].probability for folder in rows] == pytest.approx(
        probabilities, abs=1e-8
    )


def test_reread_model_handles_empty_read_log(spark, tmp_path):
    (row,) = reread_risk_model(
        spark, write_snapshot(tmp_path, lake_objects=[make_object("gs://b/x/part", 99)])
    ).collect()
    assert 0 < row.probability < 1 and not row.was_read


def test_suggestions_recover_held_out_policies(spark, tmp_path):
    dataset_specs = {
        "weekly": ("week=202601/store=1/", "week", "15", "week"),
        "daily": ("day=2026-03-01/", "day", "30", "day"),
        "category_scores": ("scores_202601/", "week", "8", ""),
        "exports": ("", "day", "90", ""),
    }
    paths = {
        f"gs://tenant{tenant}/data/{name}": spec
        for tenant in range(8)
        for name, spec in dataset_specs.items()
    }
    objects = [make_object(f"{path}/{spec[0]}part", 2) for path, spec in paths.items()]
    held_out = {path: spec[1:] for path, spec in paths.items() if "tenant7" in path}
    policies = [
        make_policy(n, path, *spec[1:])
        for n, (path, spec) in enumerate(paths.items())
        if path not in held_out
    ]
    recently_read = make_object("gs://other/reports/old", 200)
    parent_dir_object = make_object("gs://tenant0/data/readme")
    snapshot = write_snapshot(
        tmp_path,
        retention_policies=policies,
        lake_objects=[
            *objects,
            *objects[:9],
            recently_read,
            parent_dir_object,
            make_object("gs://other/top", None),
        ],
        object_reads=numbered([make_read(recently_read, 1)]),
    )
    rows = suggest_policies(spark, snapshot).collect()
    suggested = {
        row.path: (row.archival_cadence, str(row.duration), row.partition_col)
        for row in rows
    }
    assert suggested == held_out | {"gs://other/reports": ("day", "200", "")}


def test_suggested_retention_covers_all_reads_and_nested_datasets(spark, tmp_path):
    backfill = make_object("gs://b/daily/d=2025-12-08/part", 2)
    legal = make_object("gs://b/reports/legal/contract", 400)
    oldest = make_object("gs://b/annals/first", 10_001)
    old_week = make_object("gs://b/weekly/w=202550/part", 1)
    unread = [
        make_object(f"gs://b/{name}/part")
        for name in ("governed", "reports", "hourly/d=20260317", "weekly/w=202610")
    ]
    accessed = [
        backfill,
        legal,
        oldest,
        old_week,
        make_object("gs://b/hourly/d=20260116/no_longer_listed"),
    ]
    snapshot = write_snapshot(
        tmp_path,
        retention_policies=[make_policy(1, "gs://b/governed", "day", 30)],
        lake_objects=[*accessed[:-1], *unread],
        object_reads=numbered([make_read(row, 1) for row in accessed]),
    )
    assert {
        row.path: (row.duration, row.archival_cadence)
        for row in suggest_policies(spark, snapshot).collect()
    } == {
        "gs://b/daily": (100, "day"),
        "gs://b/hourly": (61, "day"),
        "gs://b/weekly": (14, "week"),
        "gs://b/reports": (400, "day"),
        "gs://b/reports/legal": (400, "day"),
        "gs://b/annals": (1429, "week"),
    }
