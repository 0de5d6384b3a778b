"""Tests for config file parsing. The malformed configs are synthetic."""

import json

import pytest

from shelflife.jobs.live import PolicyEntry
from shelflife.jobs.retention import load_entries

ENTRY = (
    '{"path": "db.t", "archival_cadence": "week", "duration": "15", "partition": ""}'
)


def load(spark, tmp_path, text: str) -> list[tuple]:
    (tmp_path / "config.json").write_text(text)
    return [
        tuple(entry)[:-1]
        for entry in load_entries(spark, str(tmp_path / "config.json"))
    ]


def test_preserves_entry_order_and_isolates_malformed_entries(spark, tmp_path):
    text = f"""{{"archival_list": {{
        "9": {{"path": "superseded"}},
        "b": {{"path": "{{x}}", "duration": 8, "Partition": "wrong case", "owner": {{"team": "a"}}}},
        "a": {json.dumps(ENTRY)},
        "c": [{ENTRY}],
        "9": {ENTRY}
    }}, "date_table": "mart.dates"}}"""
    empty_entry = (None, None, None, None, "mart.dates")
    assert load(spark, tmp_path, text) == [
        ("{x}", None, "8", None, "mart.dates", "b"),
        (*empty_entry, "a"),
        (*empty_entry, "c"),
        tuple(PolicyEntry("db.t", "week", "15", "", "mart.dates", "9"))[:-1],
    ]


def test_accepts_config_with_no_entries(spark, tmp_path):
    assert load(spark, tmp_path, '{"archival_list": {}}') == []


@pytest.mark.parametrize(
    "text",
    [
        "",
        f'{{"archival_list": {{"0": {ENTRY}',
        f'{{"archival_list": {{"0": {ENTRY}}}}} {{}}',
        f'[{{"archival_list": {{"0": {ENTRY}}}}}]',
        f'{{"archival_list": [{ENTRY}]}}',
        '{"archival_list": "{}"}',
        "{'archival_list': {}}",
        '{"Archival_List": {}}',
    ],
    ids=[
        "empty",
        "cut off",
        "trailing value",
        "array",
        "list of entries",
        "text",
        "single quotes",
        "wrong case",
    ],
)
def test_rejects_malformed_config_file(spark, tmp_path, text):
    with pytest.raises(ValueError, match="archival_list"):
        load(spark, tmp_path, text)
