"""Tests for secret scanning on findings outside the forest's training data. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from shelflife.llm.corpus import read_table
from shelflife.llm.secret_scan import redact_secrets, scan_secrets, train_forest
from shelflife.session import create_local_df
from tests.llm.corpora import make_documents, collect_sorted

HEX = string.hexdigits[:16]
BASE62 = string.ascii_letters + string.digits
FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def generate_secret_samples(seed: int) -> tuple[list[tuple[str, str]], list[str]]:
    """Return (context template, secret) pairs and harmless strings that resemble secrets."""
    rng = random.Random(seed)

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    key_body = f"{random_string(BASE62, 64)}\n{random_string(BASE62, 9)}="
    pem_key = (
        f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}\n-----END RSA PRIVATE KEY-----"
    )
    secrets = [
        ("{}", "AKIA" + random_string(string.ascii_uppercase + "234567", 16)),
        ("{}", "ghp_" + random_string(BASE62, 36)),
        ("{}", pem_key),
        ("password={}", random_string(HEX, 18)),
        ('a@mail.example.com token = "{}"', random_string(HEX, 40)),
        ("password   => '{}'", random_string(BASE62, 12)),
        ('key := "{}"', random_string(HEX, 32)),
        ("SERVICE_SECRET_ACCESS_KEY={}", random_string(BASE62 + "/+", 40)),
        ("url: mysql://root:{}@db/main", random_string(BASE62, 14)),
        ("https://host/v1?page=1&api_key={}&lang=en", random_string(BASE62, 32)),
        ("mysql --password {} -h db", random_string(BASE62, 14)),
        ("curl -u admin:{} host", random_string(BASE62, 14)),
        ("the password is {}", random_string(BASE62, 12) + "7"),
        ("<password>{}</password>", random_string(BASE62, 14)),
        ("define('DB_PASSWORD', '{}');", random_string(BASE62, 14)),
        ('setPassword("{}")', random_string(BASE62, 14)),
        ("CREATE USER app IDENTIFIED BY '{}'", random_string(BASE62, 14)),
        (
            'DB_PASS="{}"',
            f"{random_string(BASE62, 6)};{random_string(BASE62, 4)},{random_string(BASE62, 6)}",
        ),
        (r"\"password\": \"{}\"", random_string(BASE62, 14)),
    ]
    non_secrets = [
        f"commit {random_string(HEX, 40)}",
        f"order {random_string(string.digits, 16)}",
        f"data:image/png;base64,{random_string(BASE62, 300)}==",
        "partition_key = customer_id",
        "password=${DATABASE_PASSWORD}",
        'api_key = "your_api_key_here"',
        "token: xxxxxxxxxxxxxxxxxxxxxxxx",
        "AbstractRequestHandlerFactory",
        "see /usr/local/share/applications",
        "Remark: nothing",
        "the password is required.",
        "a secret well-guarded since the token 1990s-style reform",
        "mysql --password --host db",
        "UNVERHAELTNISMAESSIGKEITEN",
    ]
    return secrets, non_secrets


def test_forest_learns_from_custom_labels(spark):
    positive_rows = [
        (None, "card ", f"{number:016}", None, True)
        for number in range(10**15, 10**15 + 50)
    ]
    negative_rows = [
        (None, None, value, None, False)
        for seed in range(9)
        for _, value in generate_secret_samples(seed)[0]
    ]
    custom_forest = train_forest(
        create_local_df(
            spark, [*positive_rows, *negative_rows, (None,) * 5], FINDINGS_SCHEMA
        ),
        trees=5,
    )
    docs_df = make_documents(
        spark, [(1, "card 1000000000000077"), (2, generate_secret_samples(20)[0][1][1])]
    )
    assert collect_sorted(
        scan_secrets(docs_df, custom_forest), "doc_id", "is_secret"
    ) == [(1, True), (2, False)]
    untrained_forest = train_forest(create_local_df(spark, [], FINDINGS_SCHEMA))
    assert collect_sorted(scan_secrets(docs_df, untrained_forest), "is_secret") == [
        (True,),
        (True,),
    ]
