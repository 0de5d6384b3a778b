"""Secret detection and redaction. A broad regex finds candidates, and a random forest filters out false positives.

The forest is trained with MLlib and compiled to SQL, so a scan uses only built-in expressions. Text is never
shuffled and never leaves the JVM.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    DICTIONARY,
    CANDIDATE_PREFIX_PATTERN,
    build_candidate_features,
)
from shelflife.session import checkpointed

THRESHOLD = 0.5
MASK = "[SECRET]"
FINDING_COLUMNS = ("path", "before", "value", "after")


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL.

    ``votes`` is an expression over the feature struct ``c`` that gives the fraction of trees predicting a secret.
    """

    votes: str
    dictionary: tuple[str, ...]


def _subtree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the next subtree of an MLlib debug string (``If (feature 3 <= 0.5)`` or ``Predict: 1.0``) to SQL."""
    match next(lines).strip(" )").split():
        case ["Predict:", label]:
            return str(round(float(label)))
        case ["If", _, feature, "<=", threshold]:
            left_sql = _subtree_to_sql(lines, feature_names)
            next(lines)
            return f"if(c.{feature_names[int(feature)]} <= {threshold}D, {left_sql}, {_subtree_to_sql(lines, feature_names)})"
        case other:
            raise ValueError(f"unexpected node in a tree: {other}")


def train_forest(
    findings: DataFrame,
    dictionary: tuple[str, ...] = DICTIONARY,
    trees: int = 25,
    max_depth: int = 9,
) -> SecretForest:
    """Train a forest on findings with ``path``, ``before``, ``value``, ``after`` and a boolean ``is_secret`` label.

    Null strings are treated as empty, and unlabelled findings are dropped. If none remain, the model classifies
    every candidate as a secret.
    """
    features = build_candidate_features(
        *(F.coalesce(F.col(col_name), F.lit("")) for col_name in FINDING_COLUMNS),
        dictionary,
    )
    labelled_df = checkpointed(
        findings.filter("is_secret IS NOT NULL").select(*FINDING_COLUMNS, "is_secret")
    )
    if labelled_df.isEmpty():
        return SecretForest("1D", dictionary)
    feature_cols = [column.alias(name) for name, column in features.items()]
    train_df = checkpointed(
        labelled_df.select(
            F.col("is_secret").cast("double").alias("label"), *feature_cols
        )
    )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=1
    )
    forest = classifier.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        )
    )
    votes = [
        _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(features))
        for tree in forest.trees
    ]
    return SecretForest(f"({' + '.join(votes)}) / {len(votes)}", dictionary)


def _score_candidates(
    docs: DataFrame, forest: SecretForest, path: Column | None
) -> DataFrame:
    """Return each ``row`` with its scored ``candidates`` and the text before, between and after them (``gaps``).

    Each candidate has a ``value``, a ``score`` and ``passed``, the text between the previous value and this one.
    """
    context_chars = F.lit(CONTEXT_CHARS)

    def parse_match(regex_match: Column) -> Column:
        return F.struct(
            F.concat(
                regex_match["gap"],
                F.regexp_extract(regex_match["found"], CANDIDATE_PREFIX_PATTERN, 0),
            ).alias("passed"),
            F.regexp_replace(regex_match["found"], CANDIDATE_PREFIX_PATTERN, "").alias(
                "value"
            ),
            F.left(regex_match["next_gap"], context_chars).alias("after"),
        )

    def add_features(candidate: Column) -> Column:
        before = F.right(candidate["passed"], context_chars)
        features = build_candidate_features(
            F.col("path"),
            before,
            candidate["value"],
            candidate["after"],
            forest.dictionary,
        )
        return F.struct(
            *(
                column.alias(name)
                for name, column in ({"part": candidate} | features).items()
            )
        )

    matches = F.arrays_zip(
        "found",
        F.slice("gaps", 1, F.size("found")).alias("gap"),
        F.slice("gaps", 2, F.size("found")).alias("next_gap"),
    )
    score_expr = f"named_struct('passed', c.part.passed, 'value', c.part.value, 'score', {forest.votes})"
    return (
        docs.filter("doc_id IS NOT NULL")
        .select(
            F.struct("*").alias("row"),
            F.concat_ws("", *([] if path is None else [path])).alias("path"),
        )
        .withColumn(
            "found", F.regexp_extract_all("row.text", F.lit(CANDIDATE_PATTERN), 0)
        )
        .withColumn(
            "gaps", F.when(F.size("found") > 0, F.split("row.text", CANDIDATE_PATTERN))
        )
        .withColumn(
            "described", F.transform(F.transform(matches, parse_match), add_features)
        )
        .selectExpr(
            "row",
            "path",
            "gaps",
            f"transform(described, c -> {score_expr}) AS candidates",
        )
    )


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path: Column | None = None
) -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``start``, ``length``, ``score`` and ``is_secret``.

    ``start`` (zero-based) and ``length`` are in characters. The value is only exposed as ``value_sha256``. ``path``
    is the document's source path; if it is omitted or null, scoring uses the text alone. Null and empty texts have
    no candidates, and duplicate rows are reported once.
    """
    scored_df = _score_candidates(
        docs.filter(F.col("text").rlike(CANDIDATE_PATTERN)), forest, path
    )
    candidates = scored_df.selectExpr(
        "bigint(row.doc_id) AS doc_id",
        "xxhash64(row.text, path) AS version",
        "candidates",
    ).selectExpr("doc_id", "version", "posexplode_outer(candidates) AS (place, c)")
    metadata_df = candidates.selectExpr(
        "doc_id",
        "version",
        "place",
        "length(c.passed) AS passed",
        "bigint(length(c.value)) AS length",
        "c.score",
        "sha2(c.value, 256) AS value_sha256",
    )
    end_offset = F.sum(F.col("passed") + F.col("length")).over(
        Window.partitionBy("doc_id", "version").orderBy("place")
    )
    return (
        metadata_df.repartition("doc_id")
        .distinct()
        .withColumns(
            {
                "start": end_offset - F.col("length"),
                "is_secret": F.col("score") >= THRESHOLD,
            }
        )
        .select("doc_id", "start", "length", "score", "is_secret", "value_sha256")
    )


def redact_secrets(
    docs: DataFrame, forest: SecretForest, path: Column | None = None, mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all other columns. Null texts stay null."""

    def mask_if_secret(candidate: Column) -> Column:
        is_secret = candidate["score"] >= THRESHOLD
        return F.concat(
            candidate["passed"], F.when(is_secret, mask).otherwise(candidate["value"])
        )

    redacted = F.concat(
        F.array_join(F.transform("candidates", mask_if_secret), ""),
        F.element_at("gaps", -1),
    )
    row = F.col("row").withField("text", F.coalesce(redacted, "row.text"))
    return (
        _score_candidates(docs, forest, path).select(row.alias("row")).select("row.*")
    )
