"""End-to-end tests from documents to packed sequences. All texts and the credential are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelflife.llm.secret_scan import MASK
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
)

CLEAN = [
    (doc_id, generate_text(doc_id, 1500 if doc_id == 7 else 100 + 5 * doc_id))
    for doc_id in range(150)
]
LOW_QUALITY = [
    (200 + i, generate_text(200 + i, 200).replace(" ", "$$$ ")) for i in range(30)
]
DUPLICATES = [
    (300, CLEAN[3][1].replace(" ", "  ")),
    (301, f"{CLEAN[7][1]} Again"),
    CLEAN[5],
]
TEXT_WITH_SECRET = (
    f"{generate_text(400, 600)} password=4f9c1e7a2b8d03c6e5 {generate_text(401, 100)}"
)


def stages(spark, docs_df, base_dir) -> dict:
    """Run the pipeline with document IDs below 100 labelled as trusted, and return each stage's output by name."""
    extra_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(0).cast("long"),
    }
    docs_df.withColumns(extra_columns).write.parquet(
        str(base_dir / "documents.parquet")
    )
    spark.range(100).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(base_dir / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(base_dir), str(base_dir / "out"))
    outputs = {
        name: spark.read.parquet(str(base_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert [df.dtypes for df in outputs.values()] == [
        *[docs_df.withColumns(extra_columns).dtypes] * 4,
        result_df.dtypes,
    ]
    return outputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, byte_model):
    outputs = stages(
        spark,
        make_documents(
            spark, [*CLEAN, *LOW_QUALITY, *DUPLICATES, (400, TEXT_WITH_SECRET)]
        ),
        tmp_path,
    )
    doc_ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted(df, "doc_id")]
        for df in outputs.values()
    ]
    assert doc_ids_by_stage[0] == sorted([*range(150), 5, 300, 301, 400])
    assert doc_ids_by_stage[1] == [*range(150), 301, 400]
    assert (
        doc_ids_by_stage[2]
        == doc_ids_by_stage[3]
        == sorted(set(doc_ids_by_stage[4]))
        == [*range(150), 400]
    )
    expected = [*CLEAN, (400, TEXT_WITH_SECRET.replace("4f9c1e7a2b8d03c6e5", MASK))]
    assert collect_sorted(outputs["secret_scan"], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]

    sequences = dict(
        collect_sorted(
            corpus_pipeline.write_sequences(spark, str(tmp_path / "out")),
            "sequence_id",
            "ids",
        )
    )
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(byte_model)
    for piece in outputs["best_fit_packing"].sort("doc_id", "piece").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        ).tolist()
    assert [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for doc_id, token_ids in tokens_by_doc.items()
    ] == expected


@pytest.mark.parametrize("condition", ["true", "false"], ids=["odd rows", "empty"])
def test_all_stages_handle_edge_case_and_empty_inputs(spark, tmp_path, condition):
    outputs = stages(spark, make_edge_case_documents(spark).filter(condition), tmp_path)
    packed_doc_ids = collect_sorted(
        outputs["best_fit_packing"].filter("piece = 0"), "doc_id"
    )
    assert packed_doc_ids == collect_sorted(
        outputs["secret_scan"].distinct(), "doc_id"
    ) and bool(packed_doc_ids) == (condition == "true")
