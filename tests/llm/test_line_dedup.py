"""Tests for patience diff and line-level deduplication against earlier documents."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelflife.llm import line_dedup, queries
from shelflife.llm.corpus import read_table
from shelflife.llm.line_dedup import LINE_DTYPE, OverlapConfig, deduplicate_lines
from shelflife.llm.patience import (
    PositionIndex,
    align,
    find_common_blocks,
    find_copied_blocks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
)


def make_text(*parts: object) -> str:
    """Join parts with newlines, expanding each integer to a line of about 50 bytes and using strings as is."""
    template = "Line {:05} says enough to be no mere coincidence."
    return "\n".join(
        template.format(part) if isinstance(part, int) else part for part in parts
    )


def deduplicate_texts(
    spark, texts: list[str], config: OverlapConfig = OverlapConfig()
) -> list[str]:
    deduplicated_df = deduplicate_lines(
        make_documents(spark, list(enumerate(texts))), config
    )
    return [text for _, text in collect_sorted(deduplicated_df, "doc_id", "text")]


def longest_common_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = row[:]
        for j, right_item in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_matches_equal_items_in_order_with_no_matches_left_in_gaps(
    left, right
):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for (i, j), (i_next, j_next) in zip(
        [(-1, -1), *matches], [*matches, (len(left), len(right))]
    ):
        assert (
            i < i_next
            and j < j_next
            and not set(left[i + 1 : i_next]) & set(right[j + 1 : j_next])
        )


@given(
    st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 20), unique=True)
)
def test_alignment_is_optimal_for_unique_items(left, right):
    assert len(align(left, right)) == longest_common_length(left, right)


def test_unique_items_anchor_alignment_even_when_outnumbered_by_repeats():
    assert align("a...", "...a") == [(0, 3)]
    assert find_common_blocks("abcxde", "_abcde_") == [range(1, 4), range(4, 6)]


@given(st.lists(st.integers(0, 12)), st.lists(st.integers(-2, 4)))
def test_excerpt_alignment_matches_full_alignment_on_either_side(sequence, other):
    positions = PositionIndex(sequence).excerpt(other)
    excerpt = [sequence[pos] for pos in positions]
    assert [(positions[i], j) for i, j in align(excerpt, other)] == align(
        sequence, other
    )
    assert [(i, positions[j]) for i, j in align(other, excerpt)] == align(
        other, sequence
    )
    assert find_common_blocks(excerpt, other) == find_common_blocks(sequence, other)
    assert len(positions) <= 2 * sum(item in other for item in sequence) + 1


@given(st.text("abcd"), st.text("bcde"), st.integers(0, 8))
def test_copied_blocks_occur_in_source_and_no_long_match_remains(left, right, min_size):
    def get_sizes(text: str) -> list[int]:
        return ["_abcde".index(item) for item in text]

    def is_copied(substring: str) -> bool:
        return substring in left and sum(get_sizes(substring)) >= min_size

    blocks = find_copied_blocks(left, right, get_sizes(right), min_size)
    assert all(is_copied(right[block.start : block.stop]) for block in blocks)
    masked = "".join(
        "_" if any(pos in block for block in blocks) else item
        for pos, item in enumerate(right)
    )
    assert not any(
        is_copied(masked[start:stop])
        for stop in range(len(masked) + 1)
        for start in range(stop)
    )
    excerpt = [left[pos] for pos in PositionIndex(left).excerpt(right)]
    assert find_copied_blocks(excerpt, right, get_sizes(right), min_size) == blocks


def test_removes_reordered_and_repeated_blocks(spark):
    first = generate_text(1, 50, 50)
    second = generate_text(2, 50, 50)
    unique_lines = [make_text(i) for i in range(300)]
    swapped = [make_text(second, line, first) for line in unique_lines]
    repeated = make_text("Refrain.", *[second, first] * 5000)
    texts = [make_text(first, second), *swapped, repeated]
    assert deduplicate_texts(spark, texts) == [texts[0], *unique_lines, "Refrain."]


def test_removes_blocks_copied_from_multiple_earlier_documents(spark):
    texts = [
        make_text(1, "Short.", 2, 3, "Lone."),
        make_text(4, 5),
        make_text(6, 1, "", " Short.\r", 2, 7, 4, 5, 8, "Lone."),
    ]
    *sources, later_doc = (
        deduplicate_lines(make_documents(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )
    assert [(row.text, row.blocks) for row in sources] == [
        (texts[0], []),
        (texts[1], []),
    ]
    assert (later_doc.text, later_doc.lines_removed) == (make_text(6, 7, 8, "Lone."), 6)
    assert list(map(tuple, later_doc.blocks)) == [(1, 4, 0), (6, 7, 1)]


def test_keeps_frequent_lines_but_removes_frequent_passages_and_exact_duplicates(spark):
    with_footer = [make_text(1000 + i, 1) for i in range(300)]
    with_passage = [make_text(2000 + i, 2, 3, 4, 5, 3000 + i) for i in range(300)]
    duplicates = [make_text(6, "Short.")] * 300
    assert deduplicate_texts(spark, with_footer + with_passage + duplicates) == [
        *with_footer,
        with_passage[0],
        *(make_text(2000 + i, 3000 + i) for i in range(1, 300)),
        duplicates[0],
        *[""] * 299,
    ]


def make_near_duplicates(variant: int) -> list[tuple[str, str]]:
    """Return (text, unique content) pairs for three synthetic near-duplicates, edited so no passage is intact."""
    remarks = [
        f"Remark {variant}.{i} " + generate_text(10 * variant + i, 20) for i in range(3)
    ]
    edited = [
        generate_text(seed, 60, 60).replace(" ", f" {variant} ", 1) + f" {variant}"
        for seed in (50_000, 50_001)
    ]
    return [
        (
            make_text(1, remarks[0], 2, remarks[1], 3, remarks[2], 4),
            make_text(*remarks),
        ),
        (make_text(5, f"No. {variant}", 6), f"No. {variant}"),
        (make_text(7, *edited), make_text(*edited)),
    ]


@pytest.mark.parametrize("group_size", [10, 1000])
def test_removes_same_lines_from_near_duplicates_regardless_of_group_size(
    spark, group_size
):
    originals = [text for text, _ in make_near_duplicates(0)]
    duplicates, expected = zip(
        *(
            pair
            for variant in range(1, group_size)
            for pair in make_near_duplicates(variant)
        )
    )
    assert deduplicate_texts(spark, [*originals, *duplicates]) == [
        *originals,
        *expected,
    ]


def test_keeps_footer_even_when_repeated_or_first_document_is_footer_only(spark):
    texts = [
        make_text(1),
        *(make_text(1, 1, generate_text(seed, 200), 1, 1) for seed in range(30)),
    ]
    assert deduplicate_texts(spark, texts) == texts


def test_long_document_is_not_reshuffled_for_each_candidate_pair(spark, monkeypatch):
    quotes, parts = ([make_text(start + i) for i in range(1000)] for start in (0, 1000))
    captured_dfs = []
    original_fn = line_dedup._meetings
    monkeypatch.setattr(
        line_dedup,
        "_meetings",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    book = make_text(*quotes)
    anthology = make_text("Preface.", *parts)
    assert deduplicate_texts(spark, [book, *quotes, *parts, anthology]) == [
        book,
        *[""] * 1000,
        *parts,
        "Preface.",
    ]
    assert (
        captured_dfs[0].selectExpr("sum(length(outline))").first()[0]
        < 3 * 4000 * LINE_DTYPE.itemsize
    )


def test_edge_case_rows_are_unchanged_unless_duplicated(spark):
    duplicate_id = max(
        doc_id for doc_id, text in EDGE_CASE_ROWS if text == generate_text(1, 60)
    )
    expected = sorted(
        (doc_id, "" if doc_id == duplicate_id else text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        collect_sorted(
            deduplicate_lines(make_edge_case_documents(spark)), "doc_id", "text"
        )
        == expected
    )


def test_rows_with_same_id_are_not_deduplicated_against_each_other(spark):
    rows = [
        (1, make_text(1)),
        (1, make_text(1)),
        (2, make_text(1, 2)),
        (2, make_text(1, 2)),
        (2, make_text(2, 3)),
    ]
    expected = [*rows[:2], (2, make_text(2)), (2, make_text(2)), rows[4]]
    assert (
        collect_sorted(deduplicate_lines(make_documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_texts(spark, []) == []


def test_keeps_first_occurrences_and_removes_long_duplicate_lines_on_sample(
    spark, sample_snapshot
):
    before = collect_sorted(
        read_table(spark, sample_snapshot, "documents"), "doc_id", "text"
    )
    after = dict(
        collect_sorted(
            queries.without_copied_lines(spark, sample_snapshot), "doc_id", "text"
        )
    )
    seen = {""}
    for doc_id, text in before:
        input_lines, output_lines = (
            {line.strip() for line in doc.split("\n")} for doc in (text, after[doc_id])
        )
        assert input_lines - seen <= output_lines <= input_lines | {""}
        assert not [
            line
            for line in output_lines & seen
            if len(line) >= OverlapConfig().passage_size
        ]
        seen |= input_lines
