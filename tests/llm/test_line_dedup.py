"""Tests for line deduplication, including hashes that span range partitions and Arrow batches."""

import random
from collections import defaultdict
from itertools import islice

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm import line_dedup, queries, statements
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents, query_duckdb
from tests.support import assert_matches, to_multiset, override_spark_conf


def brute_force_line_dedup(rows, min_documents, keep_first):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = []
        for line in (text or "").split("\n"):
            is_shared = (
                normalize(line)
                and len(doc_ids_by_line[normalize(line)]) >= min_documents
            )
            if not is_shared or (keep_first and normalize(line) not in seen):
                lines.append(line)
            seen.add(normalize(line))
        deduped_texts[doc_id, text] = text and "\n".join(lines)
    return [(row[0], deduped_texts[row]) for row in rows]


def test_query_matches_reference_sql(spark, medium):
    expected = query_duckdb(medium, statements.SHARED_LINES)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_matches(queries.shared_lines(spark, medium), expected)


@pytest.mark.parametrize(
    "min_documents, keep_first", [(10, False), (3, True), (1, True)]
)
def test_deduplicates_skewed_lines_across_partitions_and_batches(
    spark, at_scale, min_documents, keep_first
):
    rng = random.Random(2)

    def generate_line():
        text = f"line {int(rng.paretovariate(0.5))} é"
        return rng.choice(
            [text, text, f" {text}\r", text.title(), text.upper(), "", " "]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(12)))
        for doc_id in range(-5, 150)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        rows[0],
        rows[9],
        (None, "line 1 é\nmine"),
    ]
    rows.append((300, "\n".join(["only here"] * 300 + ["line 1 é"] * 200 + ["last"])))
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        docs_df = documents(spark, rows)
        deduped = line_dedup.drop_shared_lines(
            docs_df, min_documents, keep_first
        ).toArrow()
    assert deduped.column_names == docs_df.columns
    assert to_multiset(deduped.select(["doc_id", "text"])) == to_multiset(
        brute_force_line_dedup(rows, min_documents, keep_first)
    )
    lengths = [
        None if text is None else len(text) for text in deduped["text"].to_pylist()
    ]
    assert deduped["n_chars"].to_pylist() == lengths


def test_default_threshold_is_ten_distinct_documents(spark):
    rows = [(n, "nine\nnine\nten") for n in range(9)] + [
        (9, "ten"),
        (0, "nine\nother text"),
    ]
    deduped_df = line_dedup.drop_shared_lines(documents(spark, rows)).select("text")
    assert to_multiset(deduped_df) == {
        ("nine\nnine",): 9,
        ("",): 1,
        ("nine\nother text",): 1,
    }


def test_handles_empty_input(spark):
    assert line_dedup.drop_shared_lines(documents(spark, [])).isEmpty()


@given(st.sets(st.integers(0, 40) | st.integers(0, 40_000)))
def test_bitmap_round_trip(dropped):
    keep_flags = line_dedup.decode_bitmap(line_dedup.encode_bitmap(sorted(dropped)))
    assert {
        i for i, keep in enumerate(islice(keep_flags, 40_100)) if not keep
    } == dropped


def test_bitmap_compresses_long_runs():
    assert len(line_dedup.encode_bitmap(range(1000, 900_000))) == 5
