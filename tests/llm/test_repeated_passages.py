"""Tests that word- and byte-level passage deduplication match a brute-force window search."""

import random
from collections import Counter
from itertools import groupby

import pytest

from smeltery.llm import passages, queries, statements
from smeltery.llm.substring_dedup import remove_repeated_word_runs
from smeltery.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    query_duckdb,
    generate_text,
    split_words,
)
from tests.support import assert_matches, to_multiset, collect_rows


def sliding_windows(units, size):
    return [units[i : i + size] for i in range(len(units) - size + 1)]


def remove_repeated_windows(doc_id, units, size, is_repeated):
    starts = [
        i
        for i, window in enumerate(sliding_windows(units, size))
        if is_repeated(window)
    ]
    covered = {start + n for start in starts for n in range(size)}
    covered_runs = (
        list(run)
        for is_covered, run in groupby(range(len(units)), covered.__contains__)
        if is_covered
    )
    spans = tuple((run[0], run[-1] + 1) for run in covered_runs)
    return (
        doc_id,
        len(units),
        spans,
        [unit for i, unit in enumerate(units) if i not in covered],
    )


def brute_force_word_dedup(rows, size):
    texts = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    counts = Counter(
        window for _, words in texts for window in sliding_windows(words, size)
    )
    results = (
        remove_repeated_windows(*row, size, lambda window: counts[window] > 1)
        for row in texts
    )
    return to_multiset((*result, " ".join(deduped)) for *result, deduped in results)


def brute_force_byte_dedup(rows, size):
    texts = [(2**63 if n is None else n, n, (text or "").encode()) for n, text in rows]
    min_ranks = {}
    for rank, _, data in sorted(texts, key=lambda row: -row[0]):
        min_ranks.update(dict.fromkeys(sliding_windows(data, size), rank))
    results = (
        remove_repeated_windows(*row, size, lambda window: min_ranks[window] < rank)
        for rank, *row in texts
    )
    return to_multiset((*result, bytes(deduped)) for *result, deduped in results)


def collect_dedup_results(result_df):
    return to_multiset(
        (doc_id, size, tuple((span["start"], span["end"]) for span in spans), deduped)
        for doc_id, size, spans, deduped in collect_rows(result_df)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return exact and near duplicates, rows sharing a footer, periodic texts and edge cases."""
    rng = random.Random(8)
    source_words = generate_text(1, 400).split()
    footer = generate_text(2, 45)

    def sample_excerpt():
        start = rng.randrange(380)
        return " ".join(
            source_words[start : start + rng.choice([5, 9, 34, 35, 36, 80])]
        )

    texts = [
        f"{generate_text(100 + n, 20)} {footer if n % 3 == 0 else sample_excerpt()}\n{generate_text(n, 3)}"
        for n in range(150)
    ]
    texts += [generate_text(3, 300)] * 12 + [
        generate_text(4, 300).replace(" ", "\t\n", n) for n in (0, 150)
    ]
    texts += (
        [generate_text(5, 34)] * 2
        + [generate_text(6, 35)] * 2
        + ["é" * 24 + "x"] * 2
        + ["ü" * 25] * 2
    )
    texts += [
        "w " * 35,
        "v " * 36,
        "ab " * 400,
        "ab " * 90,
        "x y z " * 70,
        "a" * 900,
        "a" * 51,
    ]
    texts += [
        f"{generate_text(7, 40)} and {generate_text(7, 40)}",
        generate_text(8, 20),
        generate_text(9, 20),
        generate_text(10, 30_000),
    ]
    texts += [
        f"{generate_text(8, 20)} {generate_text(9, 20)}",
        generate_text(10, 30_000)[50_000:90_000],
        *EDGE_CASE_TEXTS,
    ]
    texts += ["".join(rng.choices(["0 ", "1 "], [9, 1], k=300)) for _ in range(10)]
    rng.shuffle(texts)
    duplicate_row = (500, generate_text(11, 60))
    null_id_row = (None, generate_text(12, 60))
    return [
        *enumerate(texts, -20),
        duplicate_row,
        duplicate_row,
        null_id_row,
        null_id_row,
        (None, footer),
    ]


@pytest.fixture(params=["as shipped", "crowded"])
def tiers(request, monkeypatch):
    if request.param == "crowded":
        monkeypatch.setattr(passages, "RARE", 3)
        monkeypatch.setattr(passages, "CROWDED", 9)
        monkeypatch.setattr(passages, "INDEX_UNITS", 5000)


def test_word_dedup_matches_brute_force(spark, rows, tiers):
    result_df = remove_repeated_word_runs(documents(spark, rows), batch_bytes=20_000)
    assert collect_dedup_results(result_df) == brute_force_word_dedup(rows, 35)


def test_byte_dedup_matches_brute_force(spark, rows, tiers):
    result_df = remove_duplicate_substrings(documents(spark, rows), batch_bytes=20_000)
    assert collect_dedup_results(result_df) == brute_force_byte_dedup(rows, 50)


def test_handles_minimum_window_sizes(spark, rows):
    short_rows = [row for row in rows if len(row[1] or "") < 400][:40]
    docs_df = documents(spark, short_rows)
    assert collect_dedup_results(
        remove_repeated_word_runs(docs_df, 2)
    ) == brute_force_word_dedup(short_rows, 2)
    assert collect_dedup_results(
        remove_duplicate_substrings(docs_df, 3)
    ) == brute_force_byte_dedup(short_rows, 3)


@pytest.mark.parametrize("few", [[], [(1, None)], [(1, generate_text(1, 99)), (2, "")]])
def test_handles_input_without_duplicates(spark, few):
    assert collect_dedup_results(
        remove_repeated_word_runs(documents(spark, few))
    ) == brute_force_word_dedup(few, 35)
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, few))
    ) == brute_force_byte_dedup(few, 50)


def test_word_query_matches_reference_sql(spark, small):
    expected = query_duckdb(small, statements.REPEATED_WORD_RUNS)
    assert_matches(queries.repeated_word_runs(spark, small), expected)


def test_byte_query_matches_reference_sql_with_single_file_scan(spark, small):
    result_df = queries.earlier_byte_strings(spark, small)
    assert_matches(result_df, query_duckdb(small, statements.EARLIER_BYTE_STRINGS))
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
