"""Tests that quality metrics match their definitions and learned rules generalize to new data."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from smeltery.llm import quality_rules, queries
from smeltery.llm.corpus import read_corpus_table
from smeltery.llm.decision_list import Rule, Threshold, first_match, learn_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, read_dataset_rows, make_df, collect_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_query_metrics_match_brute_force(spark, small):
    actual = queries.quality_results(spark, small).toArrow()
    expected = [
        (row[0], *brute_force_quality_metrics(row[1]))
        for row in read_dataset_rows(small, "documents")
    ]
    assert to_multiset(actual.select(["doc_id", *BASE_COLUMNS])) == to_multiset(
        expected
    )
    assert (True, True) not in to_multiset(actual.select(["base_failed", "kept"]))


def test_base_rules_on_edge_case_texts_and_boundary_values(spark):
    repeated_prefix = "a b c d e x a b c d e "
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\nx\n x\n \n \nx\r\nx",
        "#<|>*$%&!",
        generate_text(1, 60_000),
    ]
    texts += [
        generate_text(2, 9),
        generate_text(2, 10),
        generate_text(2, 10),
        repeated_prefix + generate_text(3, 38),
        repeated_prefix + generate_text(3, 39),
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    evaluated_df = quality_rules.evaluate_documents(docs_df, []).select(
        "row.text", *BASE_COLUMNS
    )
    assert to_multiset(evaluated_df) == to_multiset(
        (text, *brute_force_quality_metrics(text)) for text in texts
    )
    filtered_df = quality_rules.drop_rejected(docs_df, [])
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == 4


def test_learned_rules_generalize_to_holdout_set(spark, medium):
    docs_df, labels_df = (
        read_corpus_table(spark, medium, name) for name in ("documents", "labels")
    )
    rules = quality_rules.learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    evaluated_df = quality_rules.evaluate_documents(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_matrix = to_multiset(
        evaluated_df.filter("NOT base_failed").select("row.quality", "kept")
    )
    assert confusion_matrix[0, False] >= 9 * max(1, confusion_matrix[0, True])
    assert confusion_matrix[1, True] >= 99 * max(1, confusion_matrix[1, False])


def test_learns_no_rules_without_usable_labels_or_documents(spark):
    docs_df = documents(spark, [(n, generate_text(n, 30)) for n in range(9)])
    unusable_labels = [(None, 0), (1, None), (99, 0), (2, 1), (2, 1)]
    labels_df = with_conflicting_columns(
        make_df(spark, unusable_labels, "doc_id long, quality int")
    )
    assert quality_rules.learn_quality_rules(docs_df, labels_df) == []
    assert quality_rules.learn_quality_rules(documents(spark, []), labels_df) == []
    assert quality_rules.drop_rejected(documents(spark, []), []).isEmpty()


def test_sequential_covering_learns_both_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(5)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    predicted = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (predicted == true_labels).mean() > 0.99
    assert sum(len(rule.thresholds) for rule in rules) <= 8


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(6)
    features = {"a": rng.random(3000), "constant": np.zeros(3000)}
    for labels in (rng.random(3000) < 0.2, np.ones(3000, bool), np.zeros(3000, bool)):
        assert learn_rules(features, labels) == []


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule((Threshold("n", True, 1.5), Threshold("n", False, 2.5))),
        Rule((Threshold("n", True, 0.5),)),
    ]
    matches = collect_rows(spark.range(4).select(first_match(rules, {"n": col("id")})))
    assert matches == [(None,), ("n > 0.5",), ("n > 1.5 and n <= 2.5",), ("n > 0.5",)]
