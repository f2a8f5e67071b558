"""Filter out low-quality documents using two fixed rules and a decision list learned from labels.

The decision list is fitted on a bounded sample of labelled documents and compiled to a CASE
expression over per-document statistics. Applying it takes one scan and no shuffle.
"""

import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    struct,
    xxhash64,
)

from smeltery.llm.corpus import utf8
from smeltery.llm.decision_list import Rule, first_match, learn_rules

# The fixed rules reject documents with too few words or too many words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Maps each character-count statistic to the characters it counts.
_COUNTED_CHARS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
}
STATISTICS = [
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_CHARS,
]

# Rule features as (numerator, denominator). Using ratios normalizes for document length.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn ordered rules to reject documents with ``quality`` 0 that pass the fixed rules.

    Labels with a null id, a null quality or no matching document are ignored. If an id has several
    labels, the lowest is used. Returns no rules unless both classes have examples.

    Args:
        max_examples: maximum number of labelled documents to train on, sampled by id hash. Bounds
            both the broadcast ids and the statistics collected to the driver.
    """
    doc_labels = labels.filter("quality IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") == 0).alias("junk"))
    matched_labels = doc_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features = [feature.alias(name) for name, feature in _feature_columns().items()]
    examples = (
        _with_statistics(labelled)
        .orderBy(xxhash64("row.doc_id"), *STATISTICS)
        .limit(max_examples)
        .filter("NOT base_failed")
        .select("row.junk", *features)
        .toArrow()
    )
    columns = {name: examples[name].to_numpy() for name in _RATIOS}
    return learn_rules(columns, examples["junk"].to_numpy().astype(bool))


def evaluate_documents(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each input ``row`` with its statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    ``rejected_by`` is the first matching learned rule. Null or empty text has no words and so fails
    the fixed rules. Each row is evaluated independently on its full text, regardless of its id.
    """
    evaluated = _with_statistics(documents).withColumn(
        "rejected_by", first_match(rules, _feature_columns())
    )
    return evaluated.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))


def drop_rejected(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their original columns."""
    return evaluate_documents(documents, rules).filter("kept").select("row.*")


def _with_statistics(documents: DataFrame) -> DataFrame:
    # Mark the UDF nondeterministic so that filtering on its output does not evaluate it twice.
    stats_udf = arrow_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    counts = stats_udf.asNondeterministic()(utf8()).alias("counts")
    fail_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    with_stats = documents.select(struct("*").alias("row"), counts).select(
        "row", "counts.*"
    )
    return with_stats.withColumn("base_failed", expr(fail_sql))


def _feature_columns() -> dict[str, Column]:
    return {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    codes = np.arange(256)
    # Exclude UTF-8 continuation bytes so that word length is measured in code points.
    is_word_char = ~np.isin(codes, list(string.whitespace.encode())) & (
        codes >> 6 != 0b10
    )
    char_masks = [
        np.isin(codes, list(chars.encode())) for chars in _COUNTED_CHARS.values()
    ]
    char_classes = np.array([is_word_char, *char_masks], np.int64)

    def compute_counts(text: bytes) -> tuple[int, ...]:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        word_chars, *char_counts = char_classes @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        repeat_counts = len(lines) - len(set(lines)), _count_repeated_words(words)
        return len(words), word_chars, len(lines), *repeat_counts, *char_counts

    stats_type = pa.struct(dict.fromkeys(STATISTICS, pa.int64()))
    return pa.array([compute_counts(text.as_py()) for text in texts], stats_type)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once in the text."""
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1)
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW
