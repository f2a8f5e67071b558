"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969)."""

from collections.abc import Mapping
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

_ITERATIONS = 30
_INITIAL_AGREEMENT = 0.9


def estimate_chance_agreement(field_values: DataFrame) -> dict[str, float]:
    """Estimate each ``field``'s u-probability: the chance that two random non-null values agree."""
    counts = (
        field_values.dropna()
        .groupBy("field", "value")
        .agg(F.count("*").cast("double").alias("n"))
    )
    u_prob = expr("(sum(n * (n - 1)) + 1) / (sum(n) * (sum(n) - 1) + 2)")
    return dict(counts.groupBy("field").agg(u_prob).collect())


def with_match_probability(
    pairs: DataFrame, u_probs: Mapping[str, float], num_records: int
) -> DataFrame:
    """Add the ``probability`` that both records of a candidate pair refer to the same entity.

    ``pairs`` has a boolean column per field in ``u_probs``: whether the records agree on it, or
    null if either value is missing. Expectation maximization estimates the number of matches among
    all possible pairs of ``num_records`` records, and how often matches agree on each field (the
    m-probabilities). It needs only the count of each agreement pattern, of which there are at most
    3 ** fields.
    """
    fields = list(u_probs)
    pattern_counts = {
        tuple(row[:-1]): row[-1] for row in pairs.groupBy(fields).count().collect()
    }
    total_pairs = max(num_records * (num_records - 1) / 2, 1)
    num_matches, m_probs = sum(pattern_counts.values()) / 2, dict.fromkeys(
        fields, _INITIAL_AGREEMENT
    )

    def bayes_factor(field: str, agrees: bool | None) -> float:
        if agrees is None:
            return 1.0
        if agrees:
            return m_probs[field] / u_probs[field]
        return (1 - m_probs[field]) / (1 - u_probs[field])

    def prior_odds() -> float:
        return num_matches / (total_pairs - num_matches + 1)

    for _ in range(_ITERATIONS):
        expected_matches = {}
        for pattern, count in pattern_counts.items():
            odds = prior_odds() * prod(map(bayes_factor, fields, pattern))
            expected_matches[pattern] = count * odds / (1 + odds)
        num_matches = sum(expected_matches.values())
        for index, field in enumerate(fields):
            agreed = sum(
                weight for pattern, weight in expected_matches.items() if pattern[index]
            )
            compared = sum(
                weight
                for pattern, weight in expected_matches.items()
                if pattern[index] is not None
            )
            m_probs[field] = (agreed + _INITIAL_AGREEMENT) / (compared + 1)

    odds = lit(prior_odds())
    for field in fields:
        agrees, agree_factor, disagree_factor = (
            col(field),
            bayes_factor(field, True),
            bayes_factor(field, False),
        )
        odds *= when(agrees, agree_factor).when(~agrees, disagree_factor).otherwise(1)
    return pairs.withColumn("probability", odds / (1 + odds))
