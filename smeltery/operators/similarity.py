"""String similarity self-join on Levenshtein distance, with blocking.

Small blocks are collected into a single row, so each string is shuffled once. Comparing 64-bit
sketches then prunes nearly all dissimilar pairs, with no false negatives.

Larger blocks are never collected, and avoid an all-pairs comparison.
Each string is split into ``max_edits`` + 3 segments. An edit changes at most one, so three segments
appear unchanged in any match, at most slightly shifted. An equi-join on hashes of these triples
yields the candidate pairs to compare (after Li, Deng, Wang and Feng, "Pass-Join", 2011).
Strings are deduplicated before comparison, and skewed signatures are joined across many tasks.
"""

from collections.abc import Collection, Sequence
from itertools import combinations_with_replacement, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    struct,
    xxhash64,
)

from smeltery.operators.columns import filter_computed
from smeltery.operators.inspection import ensure_min_parallelism
from smeltery.operators.joins import skew_join, tiled_join
from smeltery.sources.scratch import materialize, materialize_with_count

# Up to this many rows per block, an all-pairs sketch comparison is cheaper than shuffling and
# sorting signatures.
TINY_BLOCK = 4096

_INTACT_PARTS = 3


class _EditVariant(NamedTuple):
    """An edit pattern: added length (``longer``), ``intact`` segments and their ``shifts``."""

    longer: int
    intact: tuple[int, ...]
    shifts: tuple[int, ...]


def find_similar_pairs(
    df: DataFrame, id_col: str, block: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Find all ID pairs ``a`` < ``b`` in the same block with strings at most ``max_edits`` apart.

    An edit inserts, deletes or substitutes one character. ``distance`` is the pair's minimum edit
    distance. Rows with a null in any of the given columns are excluded.
    """
    non_null_df = df.dropna(subset=[id_col, *block, text]).select(
        id_col, struct(*block), text
    )
    entries = materialize(non_null_df.toDF("id", "block", "text"))
    block_hash = xxhash64("block")
    block_sizes = entries.groupBy(block_hash.alias("hash")).count()
    large_blocks, large_block_count = materialize_with_count(
        block_sizes.filter(f"count > {TINY_BLOCK}").select("hash")
    )
    if large_block_count:
        small_block_entries = skew_join(
            entries, large_blocks, block_hash, "hash", "left_anti"
        )
        large_block_entries = skew_join(
            entries, large_blocks, block_hash, "hash", "left_semi"
        )
        pairs = _find_pairs_by_sketch(small_block_entries, max_edits).union(
            _find_pairs_by_signature(large_block_entries, max_edits)
        )
    else:
        pairs = _find_pairs_by_sketch(entries, max_edits)
    ordered_ids = least("id", "other_id").alias("a"), greatest("id", "other_id").alias(
        "b"
    )
    return pairs.groupBy(*ordered_ids).agg(F.min("distance").alias("distance"))


def _find_pairs_by_sketch(entries: DataFrame, max_edits: int) -> DataFrame:
    """Find similar pairs in blocks small enough to collect into one row.

    A sketch is a bitmap of hashed character bigrams. An edit clears at most two bits and sets
    at most two.
    """
    sketch_expr = """aggregate(
        sequence(1, greatest(length(member.text), 1)), 0L,
        (bits, place) -> bits | shiftleft(1L, pmod(hash(substring(member.text, place, 2)), 64)))"""
    blocks = (
        entries.groupBy("block")
        .agg(collect_set(struct("id", "text")).alias("members"))
        .filter("size(members) > 1")
        .selectExpr(
            "members", f"transform(members, member -> {sketch_expr}) AS sketches"
        )
    )
    # With an inner explode, Spark would recompute the sketches just to check for an empty array.
    return (
        blocks.selectExpr("*", "posexplode_outer(sketches) AS (nth, own)")
        .selectExpr(
            "members", "nth", "own", "posexplode_outer(sketches) AS (other_nth, other)"
        )
        .filter(f"nth < other_nth AND bit_count(own & ~other) <= {2 * max_edits}")
        .filter(f"bit_count(other & ~own) <= {2 * max_edits}")
        .selectExpr(
            "members[nth].id AS id",
            "members[other_nth].id AS other_id",
            f"levenshtein(members[nth].text, members[other_nth].text, {max_edits}) AS distance",
        )
        .transform(filter_computed, expr("distance >= 0 AND id <> other_id"))
    )


def _find_pairs_by_signature(entries: DataFrame, max_edits: int) -> DataFrame:
    """Find similar pairs in blocks of any size by joining on segment signatures."""
    keyed_entries = entries.selectExpr("id", "struct(block, text) AS spelling")
    text_ids = materialize(keyed_entries.distinct())
    text_counts = materialize(
        text_ids.groupBy("spelling").agg(count("*").alias("holders"))
    )
    exact_matches = text_counts.filter("holders > 1").selectExpr(
        "spelling", "spelling AS other", "0 AS distance"
    )
    text_pairs = materialize(
        _find_similar_texts(text_counts.select("spelling.*"), max_edits).union(
            exact_matches
        )
    )

    pairs_with_left_id = materialize(
        tiled_join(text_pairs, text_ids, "spelling").drop("spelling")
    )
    pairs = tiled_join(pairs_with_left_id, text_ids.toDF("other_id", "other"), "other")
    filtered_pairs = pairs.filter("if(distance = 0, id < other_id, id <> other_id)")
    return filtered_pairs.select("id", "other_id", "distance")


def _find_similar_texts(distinct_texts: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct pairs of unequal strings in the same block at most ``max_edits`` apart."""
    entries = ensure_min_parallelism(distinct_texts)
    edit_variants = _enumerate_edit_variants(max_edits)
    unedited_variants = {
        _EditVariant(0, variant.intact, (0,) * _INTACT_PARTS)
        for variant in edit_variants
    }
    original_signatures = _generate_signatures(
        entries, unedited_variants, max_edits
    ).selectExpr("block AS other_block", "text AS other_text", "signature")
    # Equal-length strings match in both directions, so keep only one ordering.
    return (
        tiled_join(
            _generate_signatures(entries, edit_variants, max_edits),
            original_signatures,
            "signature",
        )
        .filter("(is_longer OR text < other_text) AND block = other_block")
        .selectExpr(
            "struct(block, text) AS spelling",
            "struct(block, other_text AS text) AS other",
            f"levenshtein(text, other_text, {max_edits}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _enumerate_edit_variants(max_edits: int) -> set[_EditVariant]:
    """Enumerate the patterns of up to ``max_edits`` edits that do not shorten a string."""
    segments = range(max_edits + _INTACT_PARTS)
    variants = set()
    for edits in combinations_with_replacement(
        product(segments, (-1, 0, 1)), max_edits
    ):
        edited_segments = {segment for segment, _ in edits}
        intact = tuple(
            segment for segment in segments if segment not in edited_segments
        )[-_INTACT_PARTS:]
        shifts = tuple(
            sum(delta for segment, delta in edits if segment < intact_segment)
            for intact_segment in intact
        )
        if (length_delta := sum(delta for _, delta in edits)) >= 0:
            variants.add(_EditVariant(length_delta, intact, shifts))
    return variants


def _generate_signatures(
    entries: DataFrame, variants: Collection[_EditVariant], max_edits: int
) -> DataFrame:
    """Generate one signature per entry and variant by hashing the variant's intact segments."""
    num_segments = max_edits + _INTACT_PARTS
    hash_inputs = []
    for i in range(1, _INTACT_PARTS + 1):
        segment, shift = f"get(variant, {i})", f"get(variant, {i + _INTACT_PARTS})"
        start, end = (
            f"int(({segment} + {offset}) * original div {num_segments})"
            for offset in (0, 1)
        )
        hash_inputs += [
            segment,
            f"substring(text, {start} + {shift} + 1, {end} - {start})",
        ]
    signature = xxhash64("block", "original", *map(expr, hash_inputs))
    return (
        entries.withColumn("length", length("text"))
        .withColumn("variant", explode(_as_arrays(variants)))
        .withColumn("original", expr("length - variant[0]"))
        .withColumn("signature", signature)
        .selectExpr("block", "text", "signature", "length > original AS is_longer")
    )


def _as_arrays(variants: Collection[_EditVariant]) -> Column:
    """Build a nested array literal with each variant flattened in field order."""
    flattened = (
        (length_delta, *intact, *shifts)
        for length_delta, intact, shifts in sorted(variants)
    )
    array_exprs = (f"array({', '.join(map(str, values))})" for values in flattened)
    return expr(f"array({', '.join(array_exprs)})")
