"""Approximate aggregation with mergeable sketches.

Each task builds a partial sketch per group. With a million tasks, these would overload the single
task that does a group's final merge, so they are first merged within a few hundred *shards*.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    spark_partition_id,
    theta_sketch_agg,
    theta_union_agg,
    when,
    xxhash64,
)

from smeltery.functions import ColumnOrName

NUM_SHARDS = 512

# 2 ** 14 HyperLogLog registers or theta hashes, for a standard error of 0.8%.
PRECISION_BITS = 14
# Quantile sketch size, for a rank error below 0.1%.
QUANTILE_ITEMS = 4000
# Number of values tracked and reported per shard. The count error is below 0.07% of all rows.
TRACKED_VALUES, REPORTED_VALUES = 10_000, 2500


class MergeableAggregate(NamedTuple):
    """A two-stage aggregate: ``build`` computes partial results and ``merge`` combines them."""

    build: Column
    merge: Callable[[str], Column]


def row_count() -> MergeableAggregate:
    """Return an aggregate for the exact row count."""
    return MergeableAggregate(count("*"), F.sum)


def distinct_count_sketch(column: ColumnOrName) -> MergeableAggregate:
    """Build a HyperLogLog sketch of the non-null values, at most 16 KiB in size."""
    return MergeableAggregate(
        hll_sketch_agg(_fingerprint(column), PRECISION_BITS), hll_union_agg
    )


def set_sketch(column: ColumnOrName) -> MergeableAggregate:
    """Build a theta sketch of the non-null values, which also supports set intersection."""
    return MergeableAggregate(
        theta_sketch_agg(_fingerprint(column), PRECISION_BITS),
        lambda sketches: theta_union_agg(sketches, PRECISION_BITS),
    )


def quantile_sketch(column: ColumnOrName) -> MergeableAggregate:
    """Build a KLL sketch of integers. Its quantiles are actual input values, not interpolated."""
    return MergeableAggregate(
        kll_sketch_agg_bigint(column, QUANTILE_ITEMS),
        lambda sketches: kll_merge_agg_bigint(sketches, QUANTILE_ITEMS),
    )


def summarize(
    df: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Compute the named aggregates per group, or over all rows if ``keys`` is empty."""
    partial_aggs = [
        aggregate.build.alias(name) for name, aggregate in aggregates.items()
    ]
    final_aggs = [
        aggregate.merge(name).alias(name) for name, aggregate in aggregates.items()
    ]
    return (
        _add_shard_id(df)
        .groupBy(*keys, "_share")
        .agg(*partial_aggs)
        .groupBy(*keys)
        .agg(*final_aggs)
    )


def find_frequent_values(df: DataFrame, min_support: float) -> DataFrame:
    """Find each non-null ``value`` whose count ``estimate`` reaches ``min_support`` of all rows.

    All columns are processed in one scan and identified by ``column_name``. Values are cast to
    strings.
    """
    top_k_exprs = [
        expr(
            f"""transform(approx_top_k(`{name}`, {REPORTED_VALUES}, {TRACKED_VALUES}), top ->
                  struct('{name}' AS column_name, string(top.item) AS value, top.count AS seen))"""
        )
        for name in df.columns
    ]
    total_rows = df.agg(count("*")).scalar()
    return (
        _add_shard_id(df)
        .groupBy("_share")
        .agg(concat(*top_k_exprs).alias("commonest"))
        .select(inline("commonest"))
        .groupBy("column_name", "value")
        .agg(F.sum("seen").alias("estimate"))
        .filter(isnotnull("value") & (col("estimate") >= min_support * total_rows))
    )


def _add_shard_id(df: DataFrame) -> DataFrame:
    return df.withColumn("_share", spark_partition_id() % NUM_SHARDS)


def _fingerprint(column: ColumnOrName) -> Column:
    """Hash values to 64 bits, because sketches would skip empty strings. Nulls are preserved."""
    return when(isnotnull(column), xxhash64(column))
