"""Exact order statistics of integers, without collecting a group's values into a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright, struct, when

# Ranking has two levels: values within bands of 2 ** 20 consecutive integers, then across bands.
# For values up to 10 ** 12 neither step sorts more than about a million rows in one task.
BAND_BITS = 20


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with the non-null ``value`` at each of the named ranks.

    Ranks are 1-based and ascending. Each is a SQL expression over ``group_rows``, the number of
    values in the group. For example, ``(group_rows + 1) div 2`` is the lower median.
    """
    counts = (
        df.dropna(subset=[value])
        .groupBy(*keys, value)
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_band", struct(*keys, shiftright(value, BAND_BITS).alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(f"_band.{key}" for key in keys))
    band_rows = F.sum("_rows")
    bands = counts.groupBy("_band").agg(
        (
            F.sum(band_rows).over(group_window.orderBy("_band._number")) - band_rows
        ).alias("_rows_before"),
        F.sum(band_rows).over(group_window).alias("group_rows"),
    )
    band_window = Window.partitionBy("_band").orderBy(value)
    last_rank = col("_rows_before") + col("_rows_through")
    rank_aggs = [
        F.min(when(last_rank >= expr(rank), col(value))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        counts.withColumn("_rows_through", F.sum("_rows").over(band_window))
        .join(bands, "_band")
        .groupBy(*keys)
        .agg(*rank_aggs)
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values for even counts."""
    middle_ranks = {"_low": "(group_rows + 1) div 2", "_high": "group_rows div 2 + 1"}
    median = (col("_low").cast("double") + col("_high")) / 2
    return get_values_at_ranks(df, keys, value, middle_ranks).select(
        *keys, median.alias(name)
    )
