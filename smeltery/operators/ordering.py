"""Global row numbers and running totals.

An unpartitioned window would move the whole table into a single task. Instead, the table is sorted
into range partitions in parallel, and each partition is offset by the size of the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from smeltery.functions import ColumnOrName, number_array
from smeltery.functions.amounts import default_if_null, total
from smeltery.operators.joins import compute_salt
from smeltery.sources.scratch import materialize


def assign_sequential_keys(
    df: DataFrame, order_by: Sequence[ColumnOrName], key_col: str
) -> DataFrame:
    """Prepend ``key_col``, a gapless sequence that starts at 1 and follows ``order_by``.

    Only identical rows should tie on ``order_by``. The keys are fixed by this call and remain
    stable across repeated reads of the result.
    """
    sorted_df = _sort_into_ranges(df, order_by)
    row_number = _global_row_number(_summarize_ranges(sorted_df))
    return sorted_df.select(row_number.alias(key_col), *df.columns)


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount_col: str
) -> DataFrame:
    """Add ``rank``, and the ``running_total`` and ``grand_total`` of the integer ``amount_col``."""
    sorted_df = _sort_into_ranges(df, order_by)
    range_summaries = _summarize_ranges(sorted_df, total(amount_col).alias("amount"))
    offsets, grand_total = {}, 0
    for summary in range_summaries:
        offsets[summary["_range"]] = grand_total
        grand_total += summary["amount"]
    running_window = Window.partitionBy("_range").orderBy("_position")
    return sorted_df.select(
        *df.columns,
        _global_row_number(range_summaries).alias("rank"),
        (
            _lookup_by_range(offsets)
            + default_if_null(F.sum(amount_col).over(running_window))
        ).alias("running_total"),
        lit(grand_total).cast("long").alias("grand_total"),
    )


def _sort_into_ranges(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df`` and add each row's range partition ID and consecutive position within it.

    Salting lets a long run of ties span partitions. Spark resamples range boundaries for every
    job, so the result is materialized before anything is counted.
    """
    salted_df = df.withColumn("_slice", compute_salt(df))
    sorted_df = salted_df.orderBy(*order_by, "_slice").drop("_slice")
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _summarize_ranges(sorted_df: DataFrame, *measures: Column) -> list[Row]:
    """Collect one small summary row per range, in order: at most one per shuffle partition."""
    base_aggs = count("*").alias("size"), F.min("_position").alias("first_position")
    return sorted(sorted_df.groupBy("_range").agg(*base_aggs, *measures).collect())


def _global_row_number(range_summaries: list[Row]) -> Column:
    offsets, first_row_number = {}, 1
    for summary in range_summaries:
        offsets[summary["_range"]] = first_row_number - summary["first_position"]
        first_row_number += summary["size"]
    return col("_position") + _lookup_by_range(offsets)


def _lookup_by_range(values: dict[int, int]) -> Column:
    dense_values = (values.get(index, 0) for index in range(max(values, default=0) + 1))
    return number_array(dense_values, "long")[col("_range")]
