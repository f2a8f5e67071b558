"""Operators for merging an incoming batch into an existing table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from smeltery.functions import ColumnOrName, as_column
from smeltery.functions.amounts import default_if_null, total
from smeltery.operators.joins import skew_join, anti_join
from smeltery.sources.scratch import materialize_with_metrics

# Default watermark for a table that has no dates yet.
MIN_WATERMARK = date(1900, 1, 1)


class MergeConflict(ValueError):
    """Multiple source rows match one target row. ``keys`` has ``key`` and ``batch_rows``."""

    def __init__(self, keys: DataFrame, count: int):
        super().__init__(f"{count} stored key(s) are on more than one row of the batch")
        self.keys = keys


def get_high_watermark(
    df: DataFrame, column: str, default: date = MIN_WATERMARK
) -> DataFrame:
    """Return one row whose ``mark`` is the maximum of ``column``, or ``default`` if it has none."""
    return df.agg(default_if_null(F.max(column), default).alias("mark"))


def filter_after_watermark(
    batch: DataFrame, target: DataFrame, column: str, default: date = MIN_WATERMARK
) -> DataFrame:
    """Return the rows of ``batch`` that are strictly after the high watermark of ``target``."""
    return batch.filter(
        col(column) > get_high_watermark(target, column, default).scalar()
    )


def upsert(
    target: DataFrame, source: DataFrame, key: ColumnOrName, update_cols: Sequence[str]
) -> DataFrame:
    """Update ``update_cols`` in matched ``target`` rows and insert unmatched ``source`` rows.

    Null source values overwrite target values, null keys never match, and no rows are deleted.

    Raises:
        MergeConflict: if multiple source rows match a target row, making the result ambiguous.
    """
    key_col = as_column(key).alias("key")
    source_counts = source.groupBy(key_col).agg(F.count("*").alias("batch_rows"))
    is_duplicate = col("batch_rows") > 1
    matched_keys, metrics = materialize_with_metrics(
        skew_join(
            target.select(key_col), source_counts, "key", "key", "inner"
        ).distinct(),
        conflicts=count_if(is_duplicate),
    )
    if metrics["conflicts"]:
        raise MergeConflict(matched_keys.filter(is_duplicate), metrics["conflicts"])

    change = col("_change")
    changes = source.select(key_col, struct(*update_cols).alias("_change"))
    assignments = {
        name: when(change.isNull(), col(name)).otherwise(change[name])
        for name in update_cols
    }
    updated_target = (
        skew_join(target, changes, key, "key").withColumns(assignments).drop("_change")
    )
    inserts = skew_join(source, matched_keys.select("key"), key, "key", "left_anti")
    return updated_target.unionByName(inserts.select(target.columns))


def replace_groups(
    target: DataFrame, source: DataFrame, key: ColumnOrName
) -> DataFrame:
    """Drop the ``target`` rows whose key occurs in ``source``, then append all of ``source``."""
    return anti_join(target, source, key).unionByName(source)


def add_totals(totals: DataFrame, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``deltas`` to ``totals`` by key. Both must have the same keys and additive measures."""
    measures = [total(name).alias(name) for name in totals.columns if name not in keys]
    return totals.unionByName(deltas).groupBy(*keys).agg(*measures)
