"""Data quality checks. Each returns the failing rows, so an empty result means the check passed.

Comparisons with null are not flagged unless the check states otherwise.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, nullif, when

from smeltery.functions.amounts import default_if_null, line_amount
from smeltery.functions.text import has_outer_space
from smeltery.operators.columns import filter_computed
from smeltery.operators.joins import skew_join, with_dimensions
from smeltery.sources.scratch import materialize


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with a logical OR."""
    return reduce(or_, conditions)


def find_key_violations(
    df: DataFrame, keys: Sequence[str], flag_null: bool = True
) -> DataFrame:
    """Return duplicate keys, plus null keys if ``flag_null``, with their ``duplicate_count``."""
    conditions = [
        col("duplicate_count") > 1,
        *(isnull(key) for key in keys if flag_null),
    ]
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("duplicate_count"))
        .filter(any_of(conditions))
    )


def find_untrimmed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with leading or trailing spaces in any of ``columns``."""
    return df.filter(any_of(map(has_outer_space, columns)))


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` for each distinct value of ``column``, including null."""
    return df.groupBy(column).agg(F.count("*").alias("row_count"))


def is_out_of_range(column: str, low: object = None, high: object = None) -> Column:
    """Check whether a value is below ``low`` or above ``high``. Omitted bounds are not enforced."""
    return (col(column) < lit(low)) | (col(column) > lit(high))


def find_out_of_range(
    df: DataFrame,
    column: str,
    low: object = None,
    high: object = None,
    flag_null: bool = False,
) -> DataFrame:
    """Return rows where ``column`` is outside the inclusive bounds, or null if ``flag_null``."""
    out_of_range = is_out_of_range(column, low, high)
    return df.filter(out_of_range | isnull(column) if flag_null else out_of_range)


def find_invalid_int_dates(
    df: DataFrame, column: str, low: int, high: int
) -> DataFrame:
    """Return rows whose yyyymmdd integer is out of range, replacing the placeholder 0 with null.

    Eight-digit bounds also catch negative numbers and numbers of the wrong length.
    """
    return find_out_of_range(df, column, low, high).withColumn(
        column, nullif(col(column), lit(0))
    )


def is_out_of_order(earlier_col: str, later_cols: Sequence[str]) -> Column:
    """Check whether ``earlier_col`` is after any of ``later_cols``."""
    return any_of(col(earlier_col) > col(name) for name in later_cols)


def find_order_violations(
    df: DataFrame, earlier_col: str, later_cols: Sequence[str]
) -> DataFrame:
    """Return rows where ``earlier_col`` is after any of ``later_cols``."""
    return filter_computed(df, is_out_of_order(earlier_col, later_cols))


def is_invalid_amount(amount_col: str, quantity_col: str, price_col: str) -> Column:
    """Flag amounts that do not equal a positive quantity times a positive price. Never null."""
    is_valid = (least(quantity_col, price_col) > 0) & (
        line_amount(quantity_col, price_col) == col(amount_col)
    )
    return ~default_if_null(is_valid, False)


def find_amount_violations(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return the distinct null, non-positive or inconsistent combinations in ascending order."""
    columns = [amount_col, quantity_col, price_col]
    return (
        df.filter(is_invalid_amount(*columns))
        .select(columns)
        .distinct()
        .orderBy(columns)
    )


class OrphanCheckResult(NamedTuple):
    """The orphaned ``rows`` and the total number of fact rows checked."""

    rows: DataFrame
    rows_checked: int


def find_orphans(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> OrphanCheckResult:
    """Find fact rows unmatched in at least one dimension, adding columns from those that match.

    ``dimensions`` maps each integer join key, named the same in both tables, to its dimension. The
    full fact table is checked against the keys only; other columns are joined just for the orphans.
    """
    flagged_df = fact
    flag_cols = [f"_has_{key}" for key in dimensions]
    for flag_col, (key, dimension) in zip(flag_cols, dimensions.items()):
        flagged_df = _mark_known_keys(
            flagged_df, dimension.select(key).distinct(), key, flag_col
        )
    observation = Observation()
    observed_df = flagged_df.observe(observation, F.count("*").alias("rows"))
    orphans = materialize(
        observed_df.filter(any_of(map(isnull, flag_cols))).drop(*flag_cols)
    )
    return OrphanCheckResult(
        with_dimensions(orphans, dimensions), observation.get["rows"]
    )


def _mark_known_keys(
    df: DataFrame, keys_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true for keys in ``keys_df``, else null. Contiguous keys skip the join."""
    count, min_key, max_key = keys_df.agg(F.count(key), F.min(key), F.max(key)).first()
    if count == 0 or count == max_key - min_key + 1:
        return df.withColumn(flag_col, when(col(key).between(min_key, max_key), True))
    return skew_join(df, keys_df.withColumn(flag_col, lit(True)), key, key)
