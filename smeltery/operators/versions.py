"""Deduplication, validity periods and as-of joins for tables with multiple versions per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc_nulls_last,
    floor,
    lead,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from smeltery.functions import ColumnOrName, as_column
from smeltery.functions.dates import as_date
from smeltery.operators.joins import compute_salt, skew_join
from smeltery.sources.scratch import materialize

# Maximum number of versions of a key that an as-of join compares a row with in one step.
VERSIONS_PER_ERA = 64


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a hot key shuffles at
    most ``limit`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def keep_latest_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    time_col: str,
    tie_breakers: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the latest row per key. Null times rank last, and ``tie_breakers`` resolve ties."""
    return keep_first(df, keys, [desc_nulls_last(time_col), *tie_breakers])


def derive_validity(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    start: str,
    end: str,
    tie_breakers: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or null for the last version.

    Rows superseded on the same day are resolved within salted partitions of each key and day. Only
    the last row per salt and day enters the key-wide window, so its size is bounded by the date
    range no matter how many versions the key has.
    """
    day = as_date(start)
    order_by = [start, *tie_breakers]
    day_window = Window.partitionBy(*keys, day, "_slice").orderBy(*order_by)
    superseded_same_day = col("_followed")
    superseded_salt = when(superseded_same_day, xxhash64(day, "_slice"))
    key_window = Window.partitionBy(*keys, superseded_salt).orderBy(*order_by)
    next_start = when(superseded_same_day, day).otherwise(lead(day).over(key_window))
    return (
        df.withColumn("_slice", compute_salt(df))
        .withColumn("_followed", lead("_slice").over(day_window).isNotNull())
        .withColumn(end, date_sub(next_start, 1))
        .drop("_slice", "_followed")
    )


def filter_current_versions(df: DataFrame, end: str) -> DataFrame:
    """Return the current versions, whose ``end`` is null."""
    return df.filter(col(end).isNull())


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: ColumnOrName,
    version_key: str,
    day: str,
    start: str,
) -> DataFrame:
    """Join each row to the latest version of its key that started on or before its ``day``.

    ``versions`` must have one row per key and ``start`` date. Unmatched rows get nulls. For long
    histories, each row is first matched to a bucket of consecutive versions (``_era``) to avoid
    comparing it with the whole history.
    """
    history_window = Window.partitionBy(version_key).orderBy(start)
    version_bucket = floor((row_number().over(history_window) - 1) / VERSIONS_PER_ERA)
    valid_until = lead(unix_date(start), default=2**31 - 1).over(history_window)
    periods = materialize(
        versions.dropna(subset=[version_key, start]).withColumns(
            {"_era": version_bucket, "_from": unix_date(start), "_until": valid_until}
        )
    )
    key, left_df = as_column(key), df
    condition = (col("_from") <= unix_date(day)) & (unix_date(day) < col("_until"))
    if not periods.filter("_era > 0").isEmpty():
        bucket_bounds = periods.groupBy(version_key, col("_era").alias("_own_era")).agg(
            F.min("_from").alias("_from"), F.max("_until").alias("_until")
        )
        left_df = skew_join(df, bucket_bounds, key, version_key, also=condition).drop(
            "_from", "_until"
        )
        condition &= col("_own_era") == col("_era")
    joined = skew_join(left_df, periods, key, version_key, also=condition, keys_like=df)
    return joined.drop("_own_era", "_era", "_from", "_until")
