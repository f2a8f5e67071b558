"""Daily snapshots computed from deltas, without duplicating each row for every day it is valid."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
    year,
)

from smeltery.functions.amounts import total
from smeltery.operators.columns import union_all
from smeltery.sources.scratch import materialize


def compute_daily_balances(
    deltas: DataFrame, date_col: str, end_date: date
) -> DataFrame:
    """Return running totals for every day from the first delta through ``end_date``.

    Every column of ``deltas`` except ``date_col`` must be an integer measure. Each year's opening
    balance is the net change of all prior years, so the window can be partitioned by year.
    """
    measures = [name for name in deltas.columns if name != date_col]
    sums = [total(name).alias(name) for name in measures]
    daily_deltas = materialize(deltas.groupBy(date_col).agg(*sums)).filter(
        col(date_col) <= end_date
    )

    is_prior_year = col("_opened") > col("_year")
    opening_balances = (
        daily_deltas.groupBy(year(date_col).alias("_year"))
        .agg(F.min(date_col).alias("_first_day"), *sums)
        .withColumn("_opened", explode(sequence("_year", lit(end_date.year))))
        .groupBy("_opened")
        .agg(
            greatest(F.min("_first_day"), expr("make_date(_opened, 1, 1)")).alias(
                "_from"
            ),
            least(lit(end_date), expr("make_date(_opened, 12, 31)")).alias("_through"),
            *(F.sum(when(is_prior_year, col(name))).alias(name) for name in measures),
        )
    )
    day_offset = explode(sequence(lit(0), datediff("_through", "_from")))
    calendar = opening_balances.withColumn("_days_in", day_offset).select(
        date_add("_from", "_days_in").alias(date_col),
        *(when(col("_days_in") == 0, col(name)).alias(name) for name in measures),
    )
    # The range frame covers all rows with the same date, so a calendar row includes its day's delta.
    ytd_window = Window.partitionBy(year(date_col)).orderBy(date_col)
    return (
        union_all([calendar.withColumn("_is_calendar", lit(True)), daily_deltas])
        .withColumns({name: F.sum(name).over(ytd_window) for name in measures})
        .filter("_is_calendar")
        .select(date_col, *measures)
    )
