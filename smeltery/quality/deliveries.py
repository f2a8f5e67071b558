"""File, drift and volume checks for delivery problems that row-level checks cannot detect."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    ltrim,
    percentile,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    trim,
    upper,
    when,
    year,
)
from pyspark.sql.types import StructField

from smeltery.functions.amounts import default_if_null
from smeltery.functions.dates import as_date, int_to_date
from smeltery.functions.text import has_outer_space
from smeltery.operators.checks import any_of
from smeltery.operators.columns import add_label_columns, union_all
from smeltery.plans.bronze import matches_feed_schema
from smeltery.plans.cleansing import SALES_DATES, silver_sales
from smeltery.schemas import (
    BRONZE,
    CONTACTS,
    CUSTOMERS,
    DATE,
    FEED_LINES,
    SALES,
    STAGED_CONTACTS,
    STAGED_CUSTOMERS,
    STAGED_SALES,
    TEXT,
    TIMESTAMP,
)
from smeltery.session import map_concurrently
from smeltery.sources.dataset import SNAPSHOT_DATE, read_table
from smeltery.sources.feeds import assign_line_numbers, scan_feed
from smeltery.sources.lines import is_data_line, line_text

# Maps each loaded table to the dataset's staging table for its deliveries.
STAGED_TABLES = {
    CUSTOMERS: STAGED_CUSTOMERS,
    CONTACTS: STAGED_CONTACTS,
    SALES: STAGED_SALES,
}

# Strings up to this length are treated as categorical codes.
CODE_LENGTH = 2

# A day's baseline volume is the median for its weekday over this many prior weeks. Must be odd.
BASELINE_WEEKS = 7
# A day is anomalous if its volume is off by this factor and this many Poisson standard deviations.
ANOMALY_FACTOR = 1.75
ANOMALY_DEVIATIONS = 5


def build_file_report(lines: DataFrame) -> DataFrame:
    """Summarize numbered feed ``lines`` per file: line counts by load outcome, and header status.

    Fields are mapped by position, so reordered source columns show up only in ``header``, which is
    ``as_declared``, ``different`` or ``missing``. ``repeated_headers`` indicates concatenated
    files; in a feed with only string columns, those headers are loaded as data.
    """
    expected_headers = create_map(
        *(
            lit(text)
            for feed, schema in BRONZE.items()
            for text in (feed, ",".join(schema.names))
        )
    )
    normalized_line = lower(ltrim(line_text(), lit("\N{BYTE ORDER MARK}")))
    is_first = col("line_no") == 1
    matches_header = normalized_line == expected_headers[col("feed")]
    has_valid_header = bool_or(when(is_first, matches_header))
    header_status = (
        when(has_valid_header, "as_declared")
        .when(~has_valid_header, "different")
        .otherwise("missing")
    )
    return (
        lines.filter(col("feed").isin(*BRONZE))
        .withColumn("fits", matches_feed_schema())
        .groupBy("feed", "file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_data_line() & col("fits")).alias("loaded_lines"),
            count_if(is_data_line() & ~col("fits")).alias("rejected_lines"),
            count_if(~is_first & ~is_data_line()).alias("empty_lines"),
            count_if(~is_first & matches_header).alias("repeated_headers"),
            header_status.alias("header"),
        )
    )


def check_feed_folder(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dry-run a load: apply :func:`build_file_report` to a feed folder without storing anything."""

    def read_feed_lines(feed: str) -> DataFrame:
        return add_label_columns(
            assign_line_numbers(scan_feed(spark, feed_dir, feed)), feed=feed
        )

    return build_file_report(
        union_all(map_concurrently(spark, read_feed_lines, BRONZE))
    )


def compute_drift(loaded: DataFrame, staged: DataFrame) -> DataFrame:
    """Measure distribution drift from ``loaded`` for each ``batch_no`` and column of ``staged``.

    Values are compared by pattern. A short code is its own pattern. For other strings and numbers,
    the pattern is the length and whether the value is padded or below 1. For a date, it is whether
    the date falls before, within or over a year after the loaded range, and whether it is later
    than another date in its row. ``drift`` is the total variation distance, i.e. the fraction of
    the batch's values that would have to change pattern to match the loaded distribution. It is
    near 0 for a normal batch, and much higher if two columns were swapped or a unit, format or
    century has changed.
    """
    date_columns = {
        field.name: (
            int_to_date(field.name)
            if field.name in SALES_DATES
            else as_date(field.name)
        )
        for field in loaded.schema
        if field.name in SALES_DATES or field.dataType in (DATE, TIMESTAMP)
    }
    year_percentiles = [
        percentile(year(date_col), [0.01, 0.99]).alias(name)
        for name, date_col in date_columns.items()
    ]
    year_bounds = loaded.agg(*year_percentiles).first() if date_columns else None
    patterns = array(
        [
            (
                _date_pattern(field.name, date_columns, year_bounds)
                if field.name in date_columns
                else _value_pattern(field)
            )
            for field in loaded.schema
        ]
    )
    batch_row_count = F.sum("rows").over(Window.partitionBy("position", "batch_no"))
    loaded_share = F.max(when(isnull("batch_no"), col("share")))
    pattern_window = Window.partitionBy("position", "shape")
    return (
        union_all([staged, loaded])
        .withColumn(
            "days",
            struct(*(date_col.alias(name) for name, date_col in date_columns.items())),
        )
        .select("batch_no", posexplode(patterns).alias("position", "shape"))
        .groupBy("batch_no", "position", "shape")
        .agg(count("*").alias("rows"))
        .withColumn("share", col("rows") / batch_row_count)
        .withColumn(
            "excess", col("share") - default_if_null(loaded_share.over(pattern_window))
        )
        .filter("batch_no IS NOT NULL")
        .groupBy("batch_no", lit(loaded.columns)[col("position")].alias("column_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(if(shape IS NULL, rows, 0))").alias("null_count"),
            expr("sum(greatest(excess, 0))").alias("drift"),
        )
    )


def _value_pattern(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType != TEXT:
        return concat(length(value.cast("string")), lit(" digits "), value < 1)
    code = when(length(trim(value)) <= CODE_LENGTH, upper(trim(value)))
    return coalesce(
        code, concat(length(value), lit(" letters "), has_outer_space(value))
    )


def _date_pattern(name: str, date_columns: Collection[str], year_bounds: Row) -> Column:
    date_col, (min_year, max_year) = col(f"days.{name}"), year_bounds[name] or (
        None,
        None,
    )
    range_label = when(year(date_col) < min_year, "early").when(
        year(date_col) - 1 > max_year, "late"
    )
    range_label = range_label.when(date_col.isNull(), "invalid").otherwise("usual")
    order_label = when(
        any_of(col(f"days.{other}") < date_col for other in date_columns), "follows"
    )
    return when(isnotnull(name), concat_ws(" ", range_label, order_label))


def check_daily_volumes(sales: DataFrame, today: date) -> DataFrame:
    """Assign a volume ``status`` to each day before ``today`` with actual or expected silver sales.

    ``low`` suggests a missing file and ``high`` a duplicate load. A day must deviate from both its
    baseline and the same day of the previous week, so seasonal shifts soon stop being flagged.
    Days with a baseline of zero are ``unknown``, and all others are ``usual``.
    """
    daily_counts = sales.groupBy("sls_order_dt").agg(count("*").alias("lines"))
    prior_counts = sort_array(
        collect_list(expr("if(weeks > 0, lines, NULL)")), asc=False
    )
    daily_stats = (
        daily_counts.withColumn("weeks", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .groupBy(expr("date_add(sls_order_dt, 7 * weeks)").alias("order_date"))
        .agg(
            expr("sum(if(weeks = 0, lines, 0))").alias("line_count"),
            expr("sum(if(weeks = 1, lines, 0))").alias("week_before"),
            # Weeks with no sales are absent but would sort last, so this index is still the median.
            default_if_null(get(prior_counts, BASELINE_WEEKS // 2)).alias(
                "usual_lines"
            ),
        )
    )
    line_count = col("line_count")
    baseline = col("usual_lines")
    status = (
        when(baseline == 0, "unknown")
        .when(
            F.abs(line_count - baseline) <= ANOMALY_DEVIATIONS * sqrt(baseline), "usual"
        )
        .when(line_count * ANOMALY_FACTOR < least(baseline, "week_before"), "low")
        .when(line_count > ANOMALY_FACTOR * greatest(baseline, "week_before"), "high")
        .otherwise("usual")
    )
    should_report = (col("order_date") < today) & (line_count + baseline > 0)
    return daily_stats.filter(should_report).withColumn("status", status)


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded and rejected line counts and header status for each feed file in a dataset."""
    return build_file_report(read_table(spark, data_dir, FEED_LINES))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between each staged batch and a dataset's loaded rows."""
    return union_all(
        add_label_columns(
            compute_drift(
                read_table(spark, data_dir, table),
                read_table(spark, data_dir, staging_table),
            ),
            table_name=table,
        )
        for table, staging_table in STAGED_TABLES.items()
    )


def daily_sales_volume(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return a dataset's sales volume per order date, flagging unusually low or high days."""
    return check_daily_volumes(silver_sales(spark, data_dir), today)
