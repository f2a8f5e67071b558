"""Bronze layer: the six source feeds, typed but otherwise unmodified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, count, length, when

from smeltery.functions.amounts import total
from smeltery.operators.columns import (
    conform_to_schema,
    count_null_cells,
    filter_computed,
    add_label_columns,
    create_report_df,
    find_nonconforming_columns,
)
from smeltery.plans.loading import PendingWrite, refresh_layer, write_with_metrics
from smeltery.schemas import (
    BIGINT,
    BRONZE,
    DAILY_FEED_LINES,
    DOUBLE,
    FEED_LINES,
    REJECTED_LINE,
    SALES,
    TEXT,
    columns,
    declared_widths,
    text_columns,
)
from smeltery.sources import feeds
from smeltery.sources.dataset import read_table
from smeltery.sources.lines import LineFormat, is_data_line
from smeltery.sources.named_fields import extract_fields_by_name
from smeltery.sources.tables import StoredTable
from smeltery.sources.warehouse import Warehouse

LINE_FORMATS = {feed: LineFormat(schema) for feed, schema in BRONZE.items()}

REPORT_SCHEMA = columns(
    table_name=TEXT,
    row_count=BIGINT,
    rejected_lines=BIGINT,
    null_cells=BIGINT,
    text_chars=BIGINT,
    seconds=DOUBLE,
)


def bronze_table(warehouse: Warehouse, feed: str) -> StoredTable:
    """Return the bronze table for a feed."""
    return warehouse.table("bronze", feed, BRONZE[feed])


def quarantine_table(warehouse: Warehouse) -> StoredTable:
    """``bronze.rejected_lines``: the feed lines that could not be loaded, each with its reason."""
    return warehouse.table("bronze", "rejected_lines", REJECTED_LINE)


def refresh_bronze(
    warehouse: Warehouse,
    feed_dir: str,
    strict: bool = False,
    allow_missing: bool = False,
) -> DataFrame:
    """Overwrite all six bronze tables from the files under ``feed_dir`` and return a load report.

    Args:
        strict: fail on a line that does not match its table's schema, instead of quarantining it.
        allow_missing: truncate the table of a feed that has no files, instead of failing.

    Raises:
        LoadError: identifies the table that failed to load. The bronze layer is left unchanged.
    """
    tables = {feed: bronze_table(warehouse, feed) for feed in BRONZE}
    quarantine = quarantine_table(warehouse)
    quarantine_folders = []

    def write_feed(feed: str) -> PendingWrite:
        lines_df = feeds.scan_feed(warehouse.spark, feed_dir, feed)
        if not allow_missing and lines_df.isEmpty():
            raise FileNotFoundError(f"no file of this feed under {feed_dir}")
        parsed = feeds.parse_feed(lines_df, LINE_FORMATS[feed], feed_dir)
        if strict:
            parsed.require_no_rejects()
        rejected_df = add_label_columns(parsed.rejected, feed=feed)
        quarantine_write = write_with_metrics(
            quarantine, rejected_df, rejected_lines=count("*")
        )
        quarantine_folders.extend(quarantine_write.folders)
        bronze_write = write_with_metrics(
            tables[feed],
            parsed.rows,
            row_count=count("*"),
            null_cells=count_null_cells(BRONZE[feed].names),
            text_chars=sum(total(length(name)) for name in text_columns(BRONZE[feed])),
        )
        return PendingWrite(
            bronze_write.folders, bronze_write.measures | quarantine_write.measures
        )

    report = refresh_layer("bronze", tables, write_feed)
    quarantine.start_over(quarantine_folders)
    quarantine.announce()
    return create_report_df(warehouse.spark, report, REPORT_SCHEMA)


def matches_feed_schema() -> Column:
    """Return whether ``line`` matches the schema of its ``feed``, or null for an unknown feed."""
    return coalesce(
        *(when(col("feed") == feed, fmt.fits()) for feed, fmt in LINE_FORMATS.items())
    )


def find_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the numbered lines, from any feed, that a load would reject, with a ``reason``."""
    reason = coalesce(
        *(when(col("feed") == feed, fmt.reason()) for feed, fmt in LINE_FORMATS.items())
    )
    return lines_df.filter(is_data_line() & ~matches_feed_schema()).withColumn(
        "reason", reason
    )


def conform_lines(lines_df: DataFrame, feed: str) -> feeds.ParsedFeed:
    """Parse a feed's numbered lines into rows with its table's declared columns, types and widths.

    Fields are mapped to columns by each file's header. A rejected line's ``reason`` is ``unbound``,
    or lists the columns whose values cannot be cast or are too long. Values are never truncated.
    """
    schema = BRONZE[feed]
    widths = declared_widths(schema)
    reason = when(
        col("is_bound"), array_join(find_nonconforming_columns(schema, widths), ",")
    )
    fields_df = extract_fields_by_name(
        lines_df.filter(col("feed") == feed), schema.names
    )
    validated_df = fields_df.withColumn("reason", reason.otherwise("unbound"))
    is_valid = col("reason") == ""
    rejected_df = filter_computed(validated_df, ~is_valid).select(REJECTED_LINE.names)
    return feeds.ParsedFeed(
        conform_to_schema(filter_computed(validated_df, is_valid), schema, widths),
        rejected_df,
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset's source files into a new bronze layer and return one report row per table."""
    feed_dir = feeds.restore_feeds(spark, data_dir)
    return refresh_bronze(Warehouse.scratch(spark), feed_dir, allow_missing=True)


def csv_bulk_load(spark: SparkSession, data_dir: str, feed: str = SALES) -> DataFrame:
    """Read one feed from a dataset's source files as typed rows."""
    lines_df = feeds.scan_feed(spark, feeds.restore_feeds(spark, data_dir, feed), feed)
    return feeds.parse_feed(lines_df, LINE_FORMATS[feed]).rows


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a dataset's daily sales files by header into typed rows, quarantining invalid lines."""
    conformed = conform_lines(read_table(spark, data_dir, DAILY_FEED_LINES), SALES)
    quarantine_table(Warehouse.scratch(spark)).replace(conformed.rejected)
    return conformed.rows


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every source line that cannot be loaded, with its first failure reason.

    The reasons, in order, are ``field_count``, ``bad_integer``, ``bad_date`` and ``too_long``.
    """
    quarantine = quarantine_table(Warehouse.scratch(spark))
    quarantine.replace(find_rejected_lines(read_table(spark, data_dir, FEED_LINES)))
    return quarantine.read()
