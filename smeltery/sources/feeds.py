"""Read and write comma-separated feed files, each with one header line.

Files are read as text rather than with Spark's CSV reader, which silently drops blank-looking lines
and cannot report a malformed line's number. Large files are read in parallel, in blocks.

A feed's files, or the folders containing them, are named after its table: the name starts with the
table name, case-insensitively and with an optional ``crm_`` or ``erp_`` prefix. They are located in
the feed folder or one level below it. For example, ``source_erp/LOC_A101.csv`` and
``erp_loc_a101/monday.csv`` both belong to the locations feed.
"""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lag,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    repeat,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery.operators.columns import create_empty_df
from smeltery.operators.joins import skew_join
from smeltery.schemas import BIGINT, BRONZE, FEED_LINES, TEXT, columns
from smeltery.sources.dataset import read_table, stream_reader
from smeltery.sources.files import Folder, escape_glob
from smeltery.sources.lines import LineFormat, is_data_line
from smeltery.sources.scratch import materialize, materialize_with_metrics, scratch_path

# Restored files are split into chunks of this many lines, so no single task writes a huge file.
LINES_PER_PIECE = 250_000

_BLOCK_KEY_COLUMNS = ["file_name", "block"]
_SOURCE_FILE_NAMES = "delivered_names"
_CHUNK_PATH_PATTERN = r"/file=(\w+)/skipped=(-?\d+)/[^/]+$"


class RejectedLineError(ValueError):
    """Raised when a line does not match its table's schema and the caller allows no rejects."""


class ParsedFeed(NamedTuple):
    """Typed ``rows``, and ``rejected`` lines with their file name, line number and reason."""

    rows: DataFrame
    rejected: DataFrame

    def require_no_rejects(self) -> None:
        """Raise :class:`RejectedLineError` if any line was rejected."""
        if reject := self.rejected.select("file_name", "line_no", "reason").first():
            raise RejectedLineError(
                f"{reject.file_name}, line {reject.line_no}: {reject.reason}"
            )


def build_feed_glob(feed_dir: str, feed: str) -> str:
    """Build a glob that matches a feed's files and folders under ``feed_dir``."""

    def make_case_insensitive(text: str) -> str:
        return "".join(
            f"[{char}{char.upper()}]" if char.isalpha() else char for char in text
        )

    system, name = map(make_case_insensitive, feed.split("_", 1))
    return escape_glob(feed_dir) + "/{,*/}{,feed=}" + f"{{,{system}_}}{name}*"


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines under ``path``, each with its source file and block offset."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def scan_feed(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    """Read a feed's files, if any, with :func:`scan_text`. Other files are not opened."""
    try:
        return scan_text(spark.read, build_feed_glob(feed_dir, feed))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, columns(file_name=TEXT, block=BIGINT, line=TEXT))


def scan_feed_stream(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    """Like :func:`scan_feed`, but stream the existing and newly added files."""
    return scan_text(stream_reader(spark), build_feed_glob(feed_dir, feed))


def parse_feed(
    raw_df: DataFrame, line_format: LineFormat, feed_dir: str | None = None
) -> ParsedFeed:
    """Parse :func:`scan_text` output into typed rows and rejects, skipping headers and empty lines.

    The files are read twice, and valid lines are never shuffled. The first pass stores the invalid
    lines and counts the lines per block to derive line numbers. The second parses the valid lines.
    If the scanned ``feed_dir`` is given, rejects get their original file names and line numbers
    from :func:`restore_source_positions`.
    """
    lines_df = _with_position(raw_df)
    stats_df = materialize(_compute_line_stats(lines_df, fits=line_format.fits()))
    blocks_df, matching_header_count = _summarize_blocks(stats_df)
    rejected_df = (
        _with_line_no(
            stats_df.filter("misfit IS NOT NULL").select(
                *_BLOCK_KEY_COLUMNS, "misfit.*"
            ),
            blocks_df,
        )
        .filter(is_data_line())
        .withColumn("reason", line_format.reason())
    )
    # Validation already drops headers unless they look like data, as in an all-text table.
    data_df = (
        _with_line_no(lines_df, blocks_df).filter(is_data_line())
        if matching_header_count
        else raw_df
    )
    rejected_df = (
        restore_source_positions(rejected_df, feed_dir) if feed_dir else rejected_df
    )
    return ParsedFeed(line_format.rows(data_df), rejected_df)


def assign_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Return every line of :func:`scan_text` output with its ``file_name`` and ``line_no``."""
    lines_df = _with_position(raw_df)
    blocks_df, _ = _summarize_blocks(_compute_line_stats(lines_df, fits=lit(True)))
    return _with_line_no(lines_df, blocks_df)


def _with_position(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("position", monotonically_increasing_id())


def _compute_line_stats(lines_df: DataFrame, fits: Column) -> DataFrame:
    """Return one row per invalid line (``misfit``), plus one per block for its valid lines."""
    invalid_line = when(~fits, struct("position", "line")).alias("misfit")
    return lines_df.groupBy(*_BLOCK_KEY_COLUMNS, invalid_line).agg(
        F.min("position").alias("first_position"), count("*").alias("size")
    )


def _summarize_blocks(stats_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each block's scan and line offsets, and the number of headers matching the format."""
    block_window = Window.partitionBy("file_name").orderBy("block")
    blocks_df, metrics = materialize_with_metrics(
        stats_df.groupBy(_BLOCK_KEY_COLUMNS)
        .agg(
            min_by(isnull("misfit"), "first_position").alias("first_line_fits"),
            F.min("first_position").alias("first_position"),
            F.sum("size").alias("size"),
        )
        .withColumn("lines_before", F.sum("size").over(block_window) - col("size")),
        fitting_headers=expr("count_if(lines_before = 0 AND first_line_fits)"),
    )
    return blocks_df, metrics["fitting_headers"]


def _with_line_no(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Derive line numbers from scan positions. The job fails if block order differs across scans."""
    line_no = expr(
        """CASE WHEN position >= first_position AND position < first_position + size
                THEN lines_before + position - first_position + 1
                ELSE raise_error(file_name || ' was read differently twice; load it again') END"""
    )
    return lines_df.join(blocks_df, _BLOCK_KEY_COLUMNS, "left").select(
        "file_name", line_no.alias("line_no"), "line"
    )


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or folder as typed rows, failing on any invalid line. Text may be any length."""
    parsed = parse_feed(scan_text(spark.read, path), LineFormat(schema, width=None))
    parsed.require_no_rejects()
    return parsed.rows


def write_feed_files(lines_df: DataFrame, feed_dir: str) -> None:
    """Write a table of source lines to a feed folder, splitting each file into chunks.

    Each chunk starts with a header line, which is empty unless the chunk contains the original
    header. Gaps in the line numbers are padded with empty lines, and the chunk's path records its
    line offset. Source file names may be invalid on the target file system, so paths use a hash of
    the name, and a small lookup table alongside the feeds maps hashes back to names.
    """
    chunk_cols = ["feed", "file", "skipped"]
    wrapped_line_no = (
        f"pmod(pmod(line_no, {LINES_PER_PIECE}) - 2, {LINES_PER_PIECE}) + 2"
    )
    chunk_line_no = expr(f"if(line_no = 1, 1, {wrapped_line_no})")
    chunked_df = lines_df.withColumns(
        {
            "file": md5("file_name"),
            "place": chunk_line_no,
            "skipped": col("line_no") - chunk_line_no,
        }
    )
    chunk_window = Window.partitionBy(chunk_cols).orderBy("place")
    gap = col("place") - lag("place", default=0).over(chunk_window)
    padded_line = concat(repeat(lit("\n"), (gap - 1).cast("int")), "line")
    output_df = chunked_df.withColumn("line", padded_line).sortWithinPartitions(
        *chunk_cols, "place"
    )
    output_df.select(*chunk_cols, "line").write.partitionBy(chunk_cols).text(
        feed_dir, lineSep="\n"
    )
    names_df = chunked_df.selectExpr("file", "file_name AS delivered").distinct()
    names_df.write.parquet(f"{feed_dir}/{_SOURCE_FILE_NAMES}")


def restore_source_positions(lines_df: DataFrame, feed_dir: str) -> DataFrame:
    """Map numbered lines from a feed folder back to their original file names and line numbers."""
    spark = lines_df.sparkSession
    if not Folder(spark, feed_dir).contains(_SOURCE_FILE_NAMES):
        return lines_df
    reader = spark.read.schema(columns(file=TEXT, delivered=TEXT))
    names_df = reader.parquet(f"{escape_glob(feed_dir)}/{_SOURCE_FILE_NAMES}")
    file_hash, line_offset = (
        regexp_extract("file_name", _CHUNK_PATH_PATTERN, group) for group in (1, 2)
    )
    source_cols = {
        "file_name": coalesce("delivered", "file_name"),
        "line_no": col("line_no") + coalesce(line_offset.try_cast("long"), lit(0)),
    }
    return (
        skew_join(lines_df, names_df, file_hash, "file")
        .withColumns(source_cols)
        .drop("delivered")
    )


def restore_feeds(spark: SparkSession, data_dir: str, *feeds: str) -> str:
    """Restore a dataset's ``feeds`` (default: all six) to a new feed folder and return its path."""
    feed_dir = scratch_path(spark, "feeds")
    lines_df = read_table(spark, data_dir, FEED_LINES)
    write_feed_files(lines_df.filter(col("feed").isin(*(feeds or BRONZE))), feed_dir)
    return feed_dir
