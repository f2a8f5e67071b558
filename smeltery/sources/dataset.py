"""Dataset folders: one Parquet file or folder per table, named ``<table>.parquet``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from smeltery.schemas import BRONZE, DATASET

# Default as-of date and time for queries over a dataset folder. A dataset is a snapshot, so its
# results should not depend on the current time.
SNAPSHOT_DATE = date(2026, 1, 1)
SNAPSHOT_TIME = datetime(2026, 1, 1)

# The six tables of the bronze or silver layer, keyed by name.
Layer = dict[str, DataFrame]

# Maximum input size per micro-batch while a stream processes a backlog.
BYTES_PER_TRIGGER = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a dataset folder using its declared schema."""
    return spark.read.schema(DATASET[table]).parquet(f"{data_dir}/{table}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> Layer:
    """Read the six bronze tables (typed but not cleansed) from a dataset folder."""
    return {table: read_table(spark, data_dir, table) for table in BRONZE}


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader with a bounded micro-batch size."""
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's existing and newly added files from a dataset folder."""
    # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
    return (
        stream_reader(spark)
        .schema(DATASET[table])
        .parquet(f"{data_dir}/{{{table}.parquet}}")
    )
