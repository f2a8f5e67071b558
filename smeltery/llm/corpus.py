"""Shared helpers for corpus operators: word patterns, row keys and hash bucketing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Words are separated by ASCII whitespace, matching `bytes.split`.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset's ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def utf8(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(F.col(col_name).cast("string"), lit("")).cast("binary")


def row_key(*extra_cols: str) -> Column:
    """Build a document key from its id and a content hash, as ids may be null or duplicated."""
    hash_cols = [
        col for name in ("text", *extra_cols) for col in (F.col(name), isnull(name))
    ]
    # Match the nullable fields of a stored key so joins need no cast, which would add a shuffle.
    return struct("doc_id", xxhash64(*hash_cols)).cast(
        "struct<doc_id: long, content: long>"
    )


def with_row_key(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return documents.select(row_key(*extra_cols).alias("key"), struct("*").alias("row"))


def dedup_by_key(keyed_df: DataFrame) -> DataFrame:
    """Keep the first row per key of :func:`with_row_key` output, ordered by document columns."""
    fields = keyed_df.schema["row"].dataType.names
    order_cols = [
        f"row.{name}" for name in DOCUMENT_COLUMNS if name in fields and name != "text"
    ]
    row_num = row_number().over(Window.partitionBy("key").orderBy(*order_cols))
    return keyed_df.withColumn("place", row_num).filter("place = 1").drop("place")


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing ``text`` and recomputing ``n_chars`` if present."""
    updated_df = df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in updated_df.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast("long"))


def compute_num_buckets(
    spark: SparkSession, total_size: float, bucket_size: int
) -> int:
    """Return the bucket count for a target ``bucket_size``, at least one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(total_size / bucket_size))


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(*columns), lit(num_buckets))
