"""Column helpers for conforming DataFrames to a table's schema."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    from_json,
    inline,
    length,
    lit,
    localtimestamp,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from smeltery.functions import ColumnOrName, as_column
from smeltery.schemas import LOAD_TIME_COLUMN


def conform_to_schema(
    rows: DataFrame, schema: StructType, max_lengths: Mapping[str, int] | None = None
) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to their declared types.

    A string that exceeds its limit in ``max_lengths`` fails the job instead of being truncated.
    """
    if rows.schema.simpleString() != schema.simpleString():
        rows = rows.select([col(field.name).cast(field.dataType) for field in schema])
    if max_lengths:
        rows = rows.withColumns(
            {
                name: _enforce_max_length(name, max_length)
                for name, max_length in max_lengths.items()
            }
        )
    return rows


def find_nonconforming_columns(
    schema: StructType, max_lengths: Mapping[str, int]
) -> Column:
    """Return the names of the columns in each row that would fail :func:`conform_to_schema`."""

    def is_nonconforming(field: StructField) -> Column:
        value = col(field.name)
        if field.name in max_lengths:
            return length(value) > max_lengths[field.name]
        return value.isNotNull() & value.try_cast(field.dataType).isNull()

    return array_compact(
        array([when(is_nonconforming(field), field.name) for field in schema])
    )


def _enforce_max_length(column: str, max_length: int) -> Column:
    length_error = raise_error(lit(f"{column} holds more than {max_length} characters"))
    return when(length(column) > max_length, length_error).otherwise(col(column))


def project(rows: DataFrame, column_mapping: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select columns using a mapping from output name to source column or expression."""
    return rows.select(
        [as_column(source).alias(name) for name, source in column_mapping.items()]
    )


def filter_computed(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter ``rows`` without predicate pushdown, for conditions on expensive computed columns.

    Pushdown would inline the column expressions at every reference. That repeats the work and can
    make a stage's generated code too large for the JVM to compile. This filters with ``explode``
    instead, which Spark does not push down and which keeps a row only if its array has an element.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(1))))).drop(
        "_kept"
    )


def trim_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from ``columns``."""
    return rows.withColumns({name: trim(name) for name in columns})


def add_load_timestamp(rows: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Append a load timestamp column set to ``loaded_at``, which defaults to the current time."""
    timestamp = localtimestamp() if loaded_at is None else lit(loaded_at.isoformat())
    return rows.withColumn(LOAD_TIME_COLUMN, timestamp.cast("timestamp_ntz"))


def add_label_columns(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the source of ``rows``."""
    return rows.select(*[lit(value).alias(name) for name, value in labels.items()], "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_null_cells(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for the total number of nulls across ``columns``."""
    return expr(" + ".join(f"count_if(`{name}` IS NULL)" for name in columns))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small job report DataFrame from ``records`` without starting Python workers."""
    records_json = json.dumps(list(records), default=lambda value: value.isoformat())
    parsed = from_json(lit(records_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))
