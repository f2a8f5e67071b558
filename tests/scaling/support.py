"""Helpers for capturing the physical plans of a job's writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_write_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write in the block, in order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str, **options: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans
