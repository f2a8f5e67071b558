"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized result survives executor loss, is computed once however often it is read, and has a
known size, which Spark uses to decide whether it is safe to broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from smeltery.sources.files import Folder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, cleaned up with the current scope or application."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so long-running jobs do not accumulate them."""
    with Folder(spark, _application_folder(spark)).child_for_block("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to truncate the lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return materialized_df, metrics["rows_written"]


def _application_folder(spark: SparkSession) -> str:
    checkpoint_dir = checkpoint_folder(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(
            spark, checkpoint_dir
        ).child_until_exit("smeltery")
    return _application_folders[cache_key]


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()
