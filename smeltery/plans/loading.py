"""Shared helpers for full loads."""

import logging
import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation

from smeltery.session import map_concurrently
from smeltery.sources.tables import Batch, PartitionSpec, StoredTable
from smeltery.sources.warehouse import FULL_LOAD

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a table fails to load. ``table`` is its layer-qualified name."""

    def __init__(self, table: str, cause: Exception, batch_no: int | None = None):
        batch_suffix = "" if batch_no is None else f" from delivery {batch_no}"
        super().__init__(f"loading {table}{batch_suffix} failed: {cause}")
        self.table = table


class PendingWrite(NamedTuple):
    """An uncommitted write: its output ``folders`` and its row metrics (``measures``)."""

    folders: list[str]
    measures: dict


def write_with_metrics(
    table: StoredTable,
    df: DataFrame,
    partition_spec: PartitionSpec | None = None,
    **metrics: Column,
) -> PendingWrite:
    """Stage ``df`` for ``table`` and collect the named aggregate ``metrics``."""
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    if partition_spec is not None:
        # Partitioning requires a shuffle, and Spark loses observations below an empty shuffle.
        folders = table.write(df, partition_spec)
        return PendingWrite(
            folders, table.read(folders).agg(*metric_exprs).first().asDict()
        )
    observation = Observation()
    return PendingWrite(
        table.write(df.observe(observation, *metric_exprs)), observation.get
    )


def refresh_layer(
    layer: str,
    tables: Mapping[str, StoredTable],
    write_table: Callable[[str], PendingWrite],
) -> list[dict]:
    """Overwrite all ``tables`` and return one report record per table.

    ``write_table`` takes a table name. Tables are written concurrently and committed only after all
    writes succeed, so a failed load leaves the previous layer in place. SQL reads of a committed
    table fail until all tables are committed, so no query mixes two loads.
    """

    def timed_write(name: str) -> PendingWrite:
        start_time = time.monotonic()
        try:
            folders, metrics = write_table(name)
        except Exception as exc:
            raise LoadError(f"{layer}.{name}", exc) from exc
        elapsed_seconds = time.monotonic() - start_time
        return PendingWrite(
            folders, {"table_name": name, **metrics, "seconds": elapsed_seconds}
        )

    spark = next(iter(tables.values())).spark
    pending_writes = map_concurrently(spark, timed_write, tables)
    batch = Batch(FULL_LOAD, 1 + max(table.full_loads() for table in tables.values()))
    for table, pending_write in zip(tables.values(), pending_writes):
        table.start_over(pending_write.folders, batch)
        log.info("loaded %s: %s", layer, pending_write.measures)
    for table in tables.values():
        table.announce()
    return [pending_write.measures for pending_write in pending_writes]
