"""Query plan inspection helpers. They affect the choice of join strategy, never the results."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

# Sources with a deterministic row order, and plan nodes that preserve it.
_ORDER_PRESERVING_NODES = {
    "HadoopFsRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}

# The number of rows, even wide ones, that one task can sort or group without spilling.
ROWS_PER_TASK = 500_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on file sizes for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([bkmgtp]?)", threshold.lower()).groups()
    return estimate_size_bytes(df) <= int(number) * 1024 ** "bkmgtp".index(unit)


def has_deterministic_order(df: DataFrame) -> bool:
    """Check whether all plan nodes preserve order, so a retried task sees the same row order."""
    stack = [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        unwrapped = node.relation() if node.nodeName() == "LogicalRelation" else node
        if unwrapped.getClass().getSimpleName() not in _ORDER_PRESERVING_NODES:
            return False
        children = node.children()
        stack += map(children.apply, range(children.size()))
    return True


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer input files than cores. Use before a row fan-out."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) >= num_cores else df.repartition(num_cores)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that keeps rows per task bounded as ``row_count`` grows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )
