"""Partitioning strategies for stored tables, so updates rewrite only the affected partitions."""

from pyspark.sql.functions import month, year

from smeltery.functions import ColumnOrName
from smeltery.functions.amounts import default_if_null
from smeltery.operators.inspection import estimate_size_bytes
from smeltery.sources.tables import PartitionSpec, StoredTable

# Minimum table size at which rewriting a few monthly partitions is faster than a full rewrite.
MONTHLY_FROM_BYTES = 32 * 2**20


def by_month(day: ColumnOrName) -> PartitionSpec:
    """Return a ``month=yyyymm`` partition spec for ``day``. Null dates go to ``month=0``."""
    return PartitionSpec("month", default_if_null(year(day) * 100 + month(day)))


def partition_by_month_if_large(
    table: StoredTable, day: ColumnOrName
) -> PartitionSpec | None:
    """Return :func:`by_month` if the table is large enough to justify partitioning, else None."""
    return (
        by_month(day)
        if estimate_size_bytes(table.read()) >= MONTHLY_FROM_BYTES
        else None
    )
