"""Column width validation for incremental loads, which otherwise accept strings of any length."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    nullif,
    size,
    when,
)

from smeltery.functions.amounts import total
from smeltery.incremental.appends import append_customers
from smeltery.incremental.merges import contact_table, merge_contact_batch
from smeltery.incremental.staging import (
    DELIVERY_SCHEMAS,
    Delivery,
    iter_deliveries,
    stage,
)
from smeltery.operators.columns import create_report_df, find_nonconforming_columns
from smeltery.plans.bronze import bronze_table
from smeltery.schemas import (
    BIGINT,
    CONTACTS,
    CUSTOMERS,
    INT,
    STAGED_CONTACTS,
    STAGED_CUSTOMERS,
    TEXT,
    columns,
    declared_widths,
    extend_schema,
    text_columns,
)
from smeltery.session import run_in_parallel
from smeltery.sources.dataset import read_table
from smeltery.sources.tables import Batch, StoredTable
from smeltery.sources.warehouse import Warehouse

REPORT_SCHEMA = columns(
    table_name=TEXT,
    batch_no=INT,
    staged_rows=BIGINT,
    rejected_rows=BIGINT,
    long_columns=TEXT,
    target_rows=BIGINT,
    target_chars=BIGINT,
)


class ColumnWidthError(ValueError):
    """Raised in strict mode when a value in a delivery exceeds its declared column width."""


def width_violations_table(warehouse: Warehouse, table_name: str) -> StoredTable:
    """Return ``audit.<table_name>_too_long``: full rejected rows, their batch and ``long_columns``."""
    schema = extend_schema(
        DELIVERY_SCHEMAS[table_name], batch_no=INT, long_columns=TEXT
    )
    return warehouse.table("audit", f"{table_name}_too_long", schema)


def enforce_column_widths(
    warehouse: Warehouse,
    table_name: str,
    delivery: Delivery,
    batch_no: int,
    strict: bool = False,
) -> tuple[DataFrame, dict]:
    """Quarantine rows that exceed a column width, and return the valid rows and rejection stats.

    Raises:
        ColumnWidthError: If ``strict`` is set and any value is too long. The message lists the
            offending columns.
    """
    staged_df = stage(warehouse, table_name, delivery)
    schema = DELIVERY_SCHEMAS[table_name]
    violations = find_nonconforming_columns(schema, declared_widths(schema))
    is_rejected = size(violations) > 0
    long_cols = (
        when(bool_or(array_contains(violations, name)), name) for name in schema.names
    )
    stats = staged_df.agg(
        count("*").alias("staged_rows"),
        count_if(is_rejected).alias("rejected_rows"),
        nullif(concat_ws(",", *long_cols), lit("")).alias("long_columns"),
    ).first()
    if stats.rejected_rows:
        if strict:
            raise ColumnWidthError(
                f"batch {batch_no} of {table_name} is too long in {stats.long_columns}"
            )
        audit_cols = {
            "batch_no": lit(batch_no),
            "long_columns": array_join(violations, ","),
        }
        rejected_df = staged_df.filter(is_rejected).withColumns(audit_cols)
        width_violations_table(warehouse, table_name).append(
            rejected_df, Batch("widths", batch_no)
        )
    return staged_df.filter(~is_rejected), stats.asDict()


def enforce_staged_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged batches with width validation, and report rejections and target size per batch."""
    warehouse = Warehouse.scratch(spark)

    def load_batches(
        table_name: str, staged_table_name: str, target: StoredTable, load_fn: Callable
    ) -> list[dict]:
        target.replace(read_table(spark, data_dir, table_name))
        total_chars = sum(total(length(name)) for name in text_columns(target.schema))
        size_aggs = count("*").alias("target_rows"), total_chars.alias("target_chars")
        report_rows = []
        for batch_no, batch_df in iter_deliveries(spark, data_dir, staged_table_name):
            valid_df, batch_stats = enforce_column_widths(
                warehouse, table_name, batch_df, batch_no
            )
            load_fn(warehouse, valid_df, batch_no)
            target_stats = target.read().agg(*size_aggs).first().asDict()
            report_rows.append(
                {"table_name": staged_table_name, "batch_no": batch_no}
                | batch_stats
                | target_stats
            )
        return report_rows

    def append_batch(warehouse: Warehouse, batch_df: DataFrame, batch_no: int) -> None:
        append_customers(warehouse, batch_df)

    customer_report, contact_report = run_in_parallel(
        spark,
        lambda: load_batches(
            CUSTOMERS,
            STAGED_CUSTOMERS,
            bronze_table(warehouse, CUSTOMERS),
            append_batch,
        ),
        lambda: load_batches(
            CONTACTS, STAGED_CONTACTS, contact_table(warehouse), merge_contact_batch
        ),
    )
    return create_report_df(spark, customer_report + contact_report, REPORT_SCHEMA)
