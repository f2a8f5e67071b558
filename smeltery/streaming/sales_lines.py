"""Streaming jobs for sales lines. See :func:`run_stream` for the ``every`` trigger interval."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from smeltery.functions.amounts import total
from smeltery.functions.dates import int_to_date, month_start
from smeltery.operators import checks
from smeltery.operators.columns import filter_computed
from smeltery.operators.inspection import fits_broadcast
from smeltery.operators.joins import normalize_join_key, semi_join, anti_join
from smeltery.operators.merge import add_totals
from smeltery.plans.cleansing import SALES_AMOUNTS, cleanse_with_raw, cleanse_sales
from smeltery.plans.gold import (
    DIMENSION_LINKS,
    DimensionLink,
    Star,
    join_sales_to_dimensions,
)
from smeltery.quality.silver_audit import DATES_AFTER_ORDER, DUE_DATE_RANGE
from smeltery.schemas import (
    BIGINT,
    BRONZE,
    DATE,
    DIM_CUSTOMERS,
    DIM_PRODUCT,
    FACT,
    SALES,
    TEXT,
    columns,
    extend_schema,
)
from smeltery.session import run_in_parallel
from smeltery.sources.dataset import stream_table
from smeltery.sources.divisions import partition_by_month_if_large
from smeltery.sources.scratch import materialize
from smeltery.sources.tables import Batch, StoredTable
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.runner import run_stream

DAILY_TOTALS_SCHEMA = columns(
    order_date=DATE, line_count=BIGINT, quantity=BIGINT, sales_amount=BIGINT
)
FAULT_COUNTS_SCHEMA = columns(
    order_month=DATE,
    line_count=BIGINT,
    bad_due_dates=BIGINT,
    bad_date_order=BIGINT,
    bad_arithmetic=BIGINT,
    flagged_lines=BIGINT,
)


def fact_table(warehouse: Warehouse) -> StoredTable:
    """``gold.streamed_fact_sales``: the append-only sales fact table."""
    return warehouse.table("gold", "streamed_fact_sales", FACT)


def distinct_sales_table(warehouse: Warehouse) -> StoredTable:
    """``bronze.distinct_sales``: deduplicated raw sales lines."""
    return warehouse.table("bronze", "distinct_sales", BRONZE[SALES])


def daily_totals_table(warehouse: Warehouse) -> StoredTable:
    """``gold.daily_sales``: line count, quantity and revenue per order date, including null."""
    return warehouse.table("gold", "daily_sales", DAILY_TOTALS_SCHEMA)


def fault_counts_table(warehouse: Warehouse) -> StoredTable:
    """``audit.sales_fault_counts``: failure counts for each sales check, per order month."""
    return warehouse.table("audit", "sales_fault_counts", FAULT_COUNTS_SCHEMA)


def flagged_sales_table(warehouse: Warehouse) -> StoredTable:
    """``audit.flagged_sales``: raw lines with their comma-separated ``failed_checks``."""
    return warehouse.table(
        "audit", "flagged_sales", extend_schema(BRONZE[SALES], failed_checks=TEXT)
    )


def get_or_create_static_dimensions(
    warehouse: Warehouse, star: Star
) -> list[DataFrame]:
    """Return ``gold.streamed_dim_product`` and ``gold.streamed_dim_customers``.

    They are snapshotted from ``star`` on first use only. This keeps the streamed fact table's
    surrogate keys valid across restarts, even though the star schema's keys shift whenever silver
    changes.
    """

    def get_or_create(
        name: str, schema: StructType, build: Callable[[], DataFrame]
    ) -> DataFrame:
        table = warehouse.table("gold", name, schema)
        if not table.exists():
            table.replace(build())
        return table.read()

    return run_in_parallel(
        warehouse.spark,
        lambda: get_or_create(
            "streamed_dim_product", DIM_PRODUCT, lambda: star.dim_product
        ),
        lambda: get_or_create(
            "streamed_dim_customers", DIM_CUSTOMERS, lambda: star.dim_customers
        ),
    )


def append_fact_stream(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Cleanse incoming sales, look up keys in two static dimensions, and append the fact rows."""
    fact = fact_table(warehouse)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        pruned_dims = (
            _prune_dimension(batch_df, *link_and_dim)
            for link_and_dim in zip(DIMENSION_LINKS, (products, customers))
        )
        fact.append(
            join_sales_to_dimensions(cleanse_sales(batch_df), *pruned_dims), batch
        )

    return run_stream(warehouse, "fact_sales", raw_sales, append_batch, every)


def _prune_dimension(
    sales_df: DataFrame, link: DimensionLink, dimension: DataFrame
) -> DataFrame:
    """Filter a large dimension to the keys in ``sales_df`` to avoid shuffling it."""
    if fits_broadcast(dimension):
        return dimension
    sales_keys = materialize(
        sales_df.select(col(link.sales_column).alias(link.natural_key)).distinct()
    )
    dim_keys = dimension.select(link.natural_key, link.surrogate_key)
    return materialize(
        semi_join(dim_keys, sales_keys, normalize_join_key(dim_keys, link.natural_key))
    )


def deduplicate_sales_stream(
    warehouse: Warehouse, raw_sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming sales lines, dropping exact duplicates across the full history.

    Deduplicating against the target table avoids an unbounded state store. Once the table is
    large, only the partitions for the incoming order months are scanned.
    """
    table = distinct_sales_table(warehouse)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        partitioning = partition_by_month_if_large(table, int_to_date("sls_order_dt"))
        incoming_df = batch_df.distinct()
        existing_df = table.read(table.folders_holding(batch_df, partitioning))
        if fits_broadcast(incoming_df):
            existing_df = existing_df.intersect(incoming_df)
        table.append(incoming_df.subtract(existing_df), batch, partitioning)

    return run_stream(warehouse, "distinct_sales", raw_sales, append_batch, every)


def aggregate_daily_sales_stream(
    warehouse: Warehouse, raw_sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain sales totals per order date. The state store holds one row per date."""
    table = daily_totals_table(warehouse)
    totals = (
        cleanse_sales(raw_sales)
        .groupBy(col("sls_order_dt").alias("order_date"))
        .agg(
            count("*").alias("line_count"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Evaluating the batch updates the state store, so do it exactly once, even on a replay.
        updated_totals = materialize(batch_df)
        table.rewrite(
            lambda existing_df: updated_totals.union(
                anti_join(existing_df, updated_totals, "order_date", nulls_match=True)
            ),
            batch=batch,
        )

    return run_stream(
        warehouse, "daily_sales", totals, upsert_batch, every, output_mode="update"
    )


def audit_sales_stream(
    warehouse: Warehouse, raw_sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Run the three sales checks on incoming lines, store failing rows and update the counts."""
    counts_table = fault_counts_table(warehouse)
    flagged_table = flagged_sales_table(warehouse)
    failure_conditions = {
        "bad_due_dates": checks.is_out_of_range("raw.sls_due_dt", *DUE_DATE_RANGE),
        "bad_date_order": checks.is_out_of_order("sls_order_dt", DATES_AFTER_ORDER),
        "bad_arithmetic": checks.is_invalid_amount(*SALES_AMOUNTS),
    }
    is_invalid = checks.any_of(failure_conditions.values())
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in failure_conditions.items())
    )

    def audit_batch(batch_df: DataFrame, batch: Batch) -> None:
        sales_df = cleanse_with_raw(SALES, batch_df)
        invalid_df = filter_computed(sales_df, is_invalid)
        flagged_table.append(
            invalid_df.select("raw.*", failed_checks.alias("failed_checks")), batch
        )
        batch_counts = sales_df.groupBy(
            month_start("sls_order_dt").alias("order_month")
        ).agg(
            count("*").alias("line_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            count_if(is_invalid).alias("flagged_lines"),
        )
        counts_table.rewrite(
            lambda existing_df: add_totals(existing_df, batch_counts, ["order_month"]),
            batch=batch,
        )

    return run_stream(warehouse, "sales_audit", raw_sales, audit_batch, every)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's sales, join them to its dimensions and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    star = Star.of_dataset(spark, data_dir)
    append_fact_stream(
        warehouse,
        stream_table(spark, data_dir, SALES),
        *get_or_create_static_dimensions(warehouse, star),
    )
    return fact_table(warehouse).read()


def stream_dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's sales and return the deduplicated lines."""
    warehouse = Warehouse.scratch(spark)
    deduplicate_sales_stream(warehouse, stream_table(spark, data_dir, SALES))
    return distinct_sales_table(warehouse).read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's sales and return the totals per order date."""
    warehouse = Warehouse.scratch(spark)
    aggregate_daily_sales_stream(warehouse, stream_table(spark, data_dir, SALES))
    return daily_totals_table(warehouse).read()


def stream_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a dataset's sales and return the check failure counts per order month."""
    warehouse = Warehouse.scratch(spark)
    audit_sales_stream(warehouse, stream_table(spark, data_dir, SALES))
    return fault_counts_table(warehouse).read()
