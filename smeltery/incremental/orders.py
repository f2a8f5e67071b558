"""Late-arriving and corrected orders. A delivery contains all lines of each order it includes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from smeltery.functions.amounts import default_if_null, total
from smeltery.functions.dates import int_to_date, month_start
from smeltery.functions.text import normalize_key
from smeltery.incremental.staging import Delivery, iter_deliveries, stage
from smeltery.operators.columns import add_load_timestamp
from smeltery.operators.joins import semi_join
from smeltery.operators.merge import add_totals, replace_groups
from smeltery.plans.cleansing import cleanse_sales, silver_sales
from smeltery.plans.silver import read_tracked, silver_table, tracked_table
from smeltery.schemas import (
    BIGINT,
    DATE,
    INT,
    SALES,
    STAGED_SALES,
    TEXT,
    columns,
    extend_schema,
)
from smeltery.sources.divisions import by_month, partition_by_month_if_large
from smeltery.sources.keyed import KeyedTable
from smeltery.sources.tables import Batch, PartitionSpec, StoredTable
from smeltery.sources.warehouse import Warehouse

# Source name under which tables track these batches.
SOURCE = "orders"

TOTALS_KEY = ["order_month", "product_number"]
LEDGER_KEY = [*TOTALS_KEY, "order_key"]
MEASURES = ["line_count", "quantity", "sales_amount"]
TOTALS_SCHEMA = columns(
    order_month=DATE, product_number=TEXT, **dict.fromkeys(MEASURES, BIGINT)
)
LEDGER_SCHEMA = extend_schema(TOTALS_SCHEMA, order_key=TEXT, batch_no=INT)


def init_monthly_sales(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Create silver sales from cleansed ``sales_df`` if absent, partitioned by order month."""
    table = silver_table(warehouse, SALES)
    table.create_if_absent(add_load_timestamp(sales_df), by_month("sls_order_dt"))


def replace_orders(warehouse: Warehouse, delivery: Delivery, batch_no: int) -> None:
    """Atomically replace a delivery's orders in silver and insert its unmatched lines."""
    table = tracked_table(warehouse, SALES)
    batch = Batch(SOURCE, batch_no)
    if not table.includes(batch):
        cleansed_df = cleanse_sales(stage(warehouse, SALES, delivery))
        lines_df = add_load_timestamp(cleansed_df.withColumn("batch_no", lit(batch_no)))
        _rewrite_affected_partitions(table, lines_df, by_month("sls_order_dt"), batch)


def _rewrite_affected_partitions(
    table: StoredTable, lines_df: DataFrame, partition_spec: PartitionSpec, batch: Batch
) -> None:
    """Rewrite only the monthly partitions in which lines are deleted or inserted.

    Finding them scans two columns. Lines that another load wrote unpartitioned are partitioned by
    month as part of the rewrite.
    """
    order_key = normalize_key("sls_ord_num")
    table.rewrite(
        lambda target_df: replace_groups(target_df, lines_df, order_key),
        touching=semi_join(table.read(), lines_df, order_key).unionByName(lines_df),
        division=partition_spec,
        batch=batch,
    )


def monthly_totals_table(warehouse: Warehouse) -> StoredTable:
    """``gold.monthly_product_totals``: lines, units and revenue per order month and product."""
    return warehouse.table("gold", "monthly_product_totals", TOTALS_SCHEMA)


def order_ledger_table(warehouse: Warehouse) -> KeyedTable:
    """Return ``silver.order_ledger``: each order's contributions to the totals, and any reversals."""
    return warehouse.table("silver", "order_ledger", LEDGER_SCHEMA)


def init_monthly_totals(
    warehouse: Warehouse, sales_df: DataFrame, load_no: int = 0
) -> None:
    """Initialize the ledger and totals from cleansed ``sales_df``, once per ``load_no``.

    A higher ``load_no`` means another load has since changed sales, so both tables are rebuilt.
    """
    ledger = order_ledger_table(warehouse)
    totals = monthly_totals_table(warehouse)
    batch = Batch("sales_load", load_no)
    ledger.replace(
        _build_ledger_entries(sales_df).withColumn("batch_no", lit(None)), batch=batch
    )
    totals.replace(_aggregate_net_totals(ledger.read(), TOTALS_KEY), batch=batch)


def correct_monthly_totals(
    warehouse: Warehouse, delivery: Delivery, batch_no: int
) -> None:
    """Update the totals incrementally from a delivery, without reading or rewriting sales.

    The ledger is append-only and looked up by order key. A re-sent order gets reversals of its
    previous entries plus entries for its new lines. This batch's entries are then added to the totals.
    """
    ledger = order_ledger_table(warehouse)
    totals = monthly_totals_table(warehouse)
    batch = Batch(SOURCE, batch_no)
    if not ledger.includes(batch):
        lines_df = cleanse_sales(stage(warehouse, SALES, delivery))
        order_keys_df = lines_df.select(
            normalize_key("sls_ord_num").alias("order_key")
        ).dropna()
        entries_df = _build_ledger_entries(lines_df)
        previous_totals_df = _aggregate_net_totals(
            ledger.rows_with(order_keys_df), LEDGER_KEY
        )
        reversals_df = previous_totals_df.withColumns(
            {name: -col(name) for name in MEASURES}
        )
        ledger.append(
            entries_df.unionByName(reversals_df).withColumn("batch_no", lit(batch_no)),
            batch,
        )
    changes_df = (
        ledger.read().filter(col("batch_no") == batch_no).select(TOTALS_SCHEMA.names)
    )
    totals.rewrite(
        lambda target_df: add_totals(target_df, changes_df, TOTALS_KEY).filter(
            "line_count <> 0"
        ),
        touching=changes_df,
        division=partition_by_month_if_large(totals, "order_month"),
        batch=batch,
    )


def apply_resent_orders(
    warehouse: Warehouse, delivery: Delivery, batch_no: int
) -> None:
    """Apply a delivery to the monthly totals, silver and bronze of a loaded warehouse.

    Bronze must be updated too, or the next silver load would revert the change. Bronze commits
    last, so its commit marks the delivery as complete.
    """
    bronze, silver = (warehouse.table(layer, SALES) for layer in ("bronze", "silver"))
    batch = Batch(SOURCE, batch_no)
    if bronze.includes(batch):
        return
    raw_df = stage(warehouse, SALES, delivery)
    init_monthly_totals(warehouse, silver.read(), _get_load_no(silver))
    correct_monthly_totals(warehouse, raw_df, batch_no)
    replace_orders(warehouse, raw_df, batch_no)
    _rewrite_affected_partitions(
        bronze, raw_df, by_month(int_to_date("sls_order_dt")), batch
    )


def _get_load_no(sales_table: StoredTable) -> int:
    """Return a version number that increases whenever a full load or stream changes the table."""
    streamed_batches = sum(
        last_batch_no + 1
        for source, last_batch_no in sales_table.last_batches().items()
        if source != SOURCE
    )
    return sales_table.full_loads() * 10**12 + streamed_batches


def _build_ledger_entries(sales_df: DataFrame) -> DataFrame:
    lines_df = sales_df.select(
        month_start("sls_order_dt").alias("order_month"),
        normalize_key("sls_prd_key").alias("product_number"),
        lit(1).alias("line_count"),
        default_if_null("sls_quantity").alias("quantity"),
        default_if_null("sls_sales").alias("sales_amount"),
        normalize_key("sls_ord_num").alias("order_key"),
    )
    return _aggregate_net_totals(lines_df, LEDGER_KEY)


def _aggregate_net_totals(entries_df: DataFrame, keys: list[str]) -> DataFrame:
    sums = [total(name).alias(name) for name in MEASURES]
    return entries_df.groupBy(keys).agg(*sums).filter("line_count <> 0")


def replace_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver sales with each order taken from the latest delivery that includes it."""
    warehouse = Warehouse.scratch(spark)
    init_monthly_sales(warehouse, silver_sales(spark, data_dir))
    for batch_no, batch_df in iter_deliveries(spark, data_dir, STAGED_SALES):
        replace_orders(warehouse, batch_df, batch_no)
    return read_tracked(warehouse, SALES)


def update_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by month and product after applying each delivery of re-sent orders."""
    warehouse = Warehouse.scratch(spark)
    init_monthly_totals(warehouse, silver_sales(spark, data_dir))
    for batch_no, batch_df in iter_deliveries(spark, data_dir, STAGED_SALES):
        correct_monthly_totals(warehouse, batch_df, batch_no)
    return monthly_totals_table(warehouse).read()
