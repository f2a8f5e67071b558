"""Incremental customer loads that append only rows newer than the high watermark.

The watermark is read from the target table, so reapplying a delivery is a no-op. The trade-off is
that late-arriving rows are silently dropped; :func:`skipped_customer_rows` lists them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from smeltery.incremental.staging import Delivery, iter_deliveries, stage
from smeltery.operators.columns import create_report_df, add_load_timestamp
from smeltery.operators.joins import skew_join, semi_join
from smeltery.operators.merge import get_high_watermark, filter_after_watermark
from smeltery.plans.bronze import bronze_table
from smeltery.plans.cleansing import cleanse_customers
from smeltery.plans.silver import read_tracked, silver_table, tracked_table
from smeltery.schemas import CUSTOMERS, DATE, INT, STAGED_CUSTOMERS, columns
from smeltery.sources.dataset import read_table
from smeltery.sources.scratch import materialize
from smeltery.sources.warehouse import Warehouse

WATERMARK_COLUMN = "cst_create_date"


def append_customers(warehouse: Warehouse, delivery: Delivery) -> None:
    """Stage a delivery and append the rows newer than the watermark to bronze customers."""
    bronze = bronze_table(warehouse, CUSTOMERS)
    staged_df = stage(warehouse, CUSTOMERS, delivery)
    bronze.append(filter_after_watermark(staged_df, bronze.read(), WATERMARK_COLUMN))


def init_silver_customers(warehouse: Warehouse) -> None:
    """Create silver customers from cleansed bronze rows if the table does not exist."""
    silver = silver_table(warehouse, CUSTOMERS)
    if not silver.exists():
        bronze_df = bronze_table(warehouse, CUSTOMERS).read()
        silver.replace(add_load_timestamp(cleanse_customers(bronze_df)))


def append_customers_through_silver(
    warehouse: Warehouse, delivery: Delivery, batch_no: int
) -> None:
    """Append like :func:`append_customers`, and upsert the cleansed new rows into silver.

    Appended rows are newer than all existing rows, so each simply overwrites its customer's row.
    Bronze commits last, so a retry before that commit sees the same watermark and repeats the
    same change.
    """
    init_silver_customers(warehouse)
    bronze = bronze_table(warehouse, CUSTOMERS)
    staged_df = stage(warehouse, CUSTOMERS, delivery)
    written = bronze.write(
        filter_after_watermark(staged_df, bronze.read(), WATERMARK_COLUMN)
    )
    appended_df = bronze.read(written)
    latest_df = add_load_timestamp(
        cleanse_customers(appended_df).withColumn("batch_no", lit(batch_no))
    )
    tracked_table(warehouse, CUSTOMERS).put(latest_df)
    bronze.commit(added=written)


def find_skipped_rows(loaded_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that a batch-by-batch load would drop, without running the load.

    Each row includes its batch's watermark (``mark``), a ``reason``, and whether the customer
    ends up missing from the table entirely (``customer_lost``).
    """
    create_date = col(WATERMARK_COLUMN)
    watermark = col("mark")
    watermarked_df = skew_join(
        staged_df,
        _compute_batch_watermarks(loaded_df, staged_df),
        "batch_no",
        "batch_no",
        "inner",
    )
    skipped_df = watermarked_df.filter(
        create_date.isNull() | (create_date <= watermark)
    )
    stored_ids_df = loaded_df.select("cst_id").union(
        watermarked_df.filter(create_date > watermark).select("cst_id")
    )
    saved_ids_df = (
        semi_join(stored_ids_df, staged_df, "cst_id")
        .distinct()
        .withColumn("saved", lit(True))
    )
    reason = (
        when(create_date < watermark, "older")
        .when(create_date == watermark, "same_day")
        .otherwise("no_date")
    )
    return skew_join(
        skipped_df, materialize(saved_ids_df), "cst_id", "cst_id", keys_like=staged_df
    ).select(
        "batch_no",
        "cst_id",
        "cst_key",
        create_date,
        watermark,
        reason.alias("reason"),
        expr("cst_id IS NOT NULL AND saved IS NULL").alias("customer_lost"),
    )


def _compute_batch_watermarks(loaded_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the watermark in effect before each batch, one row per batch.

    A batch's latest row is either appended or already covered by the watermark, so its date is a
    lower bound for every later watermark.
    """
    watermark = get_high_watermark(loaded_df, WATERMARK_COLUMN).first().mark
    watermarks = []
    for batch_no, max_date in sorted(
        staged_df.groupBy("batch_no").agg(F.max(WATERMARK_COLUMN)).collect()
    ):
        watermarks.append({"batch_no": batch_no, "mark": watermark})
        watermark = max(watermark, max_date or watermark)
    return create_report_df(
        staged_df.sparkSession, watermarks, columns(batch_no=INT, mark=DATE)
    )


def _create_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    bronze_table(warehouse, CUSTOMERS).replace(read_table(spark, data_dir, CUSTOMERS))
    return warehouse


def append_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged delivery by high watermark and return bronze customers."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    for _, batch_df in iter_deliveries(spark, data_dir, STAGED_CUSTOMERS):
        append_customers(warehouse, batch_df)
    return bronze_table(warehouse, CUSTOMERS).read()


def update_silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each staged delivery incrementally and return silver customers."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    init_silver_customers(warehouse)
    for batch_no, batch_df in iter_deliveries(spark, data_dir, STAGED_CUSTOMERS):
        append_customers_through_silver(warehouse, batch_df, batch_no)
    return read_tracked(warehouse, CUSTOMERS)


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark date, the exclusive lower bound for the next customer load."""
    return get_high_watermark(read_table(spark, data_dir, CUSTOMERS), WATERMARK_COLUMN)


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged rows at once against a single watermark and return bronze customers."""
    warehouse = _create_loaded_warehouse(spark, data_dir)
    append_customers(warehouse, read_table(spark, data_dir, STAGED_CUSTOMERS))
    return bronze_table(warehouse, CUSTOMERS).read()


def skipped_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customer rows dropped by the watermark filter, with the reason for each."""
    loaded_df, staged_df = (
        read_table(spark, data_dir, name) for name in (CUSTOMERS, STAGED_CUSTOMERS)
    )
    return find_skipped_rows(loaded_df, staged_df)
