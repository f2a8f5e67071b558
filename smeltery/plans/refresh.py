"""End-to-end warehouse refresh, from feed files to an audited star schema."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.bronze import refresh_bronze
from smeltery.plans.gold import FACT_COLUMNS
from smeltery.plans.silver import refresh_silver
from smeltery.plans.views import publish_star, read_star_snapshot
from smeltery.quality.gold_audit import run_gold_audit
from smeltery.quality.silver_audit import run_silver_audit
from smeltery.session import run_in_parallel
from smeltery.sources.dataset import SNAPSHOT_DATE, SNAPSHOT_TIME
from smeltery.sources.feeds import restore_feeds
from smeltery.sources.warehouse import Warehouse


def refresh_all(
    warehouse: Warehouse,
    feed_dir: str,
    today: date | None = None,
    loaded_at: datetime | None = None,
    strict: bool = False,
    allow_missing: bool = False,
) -> dict[str, DataFrame]:
    """Load bronze and silver, publish gold, audit silver and gold, and return reports by stage.

    Audit findings do not stop the run, nor do rejected lines unless ``strict`` is set. A table that
    fails to load raises a ``LoadError`` identifying it. Every stage overwrites its output, so a
    failed run can safely be rerun.
    """
    reports = {
        "bronze": refresh_bronze(warehouse, feed_dir, strict, allow_missing),
        "silver": refresh_silver(warehouse, today=today, loaded_at=loaded_at),
    }
    publish_star(warehouse)
    silver_audit, gold_audit = run_in_parallel(
        warehouse.spark,
        lambda: run_silver_audit(warehouse, today=today),
        lambda: run_gold_audit(warehouse),
    )
    return reports | {"silver audit": silver_audit, "gold audit": gold_audit}


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from a dataset's source files and return its sales fact table.

    Each row also includes the customer id, country, product number and category.
    """
    warehouse = Warehouse.scratch(spark)
    feed_dir = restore_feeds(spark, data_dir)
    refresh_all(warehouse, feed_dir, SNAPSHOT_DATE, SNAPSHOT_TIME, allow_missing=True)
    star = read_star_snapshot(warehouse)
    return star.sales(
        *FACT_COLUMNS, "customer_id", "country", "product_number", "category"
    )
