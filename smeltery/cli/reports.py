"""Registry of the reports that the CLI can run against a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from smeltery.identity import duplicates, golden
from smeltery.incremental import history, merges, staging
from smeltery.models import (
    demand,
    late_shipment,
    product_line,
    recommendations,
    repeat_purchase,
    segments,
)
from smeltery.operators.columns import add_label_columns, union_all
from smeltery.plans.gold import Star
from smeltery.plans.fulfilment import aggregate_orders
from smeltery.plans.views import read_star_snapshot
from smeltery.quality import (
    deliveries,
    lookups,
    profiling,
    reconciliation,
    sales_review,
)
from smeltery.reports import baskets, customers, estimates, products, revenue, sales
from smeltery.schemas import (
    CONTACTS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smeltery.sources.dataset import Layer
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.master_data import current_contacts_table


@dataclass
class ReportContext:
    """Warehouse inputs for reports, with ``today`` as the as-of date. Tables are loaded lazily."""

    warehouse: Warehouse
    today: date

    @cached_property
    def bronze(self) -> Layer:
        """The six bronze tables."""
        return self.warehouse.read_layer("bronze")

    @cached_property
    def silver(self) -> Layer:
        """The six silver tables."""
        return self.warehouse.read_layer("silver")

    @cached_property
    def star(self) -> Star:
        """The star schema built from silver."""
        return read_star_snapshot(self.warehouse)

    @property
    def sales(self) -> DataFrame:
        """The silver sales table."""
        return self.silver[SALES]

    @property
    def contacts(self) -> DataFrame:
        """The contacts written by batch merges and streaming jobs, if any."""
        tables = merges.contact_table(self.warehouse), current_contacts_table(
            self.warehouse
        )
        return union_all(table.read() for table in tables)

    def staged(self, table: str) -> DataFrame:
        """Return the latest staged batch for a table, if any, with ``batch_no`` set to 1."""
        return (
            staging.staging_table(self.warehouse, table)
            .read()
            .withColumn("batch_no", lit(1))
        )


def _build_drift_report(stored: ReportContext) -> DataFrame:
    baselines = stored.bronze | {
        CONTACTS: merges.contact_table(stored.warehouse).read()
    }
    return union_all(
        add_label_columns(
            deliveries.compute_drift(baselines[table], stored.staged(table)),
            table_name=table,
        )
        for table in staging.DELIVERY_SCHEMAS
    )


def _build_master_records(stored: ReportContext) -> golden.MasterRecords:
    erp_tables = stored.silver[DEMOGRAPHICS], stored.silver[LOCATIONS]
    return golden.build_master_records(
        stored.bronze[CUSTOMERS], *erp_tables, stored.contacts
    )


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    # Sales and products
    "cube": lambda ctx: sales.compute_sales_cube(ctx.star),
    "trend": lambda ctx: sales.compute_monthly_trend(ctx.star),
    "bridge": lambda ctx: revenue.compute_revenue_bridge(ctx.star),
    "orders": lambda ctx: aggregate_orders(ctx.star),
    "shipping": lambda ctx: sales.compute_shipping_performance(ctx.star),
    "backlog": lambda ctx: sales.compute_daily_backlog(ctx.sales, ctx.today),
    "order-values": lambda ctx: estimates.estimate_order_value_percentiles(ctx.sales),
    "products": lambda ctx: products.rank_products_by_revenue(ctx.star),
    "best-sellers": lambda ctx: products.compute_top_products(ctx.star),
    "margins": lambda ctx: products.compute_line_margins(
        ctx.sales, ctx.silver[PRODUCTS]
    ),
    "pairs": lambda ctx: baskets.find_product_pairs(ctx.sales),
    "bundles": lambda ctx: baskets.find_product_bundles(ctx.sales),
    # Customers
    "customers": lambda ctx: customers.compute_lifetime_metrics(ctx.star, ctx.today),
    "retention": lambda ctx: customers.compute_cohort_retention(ctx.sales),
    "activity": lambda ctx: customers.compute_rolling_active_customers(
        ctx.sales, ctx.today
    ),
    "scores": lambda ctx: customers.compute_rfm_scores(ctx.sales, ctx.today),
    "buyers": lambda ctx: estimates.estimate_buyers_by_period(
        estimates.build_monthly_sketches(ctx.sales)
    ),
    "history": lambda ctx: history.build_customer_versions(ctx.bronze[CUSTOMERS]),
    "lookalikes": lambda ctx: duplicates.find_similar_customers(ctx.star.customers),
    "clusters": lambda ctx: duplicates.cluster_by_email(ctx.contacts),
    "masters": lambda ctx: _build_master_records(ctx).records,
    "master-links": lambda ctx: _build_master_records(ctx).links,
    # Data quality
    "profile": lambda ctx: profiling.profile_layer(ctx.bronze),
    "hot-keys": lambda ctx: profiling.estimate_hot_keys(ctx.bronze[SALES]),
    "key-overlap": lambda ctx: profiling.estimate_key_overlap(ctx.silver),
    "key-repairs": lambda ctx: lookups.find_key_repairs(ctx.silver),
    "fanout": lambda ctx: lookups.compute_join_fanout(ctx.star),
    "layers": lambda ctx: reconciliation.compute_layer_totals(
        ctx.bronze[SALES], ctx.star
    ),
    "cleansing": lambda ctx: reconciliation.compute_rule_impacts(ctx.bronze, ctx.today),
    "sources": lambda ctx: reconciliation.find_source_mismatches(ctx.silver),
    "unknown-buyers": lambda ctx: reconciliation.find_unknown_buyers(
        ctx.sales, ctx.bronze[CUSTOMERS], ctx.staged(CUSTOMERS)
    ),
    "drift": _build_drift_report,
    "volume": lambda ctx: deliveries.check_daily_volumes(ctx.sales, ctx.today),
    "repeats": lambda ctx: sales_review.find_duplicate_lines(ctx.bronze[SALES]),
    "mixed-orders": lambda ctx: sales_review.find_inconsistent_orders(ctx.sales),
    "outliers": lambda ctx: sales_review.find_price_outliers(ctx.sales),
    "sample": lambda ctx: sales_review.sample_for_review(ctx.bronze[SALES]),
    # Models, trained on data available before ``today``
    "segments": lambda ctx: segments.assign_segments(
        customers.compute_rfm_metrics(ctx.sales, ctx.today)
    ),
    "repeat-purchases": lambda ctx: repeat_purchase.score_repeat_purchase(
        ctx.sales, ctx.today
    ),
    "late-shipments": lambda ctx: late_shipment.score_late_shipment_risk(
        ctx.star, ctx.today
    ),
    "demand": lambda ctx: demand.forecast_demand(ctx.star, ctx.today),
    "product-lines": lambda ctx: product_line.predict_product_lines(
        ctx.star.dim_product
    ),
    "recommendations": lambda ctx: recommendations.build_recommendations(
        ctx.sales, ctx.silver[PRODUCTS], ctx.today
    ),
}
