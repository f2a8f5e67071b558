"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from smeltery.models import late_shipment
from smeltery.operators import joins
from smeltery.operators.joins import skew_join
from smeltery.plans import cleansing, gold
from smeltery.plans.silver import create_silver_warehouse
from smeltery.plans.views import publish_star, read_view
from smeltery.quality import gold_audit, sales_review, silver_checks
from smeltery.reports import customers, products, sales
from smeltery.schemas import SALES
from tests.awkward_data import generate_edge_case_tables
from tests.support import override_spark_conf, write_dataset


def get_physical_plan(rows) -> str:
    with override_spark_conf(
        rows.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        sales_review.audit_sample,
        sales.open_lines_daily,
        sales.monthly_sales_trend,
        customers.cohort_retention,
        products.product_report,
        products.sales_product_as_of,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_global_windows(
    spark, awkward, query, monkeypatch
):
    materialized_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, path: str) -> None:
        materialized_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    plan = "\n\n".join(
        map(get_physical_plan, [query(spark, awkward), *materialized_dfs])
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_fact_sales_avoids_shuffle_when_dimensions_are_small(spark, small):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        gold.fact_sales(spark, small)
    )


def test_fact_filter_is_pushed_down_to_sales_scan(spark, small):
    plan = get_physical_plan(
        gold.fact_sales(spark, small).where("order_number = 'SO1'")
    )
    assert "EqualTo(sls_ord_num,SO1)" in plan and "slice" not in plan


def test_no_broadcast_above_threshold(spark, small, at_scale):
    assert "Broadcast" not in get_physical_plan(gold.fact_sales(spark, small))


def test_join_strategy_depends_on_lookup_size(spark):
    threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10000",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    with override_spark_conf(spark, threshold_conf):
        for size, strategy in {
            100: "Broadcast",
            5000: "ShuffledHash",
            100_000: "SortMerge",
        }.items():
            joined = skew_join(spark.range(10**6), spark.range(size), "id", "id")
            joined.toArrow()
            assert strategy in get_physical_plan(joined).partition("Initial Plan")[0]


def test_aqe_splits_skewed_partitions_in_fact_view(
    spark, tmp_path, at_scale, monkeypatch
):
    # These keys are skewed only on the sales side, so the view itself does not salt them.
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100_000)
    skewed_tables = {
        SALES: [(f"SO{n}", "P1", 1, 0, 0, 0, n, 1, n) for n in range(9000)]
    }
    warehouse = create_silver_warehouse(
        spark, write_dataset(tmp_path, **generate_edge_case_tables() | skewed_tables)
    )
    sales_table = warehouse.table("silver", SALES)
    sales_table.replace(sales_table.read().repartition(8))
    publish_star(warehouse)
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with override_spark_conf(spark, skew_conf):
        fact_df = read_view(warehouse, "fact_sales")
        fact_df.collect()
    assert get_physical_plan(fact_df).count("Join(skew=true) [natural_key") == 2


def test_older_customer_records_are_dropped_before_shuffle(spark, small):
    plan = get_physical_plan(cleansing.silver_customers(spark, small))
    assert plan.count("Exchange") == 1
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_quality_check_uses_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_physical_plan(silver_checks.check_raw_due_dates(spark, small))
    assert "ReadSchema: struct<sls_ord_num:string,sls_due_dt:int>" in plan
    assert "PushedFilters: [Or(LessThan(sls_due_dt,19000101)" in plan


def test_report_prunes_unused_columns_through_cleansing(spark, small):
    plan = get_physical_plan(customers.cohort_retention(spark, small))
    assert not re.search("sls_ord_num|sls_prd_key|sls_ship_dt|sls_due_dt", plan)


@pytest.mark.parametrize(
    "query",
    [
        gold.fact_sales,
        gold_audit.check_fact_orphans,
        silver_checks.check_sales_date_order,
        sales.shipping_performance,
        late_shipment.predict_late_shipment,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, awkward, capsys, query):
    df = query(spark, awkward)
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.select("*").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
