"""Tests for loading the silver layer, publishing the gold layer and auditing both."""

import re
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import raise_error

from smeltery.incremental.arrivals import load_feed_batch
from smeltery.operators.checks import find_orphans
from smeltery.plans.bronze import bronze_table, refresh_bronze
from smeltery.plans.cleansing import read_silver
from smeltery.plans.gold import Star
from smeltery.plans.inferred import build_complete_star
from smeltery.plans.loading import LoadError
from smeltery.plans.silver import load_silver, refresh_silver, create_silver_warehouse
from smeltery.plans.views import GOLD_VIEWS, publish_star, read_view, read_star_snapshot
from smeltery.quality.findings import store_findings
from smeltery.quality.gold_audit import find_duplicate_keys, run_gold_audit
from smeltery.quality.silver_audit import run_silver_audit
from smeltery.quality.silver_checks import check_sales_arithmetic, profile_code_values
from smeltery.schemas import DEMOGRAPHICS, LOAD_TIME_COLUMN, LOCATIONS, SALES
from smeltery.sources.dataset import SNAPSHOT_DATE, SNAPSHOT_TIME, read_bronze
from smeltery.sources.files import Folder
from smeltery.sources.tables import Batch
from smeltery.sources.warehouse import UnfinishedLoadError, Warehouse
from tests.support import (
    assert_matches,
    to_multiset,
    read_dataset_rows,
    query_expected,
    make_df,
    collect_rows,
    run_with_commit_failures,
    override_spark_conf,
    write_dataset,
)

SILVER_STATEMENTS = {
    "crm_cust_info": "silver_customers",
    "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations",
    "erp_px_cat_g1v2": "silver_categories",
}


def count_rows_and_nulls(table) -> tuple[int, int]:
    return table.num_rows, sum(column.null_count for column in table.columns)


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_silver_load_report_matches_stored_tables(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = []
    for table, statement in SILVER_STATEMENTS.items():
        row_count, null_count = count_rows_and_nulls(
            query_expected(data_dir, statement)
        )
        load_time = SNAPSHOT_TIME if row_count else None
        expected.append(
            (
                table,
                len(read_dataset_rows(data_dir, table)),
                row_count,
                null_count,
                load_time,
            )
        )
    assert to_multiset(load_silver(spark, data_dir).drop("seconds")) == to_multiset(
        expected
    )


def test_interrupted_silver_load_completes_on_retry(spark, warehouse, awkward):
    run_with_commit_failures(
        lambda: refresh_silver(warehouse, read_bronze(spark, awkward), SNAPSHOT_DATE)
    )
    for table, df in warehouse.read_layer("silver").items():
        assert df.columns[-1] == LOAD_TIME_COLUMN
        assert_matches(
            df.drop(LOAD_TIME_COLUMN), query_expected(awkward, SILVER_STATEMENTS[table])
        )


def test_silver_load_error_includes_table_name(spark, warehouse, awkward):
    bronze = read_bronze(spark, awkward)
    with pytest.raises(LoadError, match=f"silver.{LOCATIONS}"):
        refresh_silver(warehouse, bronze | {LOCATIONS: bronze[LOCATIONS].drop("cntry")})


def test_views_reflect_reload_without_republishing(spark, small, awkward):
    warehouse = create_silver_warehouse(spark, small)
    publish_star(warehouse)
    publish_star(warehouse)
    assert_matches(
        read_view(warehouse, "dim_product"), query_expected(small, "dim_product")
    )
    refresh_silver(warehouse, read_bronze(spark, awkward), SNAPSHOT_DATE)
    for view in GOLD_VIEWS:
        assert_matches(read_view(warehouse, view), query_expected(awkward, view))


def test_views_reflect_retried_incremental_loads(spark, warehouse, awkward):
    def load_feed(feed: str) -> None:
        load_feed_batch(warehouse, feed, bronze[feed], Batch("test", 0), SNAPSHOT_DATE)

    bronze = read_bronze(spark, awkward)
    late_feeds = (LOCATIONS, SALES)
    for feed, df in bronze.items():
        bronze_table(warehouse, feed).replace(df.limit(0) if feed in late_feeds else df)
    refresh_silver(warehouse, today=SNAPSHOT_DATE)
    publish_star(warehouse)
    for feed in late_feeds:
        run_with_commit_failures(partial(load_feed, feed))
    for view in GOLD_VIEWS:
        assert_matches(read_view(warehouse, view), query_expected(awkward, view))
    assert_matches(
        read_star_snapshot(warehouse).fact_sales, query_expected(awkward, "fact_sales")
    )
    assert not warehouse.tables("gold")


def test_other_session_sees_only_completed_reloads(spark, small, awkward, monkeypatch):
    warehouse = create_silver_warehouse(spark, small)
    reader_session = spark.newSession()
    publish_star(warehouse)
    fact_view = warehouse.sql_name("gold", "fact_sales")
    assert_matches(reader_session.table(fact_view), query_expected(small, "fact_sales"))

    original_create_text = Folder.create_text

    def fail_on_demographics(folder: Folder, name: str, text: str) -> None:
        if DEMOGRAPHICS in folder.path:
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "create_text", fail_on_demographics)
        refresh_silver(warehouse, read_bronze(spark, awkward), SNAPSHOT_DATE)
    with pytest.raises(Exception, match="has changed since it was entered"):
        reader_session.table(fact_view).collect()
    with pytest.raises(UnfinishedLoadError):
        publish_star(Warehouse(spark, warehouse.root, "another_application_"))

    refresh_silver(warehouse, read_bronze(spark, awkward), SNAPSHOT_DATE)
    assert_matches(
        reader_session.table(fact_view), query_expected(awkward, "fact_sales")
    )


def test_catalog_table_reflects_latest_audit_findings(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "audited_twice_")
    for count in (3, 1):
        store_findings(warehouse, "odd_ids", spark.range(count))
        assert spark.table("audited_twice_audit.odd_ids").count() == count


def test_catalog_table_reflects_latest_rejected_lines(spark, warehouse, tmp_path):
    for count in (3, 1):
        # These synthetic lines are deliberately missing a field.
        (tmp_path / "loc_a101.csv").write_text("cid,cntry\n" + "no country\n" * count)
        refresh_bronze(warehouse, str(tmp_path), allow_missing=True)
        assert (
            spark.table(warehouse.sql_name("bronze", "rejected_lines")).count() == count
        )


def test_fact_view_salts_join_on_skewed_product_key(spark, tmp_path, at_scale):
    data_dir = write_dataset(
        tmp_path,
        crm_cust_info=[(n * 3**n * (-1) ** n, *[None] * 6) for n in range(36)],
        crm_prd_info=[
            (n, f"{n:05}-HOT", None, 1, None, None, None) for n in range(300)
        ],
        crm_sales_details=[
            ("SO", key, -3, 0, 0, 0, 1, 1, 1) for key in ("hot", "HOT ", "X", None)
        ],
    )
    warehouse = create_silver_warehouse(spark, data_dir)
    publish_star(warehouse)
    fact_df = read_view(warehouse, "fact_sales")
    assert_matches(fact_df, query_expected(data_dir, "fact_sales"))
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = fact_df.select("*")._jdf.queryExecution().executedPlan().toString()
    assert (
        len(re.findall(r"Exchange hashpartitioning\(natural_key\S+ slice", plan)) == 4
    )


def test_fact_keeps_unmatched_sales_and_fans_out_on_duplicate_keys(spark, tmp_path):
    start_date = datetime(2020, 1, 1)
    create_date = date(2020, 1, 1)
    data_dir = write_dataset(
        tmp_path,
        crm_cust_info=[
            (n, f"K{n}", None, None, None, None, create_date) for n in (7, None, 3)
        ],
        erp_loc_a101=[("k-7 ", " ")],
        crm_prd_info=[
            (n, f"0{n}-01-X", None, 1, None, start_date, None) for n in (1, 2)
        ],
        crm_sales_details=[
            (order, product, customer, 0, 0, 0, 1, 1, 1)
            for order, product, customer in [("twice", "x ", 7), ("orphan", " X", None)]
        ],
    )
    star = Star.of_dataset(spark, data_dir)
    customers = star.dim_customers.select("customer_key", "customer_id", "country")
    assert to_multiset(customers) == to_multiset(
        [(1, None, None), (2, 3, None), (3, 7, "N/A")]
    )
    fact_keys = star.fact_sales.select("order_number", "product_key", "customer_key")
    assert to_multiset(fact_keys) == to_multiset(
        [("twice", 1, 3), ("twice", 2, 3), ("orphan", None, None)]
    )


def test_audits_persist_findings_and_reports(spark, awkward):
    warehouse = create_silver_warehouse(spark, awkward)
    publish_star(warehouse)
    run_silver_audit(warehouse, read_bronze(spark, awkward), SNAPSHOT_DATE)
    run_gold_audit(warehouse)
    for table, statement in {
        "raw_due_dates": "check_raw_due_dates",
        "cntry": "profile_country",
        "fact_orphans": "check_fact_orphans",
        "silver_report": "audit_silver",
        "gold_report": "audit_gold",
    }.items():
        stored_df = spark.table(warehouse.sql_name("audit", table))
        assert_matches(stored_df, query_expected(awkward, statement))


def test_audit_error_identifies_check_and_does_not_block_others(spark, awkward):
    warehouse = create_silver_warehouse(spark, awkward)
    bronze = read_bronze(spark, awkward)
    failing_df = bronze[SALES].withColumn(
        "sls_due_dt", raise_error("sls_ord_num").cast("int")
    )
    with pytest.raises(LoadError, match="audit.raw_due_dates"):
        run_silver_audit(warehouse, bronze | {SALES: failing_df}, SNAPSHOT_DATE)
    assert len(warehouse.tables("audit")) == 15


def test_gold_checks_detect_duplicate_and_orphan_keys(spark):
    dim_df = make_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key long, name string"
    )
    fact_df = make_df(spark, [(1,), (2,), (3,), (None,)], "key long")
    assert collect_rows(find_duplicate_keys(dim_df, "key")) == [(2, 2)]
    orphans = find_orphans(fact_df, {"key": dim_df})
    assert (
        to_multiset(orphans.rows) == to_multiset([(3, None), (None, None)])
        and orphans.rows_checked == 4
    )


def test_detects_orphans_in_dimension_key_gaps(spark, at_scale):
    orphans = find_orphans(spark.range(5), {"id": spark.range(1, 5).filter("id <> 2")})
    assert (
        to_multiset(orphans.rows) == to_multiset([(0,), (2,)])
        and orphans.rows_checked == 5
    )


def test_inner_joins_on_complete_star_preserve_all_sales(spark, awkward):
    products, customers, fact_df = build_complete_star(Star.of_dataset(spark, awkward))
    joined_df = fact_df.join(products, "product_key").join(customers, "customer_key")
    assert joined_df.count() == query_expected(awkward, "fact_sales").num_rows


def test_sorted_audits_return_rows_in_order(spark, awkward):
    expected = collect_rows(query_expected(awkward, "check_sales_arithmetic"))
    assert collect_rows(check_sales_arithmetic(spark, awkward)) == expected
    profile = collect_rows(profile_code_values(spark, awkward))
    countries = [value for column, value, _ in profile if column == "cntry"]
    assert countries == sorted(countries)
