"""Tests that incremental batches are applied in full and exactly once, even across job restarts."""

from datetime import date, datetime

import pytest

from smeltery.incremental import appends, history, merges, orders, updates, widths
from smeltery.incremental.arrivals import load_feed_batch
from smeltery.incremental.staging import iter_deliveries
from smeltery.operators.merge import MergeConflict, filter_after_watermark, upsert
from smeltery.plans.bronze import bronze_table
from smeltery.plans.cleansing import cleanse_sales, read_silver, silver_sales
from smeltery.plans.loading import LoadError
from smeltery.plans.silver import read_tracked, refresh_silver, silver_table
from smeltery.schemas import (
    BRONZE,
    CONTACT_CHANGE,
    CONTACTS,
    CUSTOMERS,
    LOAD_TIME_COLUMN,
    PRODUCTS,
    SALES,
    STAGED_CONTACTS,
    STAGED_CUSTOMERS,
    STAGED_SALES,
)
from smeltery.session import map_concurrently
from smeltery.sources import divisions, keyed
from smeltery.sources.dataset import SNAPSHOT_DATE, read_table
from smeltery.sources.tables import Batch
from tests.brute_force import normalize_key, merge_batches
from tests.support import (
    assert_matches,
    to_multiset,
    read_dataset_rows,
    query_expected,
    make_df,
    query_dataset,
    collect_rows,
    run_with_commit_failures,
    override_spark_conf,
    write_dataset,
)


@pytest.fixture
def bucketed(monkeypatch):
    """Partition even tiny tables by month, and compact keyed tables at every opportunity."""
    monkeypatch.setattr(divisions, "MONTHLY_FROM_BYTES", 1)
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 2)


def compute_expected_merge(
    data_dir: str, target_table: str, staging_table: str, num_columns: int
) -> list[tuple]:
    return merge_batches(
        read_dataset_rows(data_dir, target_table),
        read_dataset_rows(data_dir, staging_table),
        num_columns,
    )


def apply_with_commit_failures(
    spark, data_dir: str, staging_table: str, apply_batch
) -> None:
    """Apply the first batch with injected commit failures, then replay all to simulate a restart."""
    batches = list(iter_deliveries(spark, data_dir, staging_table))
    run_with_commit_failures(lambda: apply_batch(batches[0][1], batches[0][0]))
    for batch_no, batch_df in batches:
        apply_batch(batch_df, batch_no)


def test_filter_keeps_only_rows_strictly_after_watermark(spark):
    def make_dates_df(*values):
        return make_df(spark, zip(values), "day date")

    batch_df = make_dates_df(
        None, date(1900, 1, 1), date(1900, 1, 2), date(2024, 1, 10), date(2024, 1, 11)
    )
    assert collect_rows(
        filter_after_watermark(batch_df, make_dates_df(date(2024, 1, 10)), "day")
    ) == [(date(2024, 1, 11),)]
    assert filter_after_watermark(batch_df, make_dates_df(None), "day").count() == 3


def test_upsert_overwrites_with_null_and_rejects_duplicate_matches(spark, at_scale):
    def make_names_df(*rows):
        return make_df(spark, rows, "id int, name string")

    target_df = make_names_df((1, "a"), (2, "b"))
    new_rows = [(3, "c"), (3, "d"), (None, "e")]
    actual_df = upsert(target_df, make_names_df((2, None), *new_rows), "id", ["name"])
    assert to_multiset(actual_df) == to_multiset([(1, "a"), (2, None), *new_rows])
    with pytest.raises(MergeConflict) as exc_info:
        upsert(target_df, make_names_df((1, "x"), (1, "x")), "id", ["name"])
    assert collect_rows(exc_info.value.keys) == [(1, 2)]


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_merges_match_row_by_row_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected_contacts = compute_expected_merge(data_dir, CONTACTS, STAGED_CONTACTS, 3)
    assert to_multiset(merges.merge_contacts(spark, data_dir)) == to_multiset(
        expected_contacts
    )
    expected_customers = compute_expected_merge(
        data_dir, CUSTOMERS, STAGED_CUSTOMERS, 7
    )
    assert to_multiset(merges.merge_customers(spark, data_dir)) == to_multiset(
        expected_customers
    )


def test_snapshot_diff_lists_exactly_the_changed_columns(spark, awkward, tmp_path):
    merged_dir = write_dataset(
        tmp_path,
        crm_cust_info=compute_expected_merge(awkward, CUSTOMERS, STAGED_CUSTOMERS, 7),
    )
    old_by_id = {
        row[0]: row for row in collect_rows(query_expected(awkward, "silver_customers"))
    }
    expected = []
    for row in collect_rows(query_expected(merged_dir, "silver_customers")):
        if row[0] not in old_by_id:
            expected.append((*row, "inserted", None))
        elif row != old_by_id[row[0]]:
            fields = zip(BRONZE[CUSTOMERS].names, old_by_id[row[0]], row)
            expected.append(
                (
                    *row,
                    "updated",
                    ",".join(name for name, old, new in fields if old != new),
                )
            )
    assert {row[-2] for row in expected} == {"inserted", "updated"}
    assert to_multiset(history.diff_customer_snapshots(spark, awkward)) == to_multiset(
        expected
    )


def test_restarted_merge_applies_or_rejects_each_batch_once(
    spark, warehouse, awkward, bucketed, at_scale
):
    def merge_batch(batch_df, batch_no):
        merges.merge_contact_batch(warehouse, batch_df, batch_no)

    target = merges.contact_table(warehouse)
    target.replace(read_table(spark, awkward, CONTACTS).repartition(3))
    apply_with_commit_failures(spark, awkward, STAGED_CONTACTS, merge_batch)
    assert to_multiset(target.read()) == to_multiset(
        compute_expected_merge(awkward, CONTACTS, STAGED_CONTACTS, 3)
    )
    rejections = collect_rows(merges.rejection_table(warehouse, CONTACTS).read())
    assert {batch_no for batch_no, _, _ in rejections} == {2}
    assert len(rejections) == len(set(rejections))


def test_customer_loads_are_idempotent_on_restart(spark, warehouse, awkward, bucketed):
    def load_batch(batch_df, batch_no):
        appends.append_customers_through_silver(warehouse, batch_df, batch_no)
        history.extend_key_map(warehouse, batch_df, batch_no)

    bronze = bronze_table(warehouse, CUSTOMERS)
    bronze.replace(read_table(spark, awkward, CUSTOMERS))
    history.extend_key_map(warehouse, bronze.read(), batch_no=0)
    apply_with_commit_failures(spark, awkward, STAGED_CUSTOMERS, load_batch)
    assert_matches(bronze.read(), query_expected(awkward, "append_new_customers"))
    assert_matches(
        read_tracked(warehouse, CUSTOMERS),
        query_expected(awkward, "update_silver_customers"),
    )
    key_map = history.key_map_table(warehouse).read()
    assert_matches(key_map, query_expected(awkward, "stable_customer_keys"))


def test_restarted_order_corrections_do_not_double_count(
    spark, warehouse, awkward, bucketed
):
    def apply_corrections(batch_df, batch_no):
        orders.init_monthly_sales(warehouse, silver_sales(spark, awkward))
        orders.replace_orders(warehouse, batch_df, batch_no)
        orders.correct_monthly_totals(warehouse, batch_df, batch_no)

    orders.init_monthly_totals(warehouse, silver_sales(spark, awkward))
    apply_with_commit_failures(spark, awkward, STAGED_SALES, apply_corrections)
    totals = orders.monthly_totals_table(warehouse)
    assert_matches(
        read_tracked(warehouse, SALES), query_expected(awkward, "replace_resent_orders")
    )
    assert_matches(totals.read(), query_expected(awkward, "update_monthly_totals"))


def test_redated_order_drops_empty_partition_and_preserves_others(spark, warehouse):
    def make_sales_df(*orders_and_dates):
        rows = [
            (order, "P", 1, order_date, 0, 0, 5, 1, 5)
            for order, order_date in orders_and_dates
        ]
        return make_df(spark, rows, BRONZE[SALES])

    initial_df = cleanse_sales(
        make_sales_df(("A", 20240105), ("B", 20240205), ("C", 0))
    )
    orders.init_monthly_sales(warehouse, initial_df)
    table = silver_table(warehouse, SALES)
    undated, _, february = table.folders()
    orders.replace_orders(warehouse, make_sales_df(("a ", 20240305)), batch_no=1)
    [march] = set(table.folders()) - {undated, february}
    assert len(table.folders()) == 3 and march.endswith("month=202403")
    stored_df = read_tracked(warehouse, SALES).select("sls_ord_num", "batch_no")
    assert to_multiset(stored_df) == to_multiset([("a ", 1), ("B", 0), ("C", 0)])


def test_incremental_silver_load_matches_full_load(
    spark, warehouse, awkward, bucketed, at_scale
):
    def read_alternate_rows(feed: str, offset: int):
        return make_df(spark, read_dataset_rows(awkward, feed)[offset::2], BRONZE[feed])

    def load_batch_twice(feed: str) -> None:
        for _ in range(2):
            load_feed_batch(
                warehouse,
                feed,
                read_alternate_rows(feed, 1),
                Batch("test", 0),
                SNAPSHOT_DATE,
            )

    for feed in BRONZE:
        bronze_table(warehouse, feed).replace(read_alternate_rows(feed, 0))
    refresh_silver(warehouse, today=SNAPSHOT_DATE)
    map_concurrently(spark, load_batch_twice, BRONZE)
    for feed, expected_df in read_silver(spark, awkward).items():
        assert to_multiset(
            silver_table(warehouse, feed).read().drop(LOAD_TIME_COLUMN)
        ) == to_multiset(expected_df)


def test_product_keys_that_expand_when_uppercased_match_across_batches(
    spark, warehouse
):
    versions = [
        (1, "aß-cd-P1", datetime(2020, 1, 1)),
        (2, "ASS-CD-P1", datetime(2021, 1, 1)),
    ]
    for product_id, key, start_date in versions:
        raw_df = make_df(
            spark,
            [(product_id, key, None, 1, None, start_date, None)],
            BRONZE[PRODUCTS],
        )
        load_feed_batch(warehouse, PRODUCTS, raw_df, Batch("test", product_id))
    history_df = silver_table(warehouse, PRODUCTS).read().select("prd_id", "prd_end_dt")
    assert to_multiset(history_df) == to_multiset([(1, date(2020, 12, 31)), (2, None)])


def test_small_batch_avoids_full_scan_and_rewrite_of_large_table(spark, warehouse):
    def make_product_versions(ids_df, year: int):
        return ids_df.selectExpr(
            "id AS prd_id",
            "'ab-cd-p' || id AS prd_key",
            "'Tent' AS prd_nm",
            "1 AS prd_cost",
            "'M' AS prd_line",
            f"TIMESTAMP_NTZ '{year}-01-01' AS prd_start_dt",
            "NULL AS prd_end_dt",
        )

    row_count = 1_000_000
    load_feed_batch(
        warehouse,
        PRODUCTS,
        make_product_versions(spark.range(0, row_count, 1, 2), 2020),
        Batch("test", 0),
    )
    bronze = bronze_table(warehouse, PRODUCTS)
    silver = silver_table(warehouse, PRODUCTS)
    batch_df = make_product_versions(spark.range(7, row_count, row_count // 2), 2021)
    old_folders = silver.folders()

    existing_df = bronze.rows_like(batch_df)
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(existing_df.collect()) == 2
    scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < row_count / 10

    load_feed_batch(warehouse, PRODUCTS, batch_df, Batch("test", 1))
    new_folders = set(silver.folders()) - set(old_folders)
    assert (
        set(old_folders) < set(silver.folders())
        and silver.read(list(new_folders)).count() == 4
    )
    assert silver.read().filter("prd_end_dt IS NULL").count() == row_count


def test_other_session_sees_each_batch_despite_commit_failures(
    spark, awkward, tmp_path
):
    def compute_expected_metrics(batch_no: int | None) -> tuple:
        tables = {name: read_dataset_rows(awkward, name) for name in BRONZE}
        for staging_table in (STAGED_CUSTOMERS, STAGED_SALES):
            tables[staging_table] = [
                row
                for row in read_dataset_rows(awkward, staging_table)
                if row[-1] <= (batch_no or 0)
            ]
        tables[CUSTOMERS] = collect_rows(
            query_expected(write_dataset(tmp_path, **tables), "append_new_customers")
        )
        for sales_batch_no in sorted({row[-1] for row in tables[STAGED_SALES]}):
            batch_rows = [
                row[:-1] for row in tables[STAGED_SALES] if row[-1] == sales_batch_no
            ]
            resent_keys = {normalize_key(row[0]) for row in batch_rows} - {None}
            tables[SALES] = [
                row for row in tables[SALES] if normalize_key(row[0]) not in resent_keys
            ] + batch_rows
        metrics_sql = """
            SELECT (SELECT count(*) FROM dim_customers), (SELECT count(*) FROM dim_product),
              count(*), count(*) - count(customer_key + product_key),
              sum(sales_amount), sum(customer_key)
            FROM fact_sales"""
        gold_views = "dim_customers", "dim_product", "fact_sales"
        return (
            batch_no,
            *collect_rows(
                query_dataset(
                    write_dataset(tmp_path, **tables), metrics_sql, *gold_views
                )
            )[0],
        )

    warehouse = updates.updatable_warehouse(spark, awkward)
    reader_session = spark.newSession()
    batches = updates.read_staged_deliveries(spark, awkward)
    run_with_commit_failures(
        lambda: updates.apply_and_measure(warehouse, batches, reader_session)
    )
    assert to_multiset(updates.metrics_table(warehouse).read()) == to_multiset(
        map(compute_expected_metrics, [None, 1, 2, 5])
    )
    with pytest.raises(LoadError, match=f"silver.{SALES} from delivery 6"):
        updates.apply_delivery(warehouse, 6, None, spark.range(1))


def test_update_without_batches_reports_only_baseline_metrics(spark, empty):
    assert collect_rows(updates.update_warehouse(spark, empty)) == [
        (None, 0, 0, 0, 0, 0, 0)
    ]


def test_width_violations_do_not_advance_watermark_or_cause_merge_conflict(
    spark, tmp_path
):
    def make_customer_row(
        customer_id: int, key: str, last_name: str | None, day: int, *batch_no: int
    ) -> tuple:
        return (
            customer_id,
            key,
            None,
            last_name,
            None,
            None,
            date(2025, 1, day),
            *batch_no,
        )

    data_dir = write_dataset(
        tmp_path,
        crm_cust_info=[make_customer_row(1, "x" * 60, None, 1)],
        stg_crm_cust_info=[
            make_customer_row(2, "🙂" * 50, None, 2, 1),
            make_customer_row(3, "K", "x" * 50 + " ", 9, 1),
            make_customer_row(4, "x" * 51, None, 1, 1),
            make_customer_row(5, "K", None, 3, 2),
        ],
        crm_cust_contact=[("K", "Ann", None)],
        stg_crm_cust_contact=[
            ("K", "n" * 100, None, None, 1),
            ("K", None, "e" * 101, None, 1),
            *[("K", "twice", None, None, 2)] * 2,
        ],
    )
    assert sorted(collect_rows(widths.enforce_staged_widths(spark, data_dir))) == [
        (STAGED_CONTACTS, 1, 2, 1, "email", 1, 101),
        (STAGED_CONTACTS, 2, 2, 0, None, 1, 101),
        (STAGED_CUSTOMERS, 1, 3, 2, "cst_key,cst_lastname", 2, 110),
        (STAGED_CUSTOMERS, 2, 1, 0, None, 3, 111),
    ]


def test_width_violation_is_quarantined_intact_or_raises_in_strict_mode(
    spark, warehouse
):
    row = "K" * 51, "n" * 101, None, None
    batch_df = make_df(spark, [row], CONTACT_CHANGE)
    with pytest.raises(widths.ColumnWidthError, match="customerid,name"):
        widths.enforce_column_widths(warehouse, CONTACTS, batch_df, 3, strict=True)
    for _ in range(2):
        assert widths.enforce_column_widths(warehouse, CONTACTS, batch_df, 3)[
            0
        ].isEmpty()
    quarantined_df = widths.width_violations_table(warehouse, CONTACTS).read()
    assert collect_rows(quarantined_df) == [(*row, 3, "customerid,name")]
