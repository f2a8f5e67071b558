"""Test that streaming results match batch results regardless of arrival order or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.plans.bronze import bronze_table, quarantine_table
from smeltery.plans.gold import Star
from smeltery.plans.silver import silver_table
from smeltery.schemas import (
    CONTACTS,
    CUSTOMERS,
    DATASET,
    DEMOGRAPHICS,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    STAGED_CONTACTS,
    STAGED_CUSTOMERS,
)
from smeltery.sources import divisions
from smeltery.sources.dataset import SNAPSHOT_DATE, read_table, stream_table
from smeltery.streaming import ingest, master_data, sales_lines
from tests.support import (
    make_arrow_table,
    assert_matches,
    to_multiset,
    read_dataset_rows,
    query_expected,
    run_with_commit_failures,
)

NUM_BATCHES = 3


@pytest.fixture
def deliver(spark, awkward, tmp_path, monkeypatch):
    """Stream the given tables to a job in randomized batches, restarting the job for each batch.

    During the second batch, a failure is also injected before each of the job's commits.
    """
    monkeypatch.setattr(divisions, "MONTHLY_FROM_BYTES", 1)

    def run(job, *tables: str) -> None:
        rows_by_table = {table: read_dataset_rows(awkward, table) for table in tables}
        for table, rows in rows_by_table.items():
            random.Random(table).shuffle(rows)
            (tmp_path / f"{table}.parquet").mkdir()

        def start_job():
            job(*(stream_table(spark, str(tmp_path), table) for table in tables))

        for batch_index in range(NUM_BATCHES):
            for table, rows in rows_by_table.items():
                batch = make_arrow_table(rows[batch_index::NUM_BATCHES], DATASET[table])
                pq.write_table(
                    batch, tmp_path / f"{table}.parquet/{batch_index}.parquet"
                )
            if batch_index == 1:
                run_with_commit_failures(start_job)
            else:
                start_job()

    return run


@pytest.mark.parametrize(
    "follow, table, statement",
    [
        (
            sales_lines.deduplicate_sales_stream,
            sales_lines.distinct_sales_table,
            "distinct_sales",
        ),
        (
            sales_lines.aggregate_daily_sales_stream,
            sales_lines.daily_totals_table,
            "daily_sales",
        ),
    ],
)
def test_sales_summaries_match_batch(
    warehouse, awkward, deliver, follow, table, statement
):
    deliver(lambda sales: follow(warehouse, sales), SALES)
    assert_matches(table(warehouse).read(), query_expected(awkward, statement))


def test_fact_sales_matches_batch(spark, warehouse, awkward, deliver, at_scale):
    star = Star.of_dataset(spark, awkward)
    dimensions = star.dim_product, star.dim_customers
    deliver(
        lambda sales: sales_lines.append_fact_stream(warehouse, sales, *dimensions),
        SALES,
    )
    assert_matches(
        sales_lines.fact_table(warehouse).read(), query_expected(awkward, "fact_sales")
    )


def test_static_dimensions_are_unaffected_by_silver_changes(
    spark, warehouse, awkward, small
):
    sales_lines.get_or_create_static_dimensions(
        warehouse, Star.of_dataset(spark, awkward)
    )
    _, customers = sales_lines.get_or_create_static_dimensions(
        warehouse, Star.of_dataset(spark, small)
    )
    assert_matches(customers, query_expected(awkward, "dim_customers"))


def test_audit_flagged_rows_match_failure_counts(warehouse, awkward, deliver):
    deliver(lambda sales: sales_lines.audit_sales_stream(warehouse, sales), SALES)
    expected_counts = query_expected(awkward, "sales_fault_counts")
    assert_matches(sales_lines.fault_counts_table(warehouse).read(), expected_counts)
    flagged_rows = sales_lines.flagged_sales_table(warehouse).read().collect()
    assert len(flagged_rows) == sum(expected_counts["flagged_lines"].to_pylist())
    for check in ("bad_due_dates", "bad_date_order", "bad_arithmetic"):
        failure_count = sum(check in row.failed_checks for row in flagged_rows)
        assert failure_count == sum(expected_counts[check].to_pylist())


def test_latest_customers_match_batch(warehouse, awkward, deliver):
    def ingest_customers(loaded, staged):
        ingest.ingest_feed(
            warehouse, CUSTOMERS, loaded.unionByName(staged.drop("batch_no"))
        )

    deliver(ingest_customers, CUSTOMERS, STAGED_CUSTOMERS)
    actual = silver_table(warehouse, CUSTOMERS).read().drop(LOAD_TIME_COLUMN)
    assert_matches(actual, query_expected(awkward, "latest_customers"))


def test_product_versions_match_batch(warehouse, awkward, deliver):
    deliver(lambda stream: ingest.ingest_feed(warehouse, PRODUCTS, stream), PRODUCTS)
    actual = silver_table(warehouse, PRODUCTS).read().drop(LOAD_TIME_COLUMN)
    assert_matches(actual, query_expected(awkward, "silver_products"))


def test_upserts_contacts_and_quarantines_null_keys(spark, warehouse, awkward, deliver):
    initial_df = read_table(spark, awkward, CONTACTS)
    deliver(
        lambda stream: master_data.upsert_contacts_stream(
            warehouse, initial_df, stream
        ),
        STAGED_CONTACTS,
    )
    actual = master_data.current_contacts_table(warehouse).read().drop("batch_no")
    assert_matches(actual, query_expected(awkward, "current_contacts"))
    contacts = read_dataset_rows(awkward, CONTACTS) + read_dataset_rows(
        awkward, STAGED_CONTACTS
    )
    quarantined_df = (
        master_data.keyless_contacts_table(warehouse).read().select(initial_df.columns)
    )
    assert to_multiset(quarantined_df) == to_multiset(
        row[:3] for row in contacts if row[0] is None
    )


def test_joined_customer_streams_match_batch(warehouse, awkward, deliver):
    def join_streams(*streams):
        master_data.join_customer_streams(warehouse, *streams, today=SNAPSHOT_DATE)

    deliver(join_streams, CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
    actual = master_data.current_customers_table(warehouse).read()
    assert_matches(actual, query_expected(awkward, "current_customers"))


def test_each_sales_file_is_loaded_once(warehouse, tmp_path):
    def write_sales_file(order_number: str) -> None:
        Path(tmp_path, f"sales_details_{order_number}.csv").write_text(
            f"header\n{order_number},,,,,,,2,3\nbad\n"
        )

    write_sales_file("A")
    (tmp_path / "cust_info.csv").write_text("header\nanother feed\n")
    run_with_commit_failures(
        lambda: ingest.ingest_feed_files(warehouse, SALES, str(tmp_path))
    )
    query = ingest.ingest_feed_files(warehouse, SALES, str(tmp_path), every="1 second")
    try:
        write_sales_file("B")
        query.processAllAvailable()
    finally:
        query.stop()

    for get_table, amount in ((bronze_table, None), (silver_table, 6)):
        actual = get_table(warehouse, SALES).read().select("sls_ord_num", "sls_sales")
        assert to_multiset(actual) == to_multiset([("A", amount), ("B", amount)])
    quarantined_df = (
        quarantine_table(warehouse).read().select("line_no", "line", "reason")
    )
    assert to_multiset(quarantined_df) == to_multiset([(3, "bad", "field_count")] * 2)


def test_stream_with_new_checkpoint_fails_instead_of_skipping_rows(
    spark, warehouse, awkward, tmp_path, monkeypatch
):
    sales_lines.deduplicate_sales_stream(warehouse, stream_table(spark, awkward, SALES))
    monkeypatch.setattr(warehouse, "stream_checkpoint", lambda job: str(tmp_path / job))
    with pytest.raises(Exception, match="from another checkpoint"):
        sales_lines.deduplicate_sales_stream(
            warehouse, stream_table(spark, awkward, SALES)
        )
