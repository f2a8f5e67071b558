"""Tests for delivery quality checks: file reports, data drift and volume anomalies."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, lit

from smeltery.quality.deliveries import (
    STAGED_TABLES,
    check_daily_volumes,
    delivery_drift,
    compute_drift,
    feed_file_report,
)
from smeltery.schemas import (
    BRONZE,
    CUSTOMERS,
    DATASET,
    FEED_LINES,
    SALES,
    STAGED_CUSTOMERS,
)
from smeltery.sources.dataset import read_table
from tests.brute_force import parse_feeds
from tests.support import to_multiset, read_dataset_rows, make_df, collect_rows


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_feed_file_report_accounts_for_every_line(spark, data_dir):
    files = defaultdict(dict)
    for file_name, line_no, feed, line in read_dataset_rows(data_dir, FEED_LINES):
        if feed in BRONZE:
            files[feed, file_name][line_no] = line.removesuffix("\r")
    reject_counts = Counter(
        (feed, file_name) for file_name, _, feed, *_ in parse_feeds(data_dir)[1]
    )

    expected = []
    for (feed, file_name), lines in files.items():
        expected_header = ",".join(BRONZE[feed].names)
        headers = {
            n
            for n, line in lines.items()
            if line.lstrip("\ufeff").lower() == expected_header
        }
        header_status = (
            "missing"
            if 1 not in lines
            else "as_declared" if 1 in headers else "different"
        )
        body = [line for line_no, line in lines.items() if line_no != 1]
        rejected = reject_counts[feed, file_name]
        empty = body.count("")
        counts = (
            len(lines),
            len(body) - rejected - empty,
            rejected,
            empty,
            len(headers - {1}),
        )
        expected.append((feed, file_name, *counts, header_status))
    assert to_multiset(feed_file_report(spark, data_dir)) == to_multiset(expected)


def test_drift_report_covers_every_column_of_every_batch(spark, data_dir):
    expected = {}
    for table, staged_table in STAGED_TABLES.items():
        staged = read_dataset_rows(data_dir, staged_table)
        for index, name in enumerate(DATASET[table].names):
            for batch_no in {row[-1] for row in staged}:
                values = [row[index] for row in staged if row[-1] == batch_no]
                expected[table, batch_no, name] = len(values), values.count(None)
    actual = collect_rows(delivery_drift(spark, data_dir))
    assert {row[:3]: row[3:5] for row in actual} == expected
    assert all(0 <= drift <= 1 + 1e-9 for *_, drift in actual)


def test_drift_equals_total_variation_distance(spark):
    baseline = make_df(spark, zip(["S", "S", "M", "x" * 60]), "code string")
    staged = make_df(
        spark,
        zip(["s ", "M", "M", "x" * 70, None], [1] * 5),
        "code string, batch_no int",
    )
    assert compute_drift(baseline, staged).first().drift == pytest.approx(
        0.15 + 0.2 + 0.2
    )


def test_normal_customer_batches_have_low_drift(spark, medium):
    tables = (read_table(spark, medium, name) for name in (CUSTOMERS, STAGED_CUSTOMERS))
    assert all(row.drift < 0.3 for row in compute_drift(*tables).collect())


@pytest.mark.parametrize(
    "table, faults",
    [
        (SALES, {"sls_quantity": "sls_price", "sls_price": "sls_quantity"}),
        (SALES, {"sls_order_dt": "sls_due_dt", "sls_due_dt": "sls_order_dt"}),
        (
            CUSTOMERS,
            {"cst_gndr": "cst_marital_status", "cst_marital_status": "cst_gndr"},
        ),
        (CUSTOMERS, {"cst_create_date": "add_months(cst_create_date, -1200)"}),
    ],
)
def test_only_corrupted_columns_show_drift(spark, small, table, faults):
    baseline = read_table(spark, small, table)
    corrupted = baseline.withColumns(
        {name: expr(fault) for name, fault in faults.items()}
    )
    report = compute_drift(baseline, corrupted.withColumn("batch_no", lit(1)))
    drift = dict(collect_rows(report.select("column_name", "drift")))
    # Gender and marital status share the code M, so a swap shows in only about half the values.
    min_drift = 0.35 if "cst_gndr" in faults else 0.5
    assert all(drift.pop(name) > min_drift for name in faults)
    assert set(drift.values()) == {0}


def test_volume_check_flags_only_missing_and_duplicated_days(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(90)]
    volumes = {day: 40 if day.weekday() == 6 else 100 + day.day for day in days}
    volumes |= {days[60]: 0, days[70]: 2 * volumes[days[70]]}
    sales = make_df(spark, zip(Counter(volumes).elements()), "sls_order_dt date")
    report = check_daily_volumes(sales, today=days[-1]).filter(
        "status IN ('low', 'high')"
    )
    anomalies = dict(collect_rows(report.select("order_date", "status")))
    assert anomalies == {days[60]: "low", days[70]: "high"}
