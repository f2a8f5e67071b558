"""Tests for ingesting feed files into bronze, checked against a line-by-line reference parser."""

from pathlib import Path

import pytest

from smeltery.plans import bronze
from smeltery.plans.loading import LoadError
from smeltery.plans.refresh import refresh_all, refresh_warehouse
from smeltery.plans.silver import silver_table
from smeltery.schemas import BRONZE, CUSTOMERS, DATE, INT, LOCATIONS, SALES, columns
from smeltery.sources import feeds
from smeltery.sources.lines import LineFormat
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.ingest import ingest_feed_files, stream_feed_files
from tests.brute_force import parse_feeds
from tests.support import (
    assert_matches,
    to_multiset,
    query_expected,
    collect_rows,
    override_spark_conf,
    write_dataset,
    write_feed_folder,
)


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quarantines_malformed_lines_with_first_rejection_reason(spark, data_dir):
    assert to_multiset(bronze.quarantine_feed_lines(spark, data_dir)) == to_multiset(
        parse_feeds(data_dir)[1]
    )


def test_bronze_report_matches_stored_tables(spark, data_dir):
    tables, rejected = parse_feeds(data_dir)
    expected = []
    for feed, rows in tables.items():
        cells = [value for row in rows for value in row]
        char_count = sum(len(value) for value in cells if isinstance(value, str))
        reject_count = sum(line[2] == feed for line in rejected)
        expected.append((feed, len(rows), reject_count, cells.count(None), char_count))
    assert to_multiset(
        bronze.load_bronze(spark, data_dir).drop("seconds")
    ) == to_multiset(expected)


def test_batch_and_streaming_sales_loads_match_reference(spark, data_dir, tmp_path):
    tables, _ = parse_feeds(data_dir)
    assert to_multiset(bronze.csv_bulk_load(spark, data_dir)) == to_multiset(
        tables[SALES]
    )
    cleansed = query_expected(write_dataset(tmp_path, **tables), "silver_sales")
    assert_matches(stream_feed_files(spark, data_dir), cleansed)


def test_refresh_bronze_is_idempotent(spark, warehouse, awkward, monkeypatch):
    monkeypatch.setattr(feeds, "LINES_PER_PIECE", 4)
    feed_dir = feeds.restore_feeds(spark, awkward)
    for _ in range(2):
        bronze.refresh_bronze(warehouse, feed_dir, allow_missing=True)
    tables, rejected = parse_feeds(awkward)
    for feed, rows in tables.items():
        assert to_multiset(
            spark.table(warehouse.sql_name("bronze", feed))
        ) == to_multiset(rows)
    assert to_multiset(bronze.quarantine_table(warehouse).read()) == to_multiset(
        rejected
    )


def test_rejects_keep_source_file_name_and_line_number_in_batch_and_streaming(
    spark, tmp_path
):
    file_name = f"Köln 100%/{'long ' * 80}.csv"
    line_numbers = [-4, 0, 1, 2, 250_001, 250_002, 250_007, 2**63 - 1]
    lines = [(file_name, number, SALES, f"bad {number}") for number in line_numbers]
    data_dir = write_dataset(
        tmp_path, feed_lines=[*lines, (file_name, 250_005, SALES, "SO1,,,,,,,,")]
    )
    feed_dir = feeds.restore_feeds(spark, data_dir)
    expected = parse_feeds(data_dir)[1]
    batch_warehouse = Warehouse.scratch(spark)
    stream_warehouse = Warehouse.scratch(spark)
    bronze.refresh_bronze(batch_warehouse, feed_dir, allow_missing=True)
    ingest_feed_files(stream_warehouse, SALES, feed_dir)
    for warehouse in (batch_warehouse, stream_warehouse):
        assert (
            to_multiset(bronze.quarantine_table(warehouse).read())
            == to_multiset(expected)
            and len(expected) == 7
        )
        assert bronze.bronze_table(warehouse, SALES).read().count() == 1


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, at_scale):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{number}\n" for number in range(1, 2001))
        )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        scanned = feeds.scan_text(spark.read, str(tmp_path))
        assert scanned.select("block").distinct().count() > 5
        parsed, _ = feeds.parse_feed(scanned, LineFormat(columns(number=INT)))
        assert to_multiset(parsed) == to_multiset(
            [(number,) for number in range(2, 2001)] * 2
        )
        _, rejected = feeds.parse_feed(scanned, LineFormat(columns(number=DATE)))
        numbered_lines = rejected.select("line_no", "line")
        assert to_multiset(numbered_lines) == to_multiset(
            [(number, str(number)) for number in range(2, 2001)] * 2
        )


def test_scan_feed_ignores_feed_name_in_base_path(spark, tmp_path):
    feed_dir = write_feed_folder(tmp_path / "cust_info [and] {more}")
    assert (
        feeds.scan_feed(spark, feed_dir, CUSTOMERS)
        .select("file_name")
        .distinct()
        .count()
        == 1
    )


def test_file_is_read_once_when_file_and_folder_names_both_match_feed(spark, tmp_path):
    (tmp_path / "ERP_loc_a101/2024").mkdir(parents=True)
    for name in ("loc_a101_monday.csv", "2024/tuesday.csv"):
        (tmp_path / "ERP_loc_a101" / name).write_text("cid,cntry\n")
    assert feeds.scan_feed(spark, str(tmp_path), LOCATIONS).count() == 2


def test_strict_load_reports_malformed_line_and_leaves_bronze_unchanged(
    warehouse, tmp_path
):
    feed_dir = write_feed_folder(tmp_path)
    bronze.refresh_bronze(warehouse, feed_dir, strict=True)
    before = {
        feed: to_multiset(df) for feed, df in warehouse.read_layer("bronze").items()
    }

    Path(feed_dir, "erp/LOC_A101.csv").write_text("cid,cntry\nKU-1,DE\nKU-2\n")
    Path(feed_dir, "crm/cust_info.csv").write_text("header\n")
    with pytest.raises(
        LoadError, match="LOC_A101.csv, line 3: field_count"
    ) as exc_info:
        bronze.refresh_bronze(warehouse, feed_dir, strict=True)
    assert exc_info.value.table == f"bronze.{LOCATIONS}"
    assert {
        feed: to_multiset(df) for feed, df in warehouse.read_layer("bronze").items()
    } == before


def test_missing_feed_fails_refresh_before_silver_load(warehouse, tmp_path):
    feed_dir = write_feed_folder(tmp_path, without="crm/sales_details.csv")
    with pytest.raises(LoadError, match=SALES):
        refresh_all(warehouse, feed_dir)
    assert not silver_table(warehouse, CUSTOMERS).exists()


def test_read_feed_allows_long_text_but_rejects_malformed_lines(spark, tmp_path):
    valid_file = tmp_path / "good.csv"
    malformed_file = tmp_path / "bad.csv"
    valid_file.write_text(f"cid,cntry\r\nKU-1,{'x' * 99}\r\n,")
    malformed_file.write_text("cid,cntry\nKU-1,DE,extra\n")
    df = feeds.read_feed(spark, str(valid_file), BRONZE[LOCATIONS])
    assert collect_rows(df) == [("KU-1", "x" * 99), (None, None)]
    with pytest.raises(feeds.RejectedLineError, match="line 2"):
        feeds.read_feed(spark, str(malformed_file), BRONZE[LOCATIONS])
