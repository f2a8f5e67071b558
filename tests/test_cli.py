"""End-to-end tests for the warehouse CLI. All personal data in the batch files is synthetic."""

import re
import uuid
from pathlib import Path

import pytest

from smeltery.cli import main
from smeltery.cli.commands import EXIT_CHECKS_FAILED
from smeltery.cli.streams import STREAMS
from smeltery.incremental.merges import contact_table
from smeltery.incremental.staging import stage
from smeltery.plans.bronze import bronze_table
from smeltery.plans.views import GOLD_VIEWS, read_view
from smeltery.schemas import CONTACTS, CUSTOMERS, STAGED_CUSTOMERS
from smeltery.session import map_concurrently
from smeltery.sources.dataset import read_bronze, read_table
from smeltery.sources.warehouse import Warehouse
from tests.support import (
    assert_matches,
    query_expected,
    collect_rows,
    write_feed_folder,
)


class CliRunner:
    """Runs CLI commands against an isolated warehouse under ``folder``."""

    def __init__(self, spark, folder: Path, capsys):
        self.folder, self._capsys = folder, capsys
        self.warehouse = Warehouse(
            spark, str(folder / "warehouse"), f"w{uuid.uuid4().hex}_"
        )

    def run(self, *args) -> int:
        warehouse_args = [
            "--warehouse",
            self.warehouse.root,
            "--prefix",
            self.warehouse.prefix,
        ]
        return main([*warehouse_args, *map(str, args)])

    def printed(self, *args) -> list[str]:
        self._capsys.readouterr()
        assert self.run(*args) == 0
        return self._capsys.readouterr().out.splitlines()

    def first_row(self, query: str) -> list[str]:
        output_lines = self.printed(
            "sql", query.replace("FROM ", f"FROM {self.warehouse.prefix}")
        )
        return re.findall(r"[^|\s]+", output_lines[3])

    def batch_file(self, *lines: str) -> Path:
        path = self.folder / f"{uuid.uuid4().hex}.csv"
        path.write_text("\n".join(["header", *lines]))
        return path


@pytest.fixture
def cli(spark, tmp_path, capsys) -> CliRunner:
    return CliRunner(spark, tmp_path, capsys)


@pytest.fixture
def refreshed(cli) -> None:
    assert (
        cli.run(
            "refresh", write_feed_folder(cli.folder / "feeds"), "--today", "2026-01-01"
        )
        == 0
    )


@pytest.fixture
def loaded(spark, cli, small) -> None:
    for feed, df in read_bronze(spark, small).items():
        bronze_table(cli.warehouse, feed).replace(df)
    contact_table(cli.warehouse).replace(read_table(spark, small, CONTACTS))
    stage(cli.warehouse, CUSTOMERS, read_table(spark, small, STAGED_CUSTOMERS))
    assert cli.run("load-silver", "--today", "2026-01-01") == 0


def test_customer_load_and_audit_commands(cli, refreshed):
    assert cli.first_row(
        "SELECT count(*) FROM audit.silver_report WHERE status = 'fail'"
    ) == ["0"]
    assert cli.run("audit-gold") == 0
    assert cli.run("assign-keys", "--batch-no", 0) == 0

    assert (
        cli.run("append-customers", cli.batch_file("0, KU0,Bo,Ek,M,M,2024-02-01")) == 0
    )
    assert cli.run("load-silver") == 0
    assert cli.first_row("SELECT customer_key, sales_amount FROM gold.fact_sales") == [
        "2",
        "10",
    ]
    assert cli.run("audit-silver") == EXIT_CHECKS_FAILED
    assert cli.run("assign-keys", "--batch-no", 1) == 0
    assert cli.first_row("SELECT * FROM gold.customer_key_map ORDER BY 1") == [
        "0",
        "2",
        "1",
    ]

    update_file = cli.batch_file("1,KU1,Ann,Ek,M,F,2024-03-01")
    assert cli.run("update-customers", update_file, "--batch-no", 2) == 0
    assert cli.first_row(
        "SELECT last_name FROM gold.dim_customers WHERE customer_id = 1"
    ) == ["Ek"]


def test_check_feeds_creates_no_warehouse_tables(spark, cli):
    feed_dir = write_feed_folder(cli.folder / "feeds", without="erp/CUST_AZ12.csv")
    Path(feed_dir, "erp/LOC_A101.csv").write_text(
        "CID,CNTRY\nKU-1,DE\n\ncid,cntry\nKU-2\n"
    )
    assert cli.run("check-feeds", feed_dir, "--output", cli.folder / "report") == 0
    report = {
        row[0]: row[2:]
        for row in collect_rows(spark.read.parquet(str(cli.folder / "report")))
    }
    assert report.pop("erp_loc_a101") == (5, 2, 1, 1, 1, "as_declared")
    assert list(report.values()) == [(2, 1, 0, 0, 0, "different")] * 4
    assert not cli.warehouse.tables()


def test_merge_rejects_duplicate_keys_and_skips_applied_batches(cli):
    contact = "KU1,Ann Lee,ann@mail.example,2024-03-01 10:00:00"
    assert cli.run("merge-contacts", cli.batch_file(contact), "--batch-no", 1) == 0
    assert (
        cli.run("merge-contacts", cli.batch_file(contact, contact), "--batch-no", 2)
        == EXIT_CHECKS_FAILED
    )
    assert cli.first_row("SELECT * FROM audit.crm_cust_contact_refused") == [
        "2",
        "KU1",
        "2",
    ]

    merge_args = (
        "merge-customers",
        cli.batch_file("1,KU1,Ann,Lee,S,F,2024-01-01"),
        "--batch-no",
        1,
    )
    assert cli.printed(*merge_args) + cli.printed(*merge_args) == ["merged", "skipped"]
    assert "bronze.crm_cust_contact version=2 folders=1 merge=2" in cli.printed(
        "status"
    )


def test_order_correction_propagates_to_gold_and_persists_after_silver_load(
    spark, cli, refreshed
):
    correction = cli.batch_file("SO1,P1,1,20240205,0,0,15,3,5")
    assert cli.run("replace-orders", correction, "--batch-no", 1) == 0
    totals = cli.first_row("SELECT * FROM gold.monthly_product_totals")
    assert totals == ["2024-02-01", "P1", "1", "3", "15"]
    assert cli.run("snapshot-gold") == 0
    for fact in ("fact_sales", "stored_fact_sales"):
        assert cli.first_row(
            f"SELECT count(*), sum(sales_amount) FROM gold.{fact}"
        ) == ["1", "15"]
    assert cli.run("report", "margins", "--output", cli.folder / "margins") == 0
    assert spark.read.parquet(str(cli.folder / "margins")).first().margin == 6

    [export_path] = cli.printed("export", cli.folder / "export")
    exported = spark.read.parquet(export_path).select("country", "order_year")
    assert collect_rows(exported) == [("Germany", 2024)]

    assert cli.run("load-silver") == 0
    assert cli.first_row("SELECT count(*), sum(sales_amount) FROM gold.fact_sales") == [
        "1",
        "15",
    ]


def test_monthly_totals_include_other_loads_and_ignore_stale_batches(cli, refreshed):
    def load_and_get_total(batch_no: int, order: str, amount: int) -> int:
        batch_path = cli.batch_file(f"{order},P1,1,20240106,0,0,{amount},1,{amount}")
        assert cli.run("replace-orders", batch_path, "--batch-no", batch_no) == 0
        [monthly_total] = (
            cli.warehouse.table("gold", "monthly_product_totals").read().collect()
        )
        return monthly_total.sales_amount

    assert load_and_get_total(1, "SO2", 100) == 10 + 100
    landing = write_feed_folder(cli.folder / "landing")
    assert cli.run("watch", landing, "--feeds", "crm_sales_details") == 0
    assert load_and_get_total(2, "SO2", 200) == 10 + 10 + 200
    assert cli.run("load-silver") == 0
    assert load_and_get_total(1, "SO2", 100) == 10 + 10 + 200
    assert cli.run("refresh", cli.folder / "feeds") == 0
    assert load_and_get_total(1, "SO3", 5) == 10 + 5


def test_watch_all_feeds_then_compact(cli):
    landing = Path(write_feed_folder(cli.folder / "landing"))
    assert cli.run("watch", landing) == 0
    (landing / "crm/sales_details_2.csv").write_text(
        "header\nSO2,P1,1,20240106,0,0,5,1,5\nbad\n"
    )
    assert cli.run("watch", landing, "--feeds", "crm_sales_details") == 0

    superseded = cli.printed("compact")
    assert sum("/silver/crm_sales_details/" in folder for folder in superseded) == 2
    query = "SELECT sum(sales_amount) FROM gold.fact_sales WHERE product_key * customer_key = 1"
    assert cli.first_row(query) == ["15"]
    assert cli.first_row("SELECT line_no, line FROM bronze.rejected_lines") == [
        "3",
        "bad",
    ]


def test_published_views_reflect_concurrent_loads_of_all_feeds(cli, refreshed):
    landing = Path(write_feed_folder(cli.folder / "landing"))
    for file in landing.rglob("*.csv"):
        file.write_text(
            file.read_text().replace("1", "2").replace("AB", "EF").replace("DE", "US")
        )
    assert cli.run("watch", landing) == 0

    customers, products, fact = (read_view(cli.warehouse, name) for name in GOLD_VIEWS)
    joined = fact.join(customers, "customer_key").join(products, "product_key")
    assert sorted(
        collect_rows(
            joined.select("order_number", "country", "category_id", "category")
        )
    ) == [
        ("SO1", "Germany", "AB_CD", "Camping"),
        ("SO2", "United States", "EF_CD", "Camping"),
    ]


def test_all_streams_run_on_dataset_folder(spark, cli, loaded, small):
    exit_codes = map_concurrently(
        spark, lambda name: cli.run("stream", name, small), STREAMS
    )
    assert set(exit_codes) == {0}
    expected_queries = {
        "streamed_fact_sales": "fact_sales",
        "daily_sales": "daily_sales",
    }
    for table, query_name in expected_queries.items():
        assert_matches(
            cli.warehouse.table("gold", table).read(), query_expected(small, query_name)
        )
