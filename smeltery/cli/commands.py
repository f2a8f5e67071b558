"""CLI command handlers and their argument definitions."""

import argparse
from datetime import date, datetime

from pyspark.sql import DataFrame

from smeltery.cli.reports import REPORTS, ReportContext
from smeltery.cli.streams import STREAMS, start_stream
from smeltery.incremental import appends, history, merges, orders, updates, widths
from smeltery.incremental.staging import Delivery
from smeltery.plans.bronze import bronze_table, refresh_bronze
from smeltery.plans.inferred import store_complete_star
from smeltery.plans.publishing import export_star
from smeltery.plans.refresh import refresh_all
from smeltery.plans.silver import refresh_silver, silver_table
from smeltery.plans.views import publish_star, read_star_snapshot
from smeltery.quality.deliveries import check_feed_folder
from smeltery.quality.gold_audit import run_gold_audit
from smeltery.quality.silver_audit import run_silver_audit
from smeltery.schemas import BRONZE, CONTACTS, CUSTOMERS, SILVER
from smeltery.session import map_concurrently
from smeltery.sources.compaction import compact
from smeltery.sources.warehouse import Warehouse
from smeltery.streaming.ingest import ingest_feed_files

# Exit code for a command that ran to completion but failed its data checks.
EXIT_CHECKS_FAILED = 3

_MAX_DISPLAY_ROWS = 50

ARGUMENTS = {
    "feed_dir": {"help": "folder with the comma-separated feed files"},
    "file": {"help": "comma-separated batch file with a header"},
    "target": {"help": "folder of the export"},
    "statement": {"help": "a query over the bronze, silver, gold and audit namespaces"},
    "data_dir": {"help": "folder with a <table>.parquet folder for each table"},
    "report": {"choices": REPORTS, "metavar": "report", "help": "one of: %(choices)s"},
    "stream": {"choices": STREAMS},
    "--feeds": {
        "choices": BRONZE,
        "nargs": "+",
        "metavar": "TABLE",
        "help": "default: all six",
    },
    "--batch-no": {"type": int, "required": True, "help": "rises with every delivery"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a line that does not fit its table",
    },
    "--customers": {"help": "comma-separated file of new customers, with a header"},
    "--orders": {
        "help": "comma-separated file of late and corrected orders, with a header"
    },
    "--by-month": {
        "action": "store_true",
        "help": "store sales by month, ready for re-sent orders",
    },
    "--too-long": {
        "choices": ["keep", "reject", "fail"],
        "default": "keep",
        "help": "what to do with rows whose text exceeds a declared width; default: %(default)s",
    },
    "--today": {"type": date.fromisoformat, "help": "yyyy-mm-dd; default: now"},
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "time to stamp on rows; default: now",
    },
    "--every": {"help": "keep watching, at an interval such as '1 minute'"},
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
}


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load bronze and silver from a feed folder, publish gold, and audit silver and gold."""
    reports = refresh_all(
        warehouse, options.feed_dir, options.today, options.loaded_at, options.strict
    )
    for stage, report in reports.items():
        print(stage)
        _write_or_show(report)


def _check_feeds(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Validate each file in a feed folder without loading it."""
    _write_or_show(check_feed_folder(warehouse.spark, options.feed_dir), options.output)


def _load_bronze(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Overwrite the six bronze tables from the files in a feed folder."""
    _write_or_show(refresh_bronze(warehouse, options.feed_dir, options.strict))


def _load_silver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Overwrite the six silver tables with cleansed bronze rows."""
    _write_or_show(
        refresh_silver(
            warehouse, None, options.today, options.loaded_at, options.by_month
        )
    )


def _publish_gold(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create or replace the three gold views."""
    publish_star(warehouse)


def _audit_silver(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run the sixteen silver audits."""
    return _audit_exit_code(run_silver_audit(warehouse, today=options.today))


def _audit_gold(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Run the three gold audits."""
    publish_star(warehouse)
    return _audit_exit_code(run_gold_audit(warehouse))


def _append_customers(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append customers from a file that are newer than the bronze high-water mark."""
    appends.append_customers(warehouse, options.file)


def _update_customers(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Append newer customers to bronze and update silver incrementally."""
    batch = _validate_batch_file(warehouse, CUSTOMERS, options)
    appends.append_customers_through_silver(warehouse, batch, options.batch_no)


def _merge_customers(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Upsert customers from a file into bronze, keyed by id."""
    batch = _validate_batch_file(warehouse, CUSTOMERS, options)
    return _merge_exit_code(
        merges.merge_customer_batch(warehouse, batch, options.batch_no)
    )


def _merge_contacts(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Upsert contacts from a file into bronze, keyed by customer number."""
    batch = _validate_batch_file(warehouse, CONTACTS, options)
    return _merge_exit_code(
        merges.merge_contact_batch(warehouse, batch, options.batch_no)
    )


def _replace_orders(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Apply a file of late and corrected orders to bronze, silver and the monthly totals."""
    orders.apply_resent_orders(warehouse, options.file, options.batch_no)


def _update(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Apply one batch of new customers and re-sent orders, and propagate it to gold."""
    updates.apply_delivery(
        warehouse, options.batch_no, options.customers, options.orders
    )


def _assign_keys(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Assign stable surrogate keys to bronze customers that do not have one yet."""
    history.extend_key_map(
        warehouse, bronze_table(warehouse, CUSTOMERS).read(), options.batch_no
    )


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest new files from a feed folder into bronze and silver."""
    map_concurrently(
        warehouse.spark,
        lambda feed: ingest_feed_files(
            warehouse, feed, options.feed_dir, options.every
        ),
        options.feeds or BRONZE,
    )
    if options.every:
        warehouse.spark.streams.awaitAnyTermination()


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update a table by streaming new Parquet files from a dataset folder."""
    start_stream(
        warehouse, options.stream, options.data_dir, options.every
    ).awaitTermination()


def _snapshot_gold(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Materialize the star schema as three tables, with placeholder members for orphaned facts."""
    store_complete_star(warehouse, read_star_snapshot(warehouse))


def _status(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the stored tables, each with its last applied batch per source."""
    for (layer, name), table in warehouse.tables().items():
        metadata = {
            "version": table.version(),
            "folders": len(table.folders()),
        } | table.last_batches()
        print(f"{layer}.{name}", *(f"{key}={value}" for key, value in metadata.items()))


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small files in every table and print the folders that are no longer used."""
    for table in warehouse.tables().values():
        compact(table)
        for folder in table.unused_folders():
            print(folder)


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the star schema as one flat table, and print the folder that holds it."""
    export_star(read_star_snapshot(warehouse), options.target)
    print(options.target)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run a business report, a data quality report or a model on the stored layers."""
    ctx = ReportContext(warehouse, options.today or date.today())
    _write_or_show(REPORTS[options.report](ctx), options.output)


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Query the warehouse's tables and views."""
    warehouse.attach()
    if all(silver_table(warehouse, name).exists() for name in SILVER):
        publish_star(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


COMMANDS = {
    "refresh": (_refresh, "feed_dir", "--strict", "--today", "--loaded-at"),
    "check-feeds": (_check_feeds, "feed_dir", "--output"),
    "load-bronze": (_load_bronze, "feed_dir", "--strict"),
    "load-silver": (_load_silver, "--today", "--loaded-at", "--by-month"),
    "publish-gold": (_publish_gold,),
    "audit-silver": (_audit_silver, "--today"),
    "audit-gold": (_audit_gold,),
    "append-customers": (_append_customers, "file"),
    "update-customers": (_update_customers, "file", "--batch-no", "--too-long"),
    "merge-customers": (_merge_customers, "file", "--batch-no", "--too-long"),
    "merge-contacts": (_merge_contacts, "file", "--batch-no", "--too-long"),
    "replace-orders": (_replace_orders, "file", "--batch-no"),
    "update": (_update, "--customers", "--orders", "--batch-no"),
    "assign-keys": (_assign_keys, "--batch-no"),
    "watch": (_watch, "feed_dir", "--feeds", "--every"),
    "stream": (_stream, "stream", "data_dir", "--every"),
    "snapshot-gold": (_snapshot_gold,),
    "export": (_export, "target"),
    "report": (_report, "report", "--today", "--output"),
    "sql": (_sql, "statement", "--output"),
    "status": (_status,),
    "compact": (_compact,),
}


def _validate_batch_file(
    warehouse: Warehouse, table: str, options: argparse.Namespace
) -> Delivery:
    if options.too_long == "keep":
        return options.file
    strict = options.too_long == "fail"
    return widths.enforce_column_widths(
        warehouse, table, options.file, options.batch_no, strict
    )[0]


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _audit_exit_code(report: DataFrame) -> int:
    _write_or_show(report)
    return 0 if report.filter("status = 'fail'").isEmpty() else EXIT_CHECKS_FAILED


def _merge_exit_code(outcome: str) -> int:
    print(outcome)
    return EXIT_CHECKS_FAILED if outcome == "refused" else 0
