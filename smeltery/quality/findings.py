"""Write audit findings and reports to the warehouse's ``audit`` namespace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from smeltery.plans.loading import LoadError, write_with_metrics
from smeltery.sources.warehouse import Warehouse


def store_findings(warehouse: Warehouse, check_name: str, findings: DataFrame) -> dict:
    """Overwrite ``audit.<check_name>`` with ``findings`` and return the check's report record."""
    table = warehouse.table("audit", check_name, findings.schema)
    try:
        folders, metrics = write_with_metrics(table, findings, finding_count=count("*"))
    except Exception as exc:
        raise LoadError(f"audit.{check_name}", exc) from exc
    table.start_over(folders)
    table.announce()
    status = "fail" if metrics["finding_count"] else "pass"
    return {"check_name": check_name, **metrics, "status": status}


def store_report(warehouse: Warehouse, name: str, report: DataFrame) -> DataFrame:
    """Overwrite ``audit.<name>`` with ``report`` and return the stored rows."""
    table = warehouse.table("audit", name, report.schema)
    table.replace(report)
    return table.read()
