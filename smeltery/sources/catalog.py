"""Registration of stored tables in the Spark SQL catalog."""

import threading
from collections import defaultdict

from pyspark.sql import SparkSession

from smeltery.sources.tables import StoredTable


class Catalog:
    """Keeps catalog entries in sync with the current version of each stored table.

    Each entry is a view over the table's files, because views are resolved on every query while
    table locations are cached per session. The view also checks that no newer commit exists, so a
    stale entry (after an interrupted job, or in another application's catalog) raises an error
    instead of returning outdated rows.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._namespaces: set[str] = set()
        self._entries: set[str] = set()
        self._entering = defaultdict(threading.Lock)

    def create_namespace(self, name: str, location: str) -> None:
        """Create a namespace if it does not exist."""
        if name not in self._namespaces:
            self._spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
            )
            self._namespaces.add(name)

    def has_entered(self, name: str) -> bool:
        """Return whether ``name`` has been registered through :meth:`enter`."""
        return name in self._entries

    def enter(self, name: str, table: StoredTable) -> None:
        """Create or replace the view ``name`` over the current version of ``table``."""
        catalog = self._spark.catalog
        if name not in self._entries and catalog.tableExists(name):
            if catalog.getTable(name).tableType != "VIEW":
                raise ValueError(
                    f"{name} is taken by another owner; use another prefix"
                )
        stale_view_message = _quote_sql_string(
            f"{name} has changed since it was entered; finish its load or attach it"
        )
        with self._entering[name]:
            version = table.version()
            folders = table.folders()
            self._spark.sql(f"""CREATE OR REPLACE VIEW {name} AS {table.as_sql(folders)}
                WHERE (SELECT if(count(*) = 1, true, raise_error({stale_view_message}))
                       FROM text.`{table.commit_pattern(version, version + 1)}`)""")
            self._entries.add(name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
