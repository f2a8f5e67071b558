"""A warehouse: a directory of stored tables, exposed to SQL as one namespace per layer."""

import uuid
from contextlib import suppress
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from smeltery.schemas import (
    BRONZE,
    CONTACTS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
)
from smeltery.sources.catalog import Catalog
from smeltery.sources.dataset import Layer
from smeltery.sources.files import Folder
from smeltery.sources.keyed import KeyedTable, KeySpec
from smeltery.sources.scratch import scratch_path
from smeltery.sources.tables import StoredTable

LAYERS = ("staging", "bronze", "silver", "gold", "audit")

# Tables that incremental loads look up or update by key.
TABLE_KEYS = {
    ("bronze", CUSTOMERS): KeySpec("cst_id"),
    ("bronze", PRODUCTS): KeySpec(folded="prd_key"),
    ("bronze", CONTACTS): KeySpec(folded="customerid"),
    ("silver", CUSTOMERS): KeySpec("cst_id", folded="cst_key"),
    ("silver", PRODUCTS): KeySpec(folded="raw.prd_key"),
    ("silver", DEMOGRAPHICS): KeySpec(folded="cid"),
    ("silver", LOCATIONS): KeySpec(folded="cid"),
    ("silver", "current_contacts"): KeySpec("customerid"),
    ("silver", "order_ledger"): KeySpec("order_key"),
    ("gold", "current_customers"): KeySpec("customer_id"),
}

# The batch source under which a layer's six tables record the full load that initialized them.
FULL_LOAD = "full_load"


class UnfinishedLoadError(RuntimeError):
    """A full load was interrupted while swapping in its tables. Rerun the load to complete it."""


class Warehouse:
    """The tables under ``root``, laid out as ``<root>/<layer>/<table>``.

    ``prefix`` is prepended to every namespace so that multiple warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = prefix
        self._catalog = Catalog(spark)
        self._is_private = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage for the lifetime of the application.

        Tables are registered in the catalog only when their :meth:`sql_name` is requested.
        """
        warehouse = cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}_"
        )
        warehouse._is_private = True
        return warehouse

    def table(
        self, layer: str, name: str, schema: StructType | None = None
    ) -> StoredTable:
        """Return a stored table whose catalog entry is refreshed on every change."""
        path = f"{self.root}/{layer}/{name}"
        on_change = partial(self._follow, layer, name)
        if key_spec := TABLE_KEYS.get((layer, name)):
            return KeyedTable(self.spark, path, key_spec, schema, on_change)
        return StoredTable(self.spark, path, schema, on_change)

    def tables(self, *layers: str) -> dict[tuple[str, str], StoredTable]:
        """Return the stored tables in ``layers`` (all by default), keyed by layer and name."""
        tables = {}
        for layer in layers or LAYERS:
            for name in Folder(self.spark, f"{self.root}/{layer}").names():
                # A directory contains no table if its first write never completed.
                with suppress(FileNotFoundError):
                    tables[layer, name] = self.table(layer, name)
        return tables

    def layer_tables(self, layer: str) -> dict[str, StoredTable]:
        """Return the six stored tables of the bronze or silver layer.

        Raises:
            UnfinishedLoadError: if they do not all come from the same full load.
        """
        tables = {name: self.table(layer, name) for name in BRONZE}
        first, *_, last = (
            table.last_batches().get(FULL_LOAD, 0) for table in tables.values()
        )
        if first > last:
            raise UnfinishedLoadError(
                f"the last load of {layer} was stopped; run it again"
            )
        return tables

    def read_layer(self, layer: str) -> Layer:
        """Read each table in :meth:`layer_tables` as a DataFrame."""
        return {name: table.read() for name, table in self.layer_tables(layer).items()}

    def sql_name(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view, registering a stored table if needed."""
        sql_name = self._full_name(layer, name)
        if not self._catalog.has_entered(sql_name):
            with suppress(FileNotFoundError):
                self._enter(layer, name)
        return sql_name

    def attach(self, *layers: str) -> None:
        """Register tables created or modified by another application in the current catalog."""
        for layer, name in self.tables(*layers):
            self._enter(layer, name)

    def stream_checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/_streams/{job_name}"

    def _follow(self, layer: str, name: str) -> None:
        if not self._is_private or self._catalog.has_entered(
            self._full_name(layer, name)
        ):
            self._enter(layer, name)

    def _enter(self, layer: str, name: str) -> None:
        self._catalog.create_namespace(
            f"`{self.prefix}{layer}`", f"{self.root}/{layer}"
        )
        self._catalog.enter(self._full_name(layer, name), self.table(layer, name))

    def _full_name(self, layer: str, name: str) -> str:
        return f"`{self.prefix}{layer}`.`{name}`"
