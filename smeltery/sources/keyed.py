"""Tables that support key lookups and upserts at a cost proportional to the batch size.

Rows are written in key order, so lookups can skip most data using Parquet statistics. Upserts are
merge-on-read: a batch only appends the new rows for its keys, and an anti-join filters out the
superseded rows at read time.
"""

from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from smeltery.functions.text import normalize_key
from smeltery.operators.checks import any_of
from smeltery.operators.columns import conform_to_schema
from smeltery.operators.joins import semi_join
from smeltery.schemas import BIGINT, TEXT, extend_schema
from smeltery.sources.tables import Batch, StoredTable

NORMALIZED_KEY = "folded_key"

# Change folders are compacted into one at this count, to keep commits small and scans fast.
MAX_CHANGE_FOLDERS = 16
# A lookup pushes down up to this many keys as IN lists, and a range filter beyond that. Parquet
# checks lists of up to ten values individually, but longer lists only by their min and max.
LISTED_KEYS = 200
_KEYS_PER_IN_LIST = 10

_CHANGES_PREFIX = "changes"


class KeySpec(NamedTuple):
    """The key column (``identity``) and a text column to also store normalized (``folded``)."""

    identity: str = NORMALIZED_KEY
    folded: str | None = None


class KeyedTable(StoredTable):
    """A stored table whose files also hold each row's normalized key and write version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: KeySpec,
        schema: StructType | None = None,
        on_commit: Callable[[], None] | None = None,
    ):
        super().__init__(spark, path, schema, on_commit)
        self._keys = keys
        self._file_schema = extend_schema(
            self.schema, **{NORMALIZED_KEY: TEXT}, written_in=BIGINT
        )

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        df = self._current(self.folders() if folders is None else folders)
        return df.select(self.schema.names)

    def rows_like(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``lookup_df``. Matching is null-safe."""
        return self.rows_with(
            self._with_folded_key(lookup_df).select(self._keys.identity)
        )

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys`` on its only column. Matching is null-safe."""
        if not self.folders():
            return self.read()
        [column] = keys.columns
        candidates_df = self._current(self.folders()).filter(
            _build_pushdown_filter(keys, column)
        )
        return semi_join(candidates_df, keys, column, nulls_match=True).select(
            self.schema.names
        )

    def put(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert ``df``, replacing all existing rows with the same keys."""
        if not self.folders():
            self.append(df, batch)
        elif not self.includes(batch):
            self.commit(self.write(df, label=_CHANGES_PREFIX), batch=batch)
            change_folders = _filter_change_folders(self.folders())
            if len(change_folders) >= MAX_CHANGE_FOLDERS:
                self.commit(
                    self.write(self._current(change_folders), label=_CHANGES_PREFIX),
                    change_folders,
                )

    def settle(self) -> None:
        """Compact the table by rewriting it without superseded rows."""
        folders = self.folders()
        self.commit(self.write(self._current(folders)), folders)

    def as_sql(self, folders: Sequence[str]) -> str:
        query = super().as_sql(folders)
        key = self._keys.identity
        if not (change_folders := _filter_change_folders(folders)):
            return query
        return f"""{query} ANTI JOIN (
            SELECT {key} AS changed_key, max(written_in) AS changed_in
            FROM {self._files_in_sql(change_folders)} GROUP BY {key}
        ) ON {key} <=> changed_key AND written_in < changed_in"""

    def _current(self, folders: Sequence[str]) -> DataFrame:
        df = self._scan(folders, self._file_schema)
        key = self._keys.identity
        if not (change_folders := _filter_change_folders(folders)):
            return df
        changes_by_key = self._scan(change_folders, self._file_schema).groupBy(
            col(key).alias("changed_key")
        )
        is_superseded = expr(f"{key} <=> changed_key AND written_in < changed_in")
        return df.join(
            changes_by_key.agg(F.max("written_in").alias("changed_in")),
            is_superseded,
            "anti",
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if "written_in" not in df.columns:
            df = self._with_folded_key(df).withColumn(
                "written_in", lit(self.version() + 1)
            )
        return conform_to_schema(df, self._file_schema).sortWithinPartitions(
            self._keys.identity
        )

    def _with_folded_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            NORMALIZED_KEY, normalize_key(self._keys.folded or lit(None))
        )


def _filter_change_folders(folders: Sequence[str]) -> list[str]:
    return [folder for folder in folders if folder.startswith(_CHANGES_PREFIX)]


def _build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate covering all ``keys`` that Spark can push down to a Parquet scan."""
    key = col(column)
    key_values = [value for (value,) in keys.take(LISTED_KEYS + 1)]
    if len(key_values) <= LISTED_KEYS:
        in_lists = batched(sorted(set(key_values) - {None}), _KEYS_PER_IN_LIST)
        return any_of(
            [
                key.isNull() & (None in key_values),
                *(key.isin(*values) for values in in_lists),
            ]
        )
    return key.isNull() | key.between(*keys.agg(F.min(key), F.max(key)).first())
