"""Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and a failed overwrite leaves the folder
empty. Every write therefore goes to a new folder first. A small numbered JSON file, the *commit*,
then records the table's current folders and last applied batches. A job that fails before
committing leaves the table unchanged, and a rerun skips batches that were already applied.

Only one application may write to a table at a time. Files are never deleted: see
:meth:`StoredTable.unused_folders`.
"""

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.operators.columns import conform_to_schema, create_empty_df
from smeltery.sources.files import Folder, escape_glob

# Serialize commits, since multiple streams in one application may append to the same table.
_commit_lock = threading.RLock()


class Batch(NamedTuple):
    """A batch identifier. Each source numbers its batches in ascending order.

    A stream's source is ``<job>#<checkpoint id>``, since a new checkpoint restarts batch numbers
    at 0.
    """

    source: str
    number: int


class PartitionSpec(NamedTuple):
    """Specification for partitioning rows into ``<name>=<part>`` folders.

    ``part`` must be a non-null, low-cardinality expression that yields plain text or a number.
    """

    name: str
    part: Column


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has replaced rows that this job read. It is safe to retry the job."""


class ReplacedCheckpointError(RuntimeError):
    """Raised when a stream's checkpoint differs from the one it used to populate the table."""


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    full_loads: int = 0
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None


class StoredTable:
    """A Parquet table at ``path``, read and written with ``schema``.

    The schema defaults to the one recorded at creation or the last full refresh. Additional columns
    are null in rows written without them. ``on_commit`` is called after every change. Writes that
    specify a ``batch`` are idempotent: they are skipped if that batch was already applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        on_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self._commits = Folder(spark, f"{path}/_commits")
        self.path = self._commits.path.removesuffix("/_commits")
        self._on_commit = on_commit
        self._seen = _Commit()
        if schema is None and not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        self.schema = schema or StructType.fromJson(self._seen.schema)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current table version, which is the number of commits."""
        return self._latest().number

    def full_loads(self) -> int:
        """Return the number of full refreshes."""
        return self._latest().full_loads

    def last_batches(self) -> dict[str, int]:
        """Return each source's last applied batch number since the latest full refresh."""
        return self._latest().last_batches

    def includes(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` is given and has already been applied.

        Raises:
            ReplacedCheckpointError: if the same job populated the table from another checkpoint.
        """
        if batch is None:
            return False
        job, last_batches = batch.source.partition("#")[0], self.last_batches()
        if any(
            source.startswith(f"{job}#")
            for source in last_batches.keys() - {batch.source}
        ):
            raise ReplacedCheckpointError(
                f"{job} filled {self.path} from another checkpoint; restore it or reload the table"
            )
        return (
            batch.source in last_batches and batch.number <= last_batches[batch.source]
        )

    def folders(self) -> list[str]:
        """Return the current data folders, relative to the table path."""
        return self._latest().folders

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, for a retention job to delete."""
        used = {folder.partition("/")[0] for folder in self.folders()} | {"_commits"}
        names = Folder(self.spark, self.path).names()
        return [f"{self.path}/{name}" for name in names if name not in used]

    def folders_holding(
        self, df: DataFrame, division: PartitionSpec | None
    ) -> list[str]:
        """Return the folders that may contain rows in the same partitions as ``df``.

        Folders that are unpartitioned or partitioned by another column are always included.
        """
        folders = self.folders()
        if division is None or not any(
            f"/{division.name}=" in folder for folder in folders
        ):
            return folders
        partition_rows = df.select(division.part.cast("string")).distinct().collect()
        partitions = {value for (value,) in partition_rows} | {""}
        return [
            name
            for name in folders
            if name.partition(f"/{division.name}=")[2] in partitions
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of ``folders``. Later commits do not affect it."""
        return self._scan(self.folders() if folders is None else folders, self.schema)

    def as_sql(self, folders: Sequence[str]) -> str:
        """Return the SQL equivalent of :meth:`read`, to which a WHERE clause may be appended."""
        if not folders:
            return f"SELECT * FROM inline(CAST(NULL AS array<{self.schema.simpleString()}>))"
        select_list = ", ".join(f"`{name}`" for name in self.schema.names)
        return f"SELECT {select_list} FROM {self._files_in_sql(folders)}"

    def commit_pattern(self, *versions: int) -> str:
        """Return a glob that matches any existing commit files for ``versions``."""
        file_names = ",".join(map(_commit_file_name, versions))
        return f"{escape_glob(self._commits.path)}/{{{file_names}}}"

    def replace(
        self,
        df: DataFrame,
        division: PartitionSpec | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Run a full refresh: overwrite the table with ``df`` and reset its batch history."""
        if not self.includes(batch):
            self.start_over(self.write(df, division), batch)
            self.announce()

    def create_if_absent(
        self, df: DataFrame, division: PartitionSpec | None = None
    ) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.exists():
            self.replace(df, division)

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        division: PartitionSpec | None = None,
    ) -> None:
        """Append ``df`` to the table."""
        if not self.includes(batch):
            self.commit(added=self.write(df, division), batch=batch)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        touching: DataFrame | None = None,
        division: PartitionSpec | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions that the rows of ``touching`` belong to, applying ``transform``.

        Other partitions are neither read nor written. Without a partition spec (``division``), the
        whole table is rewritten.
        """
        if not self.includes(batch):
            affected = self.folders_holding(touching, division)
            self.commit(
                self.write(transform(self.read(affected)), division), affected, batch
            )

    def write(
        self, df: DataFrame, division: PartitionSpec | None = None, label: str = "rows"
    ) -> list[str]:
        """Stage ``df`` in new folders, which are not visible to readers until committed."""
        folder = f"{label}-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        df = self._as_stored(df)
        if division is None:
            df.write.parquet(path)
            return [folder]
        # Rebalance to limit the files per partition and split partitions too large for one task.
        partitioned_df = df.withColumn(division.name, division.part).hint(
            "rebalance", division.name
        )
        partitioned_df.write.partitionBy(division.name).parquet(path)
        entries = Folder(self.spark, path).names()
        return [
            f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{division.name}=")
        ]

    def commit(
        self,
        added: Sequence[str] = (),
        removed: Sequence[str] = (),
        batch: Batch | None = None,
    ) -> None:
        """Atomically commit ``added`` and ``removed`` folders and record ``batch`` as applied."""
        with _commit_lock:
            latest = self._latest()
            if not set(removed) <= set(latest.folders):
                raise ConcurrentModificationError(
                    f"{self.path} was changed by another job meanwhile"
                )
            folders = sorted(set(latest.folders).difference(removed).union(added))
            self._write_next(replace(latest, folders=folders), batch)
            self.announce()

    def start_over(self, folders: Sequence[str], batch: Batch | None = None) -> None:
        """Atomically replace the table's data with staged ``folders`` and reset its batch history.

        SQL reads of the table will fail until :meth:`announce` is called.
        """
        with _commit_lock:
            latest = self._latest()
            self._write_next(
                _Commit(latest.number, latest.full_loads + 1, list(folders)), batch
            )

    def announce(self) -> None:
        """Invoke the ``on_commit`` callback, if any, to signal that the table has changed."""
        if self._on_commit:
            self._on_commit()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _files_in_sql(self, folders: Sequence[str]) -> str:
        return f"parquet.`{escape_glob(self.path)}/{{{','.join(folders)}}}`"

    def _write_next(self, state: _Commit, batch: Batch | None) -> None:
        commit = replace(
            state,
            number=state.number + 1,
            last_batches=state.last_batches
            | ({batch.source: batch.number} if batch else {}),
            schema=state.schema or self.schema.jsonValue(),
        )
        self._commits.create_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit))
        )
        self._seen = commit

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search, relying on consecutive commit numbers."""
        number, step = self._seen.number, 1
        while step:
            if self._commits.contains(_commit_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number > self._seen.number:
            self._seen = _Commit(
                **json.loads(self._commits.read_text(_commit_file_name(number)))
            )
        return self._seen


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"
