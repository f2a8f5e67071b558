"""Compaction of the small files produced by frequent appends."""

from collections import defaultdict

from pyspark.sql.functions import lit

from smeltery.session import map_concurrently
from smeltery.sources.files import Folder
from smeltery.sources.keyed import KeyedTable
from smeltery.sources.tables import PartitionSpec, StoredTable

# Folders below this size are candidates for compaction.
SMALL_FOLDER_BYTES = 128 * 2**20


def compact(table: StoredTable) -> int:
    """Merge each partition's small folders in a single commit and return how many were merged.

    The table's rows and applied batches are unchanged. Large folders are not read, except in a
    keyed table, which is fully rewritten to drop superseded rows.
    """
    if isinstance(table, KeyedTable) and (folder_count := len(table.folders())) > 1:
        table.settle()
        return folder_count
    root = Folder(table.spark, table.path)
    small_folders = defaultdict(list)
    for folder in table.folders():
        if root.size_of(folder) < SMALL_FOLDER_BYTES:
            small_folders[folder.partition("/")[2]].append(folder)
    to_compact = {
        partition: folders
        for partition, folders in small_folders.items()
        if len(folders) > 1
    }

    def compact_partition(partition: str) -> list[str]:
        df = table.read(to_compact[partition])
        if not partition:
            return table.write(df.hint("rebalance"))
        name, _, value = partition.partition("=")
        return table.write(df, PartitionSpec(name, lit(value)))

    written = map_concurrently(table.spark, compact_partition, to_compact)
    removed = [folder for folders in to_compact.values() for folder in folders]
    if removed:
        table.commit([folder for folders in written for folder in folders], removed)
    return len(removed)
