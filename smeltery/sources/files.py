"""File system utilities for local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._fs.makeQualified(raw_path)
        self.path: str = self._folder.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._folder)
        )

    def contains(self, name: str) -> bool:
        """Return whether the folder has an entry called ``name``."""
        return self._fs.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. An existing entry is never overwritten."""
        if self.contains(new_name):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        self._rename(self._entry(name), self._entry(new_name))

    def child_until_exit(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its path."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a unique subfolder, yield its path, and delete it when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a sibling staging path that replaces this folder when the context exits.

        Previous contents are kept in a sibling backup. On failure they are left in place or
        restored.
        """
        suffix = uuid.uuid4().hex
        staging, backup = (
            self._folder.suffix(f".{kind}-{suffix}") for kind in ("draft", "replaced")
        )
        yield staging.toString()
        existed = self._fs.exists(self._folder)
        if existed:
            self._rename(self._folder, backup)
        try:
            self._rename(staging, self._folder)
        except Exception:
            if existed:
                self._rename(backup, self._folder)
            raise

    def _rename(self, source, target) -> None:
        if not self._fs.rename(source, target):
            raise OSError(
                f"could not rename {source.toString()} to {target.toString()}"
            )

    def _new_child(self, prefix: str):
        child = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def _entry(self, name: str):
        return self._hadoop_path(self._folder, name)
