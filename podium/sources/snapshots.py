"""Saved tables that change all at once: numbered snapshots under one folder.

A snapshot is a new subfolder with one Parquet table per name.  It counts only once its marker
file exists, which is created last and in a single step.  Readers take the newest marked
snapshot, so a writer that stops at any point leaves them the old tables, complete and unchanged, and
the next run simply writes another snapshot.

Old snapshots are kept: jobs that still read them are not disturbed.  Delete them by hand, or with
the storage's own expiry rules, once nobody needs them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from podium.sources.parquet import materialize

MARKER = "_COMPLETE"
_NAME = re.compile(r"snapshot-(\d{8})")


class SavedTables:
    """The tables saved under ``path``, in any file system that Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _hadoop(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _numbers(self) -> list[int]:
        """The numbers of all snapshots, complete or not, in ascending order."""
        files, root = self._hadoop()
        names = [s.getPath().getName() for s in files.listStatus(root)] if files.exists(root) else []
        return sorted(int(m[1]) for m in map(_NAME.fullmatch, names) if m)

    def _folder(self, number: int) -> str:
        return f"snapshot-{number:08d}"

    def current(self) -> int | None:
        """The number of the newest complete snapshot, or None if there is none yet."""
        for number in reversed(self._numbers()):
            files, marker = self._hadoop(self._folder(number), MARKER)
            if files.exists(marker):
                return number
        return None

    def read(self, table: str) -> DataFrame:
        """One table of the newest complete snapshot."""
        number = self.current()
        if number is None:
            raise FileNotFoundError(f"no complete snapshot under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{self._folder(number)}/{table}")

    def replace(self, tables: Mapping[str, DataFrame],
                check: Callable[[dict[str, DataFrame]], None] | None = None) -> dict[str, DataFrame]:
        """Save all ``tables`` as the next snapshot and return them as read back.

        The frames may be built from the current snapshot.  ``check`` sees the written tables before
        they count; if it raises, the old snapshot stays the current one.
        """
        number = max(self._numbers(), default=0) + 1
        written = {name: materialize(df, f"{self.path}/{self._folder(number)}/{name}")
                   for name, df in tables.items()}
        if check is not None:
            check(written)
        files, marker = self._hadoop(self._folder(number), MARKER)
        if not files.createNewFile(marker):
            raise FileExistsError(f"snapshot {number} of {self.path} was completed by another job")
        return written
