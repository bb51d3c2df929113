"""Tables that are published together: readers see all of a version or none of it.

Every publication writes its tables into a folder of its own and takes effect
with one last step, the creation of an empty file named by its number. Readers
take the greatest number. Nothing that was published is ever changed, so a
reader of an older version keeps its rows, and a publication that fails leaves
the current version as it was.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.warehouse import run_together


@dataclass(frozen=True)
class VersionedTables:
    """The versions of one set of tables under ``root``, in storage that all executors share."""

    spark: SparkSession
    root: str

    def _fs(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _numbers(self, kind: str) -> list[int]:
        fs, folder = self._fs(f"{self.root}/{kind}")
        return sorted(int(f.getPath().getName()) for f in fs.listStatus(folder)) if fs.exists(folder) else []

    def versions(self) -> list[int]:
        """Numbers of all published versions, ascending."""
        return self._numbers("published")

    def current(self) -> int | None:
        """The version that readers get; None before the first publication."""
        return max(self.versions(), default=None)

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/tables/{version}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table of the given version, or of the current one."""
        version = version or self.current()
        if version is None or version not in self.versions():
            raise LookupError(f"no published version of {self.root}" if version is None else f"version {version} is not published")
        return self.spark.read.parquet(self.path(name, version))

    def _claim(self) -> int:
        """A number that no other publication has or had."""
        number = 1 + max([0, *self._numbers("claimed"), *self.versions()])
        while True:
            fs, file = self._fs(f"{self.root}/claimed/{number}")
            if not fs.exists(file) and fs.createNewFile(file):
                return number
            number += 1

    def publish(self, tables: Mapping[str, DataFrame], version: int | None = None) -> int:
        """Write all ``tables`` and then make them the current version; returns its number.

        With ``version``, a step that may run again after a failure publishes
        under a fixed number: if that is already published, nothing is done.
        If a table can't be written, readers see nothing of the publication.
        """
        if version in self.versions():
            return version
        number = version or self._claim()
        run_together([
            lambda name=name, table=table: table.write.mode("overwrite").parquet(self.path(name, number)) for name, table in tables.items()
        ])
        fs, file = self._fs(f"{self.root}/published/{number}")
        fs.create(file, True).close()
        return number
