"""A layered table store: ``bronze``, ``silver`` and ``gold`` namespaces over files.

Each table lives at ``root/layer/name`` in Parquet and is registered in the
session catalog as ``<namespace><layer>.<name>``, so SQL can name it. Writes
replace a table whole (never append), which makes every build re-runnable:
files left by an interrupted run are overwritten, and a table counts as
complete only once Spark's job commit has written its ``_SUCCESS`` marker.
Reading a table back from storage also cuts the lineage of what follows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for warehouse, stream and checkpoint files.

    The session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); when neither is set, a ``reelhouse`` folder under the catalog's
    ``spark.sql.warehouse.dir``, which a cluster's catalog already needs on
    shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/reelhouse"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's shared folder."""
    root = scratch_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself made in this run, such as an intermediate table that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_together(tasks: list[Callable[[], object]]) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raises the first failure.

    Small tables then share the cluster instead of queueing behind each
    other; a large one still gets every free core.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


@dataclass(frozen=True)
class Warehouse:
    """Tables of one warehouse: a session, a root folder, a catalog prefix and a format."""

    spark: SparkSession
    root: str
    namespace: str = ""
    fmt: str = "parquet"

    @classmethod
    def in_scratch(cls, spark: SparkSession, name: str = "warehouse", namespace: str = "") -> "Warehouse":
        """A warehouse under the session's shared checkpoint folder."""
        return cls(spark, f"{scratch_root(spark)}/{name}", namespace)

    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's catalog namespace if missing; idempotent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
        )

    def table(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def write(
        self, df: DataFrame, layer: str, name: str, bucket_by: str | None = None, buckets: int | None = None
    ) -> DataFrame:
        """Replace table ``layer.name`` whole with ``df`` and return the stored table.

        With ``bucket_by`` and ``buckets`` the table is bucketed and sorted on
        that column, so later joins and aggregations on it read co-located
        data without a shuffle. Rows are first hash-partitioned on the same
        key into ``buckets`` partitions, so each bucket is written as one file.
        """
        self.ensure_layer(layer)
        writer = df
        if bucket_by and buckets:
            writer = df.repartition(buckets, bucket_by)
        w = writer.write.format(self.fmt).mode("overwrite").option("path", self.path(layer, name))
        if bucket_by and buckets:
            w = w.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        w.saveAsTable(self.table(layer, name))
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        """Scan a stored table.

        Through the session catalog when it registers this very table (which
        keeps bucketing), else from the files, which works from a fresh
        session too.
        """
        if self._registered_here(layer, name):
            return self.spark.table(self.table(layer, name))
        return self.spark.read.format(self.fmt).load(self.path(layer, name))

    def _registered_here(self, layer: str, name: str) -> bool:
        if not self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            return False
        info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(layer, name)}")
        loc = info.where("col_name = 'Location'").select("data_type").first()
        return loc is not None and loc[0].rstrip("/").removeprefix("file:") == self.path(layer, name).removeprefix("file:")

    def size_bytes(self, layer: str, name: str) -> int:
        """Bytes stored for a table's files."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        return int(path.getFileSystem(conf).getContentSummary(path).getLength())

    def _marker(self, path: str):
        """A file system and a path in it."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), marker

    def begin(self, layer: str) -> None:
        """Note that a rebuild of the layer begins; tables written before no longer count as complete."""
        fs, marker = self._marker(f"{self.root}/{layer}/_STARTED")
        fs.create(marker, True).close()

    def is_complete(self, layer: str, name: str) -> bool:
        """True when the table's last write committed, and did so since the layer's last rebuild began."""
        fs, done = self._marker(f"{self.path(layer, name)}/_SUCCESS")
        _, started = self._marker(f"{self.root}/{layer}/_STARTED")
        if not fs.exists(done):
            return False
        time = lambda p: fs.getFileStatus(p).getModificationTime()
        return not fs.exists(started) or time(done) >= time(started)


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name", **labels: str) -> DataFrame:
    """Row count of each table as ``(labels..., name_col, n_rows)``, one row per table."""
    parts = [
        df.agg(F.count("*").cast("long").alias("n_rows")).select(
            *[F.lit(v).alias(k) for k, v in labels.items()], F.lit(name).alias(name_col), "n_rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
