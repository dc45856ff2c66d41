"""Storing result tables so that a name always holds one whole result.

New results are written beside their destination and moved in when complete.
What stood there before is moved to ``_replaced`` in the same folder, not
deleted; its owner may clear that. Readers skip folders whose names begin with
an underscore, so nothing unfinished or replaced is ever read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.session import shared_dir


def new_run_id() -> str:
    """Sortable, unique run id (nanosecond clock plus a random suffix)."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def _path(spark: SparkSession, path: str):
    """The Hadoop path and its (possibly remote) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _move(spark: SparkSession, source: str, target: str) -> None:
    to, fs = _path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(_path(spark, source)[0], to):
        raise OSError(f"cannot move {source} to {target}")


class Publication:
    """Tables that appear together in one folder, replacing its earlier content."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.parent, _, self.name = self.folder.rpartition("/")
        self.run_id = new_run_id()
        self.new = f"{self.parent}/_new-{self.run_id}"

    def write(self, df: DataFrame, name: str = "") -> DataFrame:
        """Store a table (the folder itself without ``name``) and return it, to be
        read only until ``finish``."""
        path = f"{self.new}/{name}".rstrip("/")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def finish(self) -> None:
        hpath, fs = _path(self.spark, self.folder)
        if fs.exists(hpath):
            _move(self.spark, self.folder, f"{self.parent}/_replaced/{self.name}-{self.run_id}")
        _move(self.spark, self.new, self.folder)


def publish_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Make ``df`` the content of ``<root>/<name>`` and return it as stored."""
    target = Publication(df.sparkSession, f"{root.rstrip('/')}/{name}")
    target.write(df)
    target.finish()
    return df.sparkSession.read.parquet(target.folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage.

    Used where several passes read the same expensive intermediate: later
    passes scan compressed columnar files, prune to the columns they need, and
    survive the loss of any executor.
    """
    path = f"{shared_dir(df.sparkSession)}/ledgerscope/_staging/{new_run_id()}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
