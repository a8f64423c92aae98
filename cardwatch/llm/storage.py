"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardwatch.config import checkpoint_root

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder for one run's intermediate tables; ``drop`` removes tables that this object wrote."""

    def __init__(self, spark: SparkSession, name: str, compression: str = "snappy"):
        self.spark = spark
        self.compression = compression
        self.folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.made: list[tuple[DataFrame, str]] = []

    def keep(self, frame: DataFrame, *by: str) -> DataFrame:
        """Writes ``frame`` as Parquet and reads it back: later steps survive lost executors without recomputing it.

        The shuffle files of the write go as soon as it ends, for nothing reads them again.  Rows get a folder for each
        value of the columns ``by``, which come last in ``frame``.
        """
        path = f"{self.folder}/{len(self.made)}"
        before = self.spark.conf.get(_CLEAN_SHUFFLES, "false")
        self.spark.conf.set(_CLEAN_SHUFFLES, "true")
        try:
            frame.write.parquet(path, partitionBy=by or None, compression=self.compression)
        finally:
            self.spark.conf.set(_CLEAN_SHUFFLES, before)
        kept = self.spark.read.schema(frame.schema).parquet(path)
        self.made.append((kept, path))
        return kept

    def drop(self, *frames: DataFrame) -> None:
        context = self.spark.sparkContext
        for kept, name in self.made:
            if any(kept is frame for frame in frames):
                path = context._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
