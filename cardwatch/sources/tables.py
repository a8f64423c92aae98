"""Parquet tables with declared schemas (IO2, IO3)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config, schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared batch; Parquet carries its own schema."""
    return spark.read.parquet(path)


def parquet_sink(df: DataFrame, path: str, mode: str = "error", partition_by=None) -> None:
    """Write a batch as Parquet.

    ``mode="error"`` refuses to touch an existing folder.  With ``partition_by`` and
    ``mode="overwrite"`` only the partitions present in ``df`` are replaced, so
    rewriting one batch never drops the others.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a new folder in the session's checkpoint folder, and read back.

    Unlike rows of ``DataFrame.checkpoint``, each later pass reads only the columns that it needs.
    """
    path = f"{config.checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_batches(df: DataFrame, path: str, batch: str | None, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes ``df`` with one folder per batch and returns what is now stored of it.

    With a ``batch``, only its folder is replaced, also by nothing if the batch has become empty.  Without one, ``df``
    is the whole table: batches that have left the input leave the output too.
    """
    spark, columns = df.sparkSession, df.columns
    if batch is None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_name", *partition_by)
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*columns)
    own = f"{path}/batch_name={batch}"
    rest = df.drop("batch_name")
    rest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(own)
    return spark.read.schema(rest.schema).parquet(own).withColumn("batch_name", F.lit(batch)).select(*columns)
