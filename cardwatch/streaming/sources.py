"""Message streams and bounded topic reads; the transport is a parameter (IO8, T1).

``fmt="kafka"`` reads a broker through Spark's Kafka connector (options such as
``kafka.bootstrap.servers`` and ``subscribe`` are passed through; credentials are
the caller's).  ``fmt="parquet"`` reads message rows stored as files in the same
schema, each new file arriving as new messages; this is also how the jobs are
tested, since no broker is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.config import is_folder
from cardwatch.schemas import TX_MESSAGES

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _kafka_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "key", "value"
    )


def stream_source(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
                  file_glob: str | None = "tx_messages.parquet", files_per_trigger: int = 1000,
                  start: str = "earliest") -> DataFrame:
    """A streaming DataFrame of messages in the message-bus schema."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("startingOffsets", start).options(**(options or {}))
        return _kafka_rows(reader.load())
    reader = spark.readStream.schema(TX_MESSAGES).option("maxFilesPerTrigger", files_per_trigger)
    if file_glob and is_folder(spark, f"{path}/{file_glob}"):
        path = f"{path}/{file_glob}"  # a table that Spark wrote is a folder of files
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.format(fmt).options(**(options or {})).load(path).select(*MESSAGE_COLUMNS)


def topic_scan(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A bounded read of stored messages; with Kafka, offsets default to earliest..latest and gaps are tolerated."""
    if fmt == "kafka":
        reader = spark.read.format("kafka").option("startingOffsets", "earliest").option(
            "endingOffsets", "latest").option("failOnDataLoss", "false").options(**(options or {}))
        return _kafka_rows(reader.load())
    return spark.read.schema(TX_MESSAGES).format(fmt).options(**(options or {})).load(path)
