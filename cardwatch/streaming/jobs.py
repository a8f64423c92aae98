"""Streaming jobs: relay, parse and quarantine, score, re-key, tail and running counts.

Single-output jobs write through Spark's file sink, whose commit log makes output
exactly-once across restarts.  Jobs with several outputs use ``foreachBatch`` and
write each micro-batch into a folder named by its batch id, replacing it when a
batch is replayed after a failure, so a restart never duplicates rows.  Running
counts keep their state in the checkpoint and rewrite the whole (small) table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions import payloads
from cardwatch.ml import classifiers
from cardwatch.schemas import NUMERIC_FEATURES
from cardwatch.streaming import messages as msg


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger_once: bool, name: str | None = None,
               sink_format: str = "parquet", sink_options: dict | None = None) -> StreamingQuery:
    writer = df.writeStream.format(sink_format).option("checkpointLocation", checkpoint).outputMode("append")
    if sink_format != "kafka":
        writer = writer.option("path", path)
    writer = writer.options(**(sink_options or {}))
    if name:
        writer = writer.queryName(name)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_folders(outputs: dict, checkpoint: str, stream: DataFrame, trigger_once: bool) -> StreamingQuery:
    """Write several frames derived from each micro-batch, one replaceable folder per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, derive in outputs.items():
                derive(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def relay(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True,
          sink_format: str = "parquet", sink_options: dict | None = None) -> StreamingQuery:
    """Copy every feature message to the prediction topic, key and value byte for byte."""
    out = msg.of_topic(stream, msg.FEATURE_TOPIC).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(msg.PREDICTION_TOPIC).alias("topic"), "key", "value",
    )
    return _file_sink(out, path, checkpoint, trigger_once, sink_format=sink_format, sink_options=sink_options)


def parse_and_quarantine(stream: DataFrame, good_path: str, bad_path: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Typed feature rows to one table and unparseable messages, with reasons, to another."""
    feats = msg.classify_features(msg.of_topic(stream, msg.FEATURE_TOPIC))
    outputs = {
        good_path: lambda b: msg.good_features(b.where(F.col("value").isNotNull())),
        bad_path: msg.bad_features,
    }
    return _batch_folders(outputs, checkpoint, feats, trigger_once)


def score(stream: DataFrame, model: PipelineModel, scored_path: str, topic_path: str, rejects_path: str,
          checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Score good feature messages with a loaded pipeline; publish JSON predictions with the tx id.

    Messages with a null number, hour or weekday go to the rejects folder.  Each message is parsed and scored once, and
    the outputs are told apart afterwards: a filter on what was parsed would have every payload parsed again.
    """
    lacking = F.col("reason").isNull() & ~F.col("usable")
    messages = _scored(stream, model).select(
        "partition", "offset", "tx_id", "probability", "prediction", "usable", lacking.alias("lacking"), F.when(lacking, F.col("raw")).alias("raw"))

    def scored(batch: DataFrame) -> DataFrame:
        return batch.where("usable").select("partition", "offset", "tx_id", "probability", "prediction")

    def published(batch: DataFrame) -> DataFrame:
        value = F.to_json(F.struct("tx_id", "probability", "prediction"))
        return scored(batch).select(
            F.lit(msg.PREDICTION_TOPIC).alias("topic"), F.col("tx_id").cast("string").cast("binary").alias("key"),
            F.encode(value, "UTF-8").alias("value"), F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
        )

    def rejected(batch: DataFrame) -> DataFrame:
        return batch.where("lacking").select("partition", "offset", "raw")

    outputs = {scored_path: scored, topic_path: published, rejects_path: rejected}
    return _batch_folders(outputs, checkpoint, messages, trigger_once)


def _scored(stream: DataFrame, model: PipelineModel) -> DataFrame:
    """Every feature message with ``probability`` and ``prediction``, both null where the model cannot score it.

    All messages take one way, so that each payload is parsed once: the model sees zeros in place of an unusable message.
    """
    feats = msg.classify_features(msg.of_topic(stream, msg.FEATURE_TOPIC))
    inputs = [*NUMERIC_FEATURES, "hour", "day_of_week"]
    usable = F.col("reason").isNull()
    for name in inputs:
        usable = usable & F.col(name).isNotNull()
    feats = feats.withColumn("usable", usable)
    filled = feats.withColumns({name: F.when(F.col("usable"), F.col(name)).otherwise(F.lit(0)) for name in inputs})
    scored = classifiers.score(model, filled, ["partition", "offset", "timestamp", "key", "value", "raw", "reason", "usable", *msg.FEATURE_COLUMNS.values()])
    return scored.withColumns({name: F.when(F.col("usable"), F.col(name)) for name in ("probability", "prediction")})


def publish_scores(stream: DataFrame, model: PipelineModel, path: str, checkpoint: str, trigger_once: bool = True,
                   sink_format: str = "parquet", sink_options: dict | None = None) -> StreamingQuery:
    """Every feature message goes to one topic: scored ones to the predictions, under their hour, the rest to the rejects.

    Rows carry their topic, so one sink serves both and its commit log (or the broker) keeps each message once.
    """
    scored = _scored(stream, model)
    fields = [(field, F.col(column)) for field, column in msg.FEATURE_COLUMNS.items()]
    value = payloads.encode_json_value(scored, [*fields, ("probability", F.col("probability")), ("prediction", F.col("prediction"))])
    usable = F.col("usable")
    published = scored.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.when(usable, msg.PREDICTION_TOPIC).otherwise(msg.REJECT_TOPIC).alias("topic"),
        F.when(usable, payloads.encode_key(F.col("hour"))).otherwise(F.col("key")).alias("key"),
        F.when(usable, value).otherwise(F.col("value")).alias("value"),
    )
    return _file_sink(published, path, checkpoint, trigger_once, sink_format=sink_format, sink_options=sink_options)


def model_metrics(stream: DataFrame, model: PipelineModel, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Messages, rejects, alarms and mean score for each hour of the broker's clock.

    The state holds a row for each hour and no watermark, so a late message still counts in its own hour.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")  # hours are counted, as the clock has no zone
    hour = F.timestamp_add("HOUR", F.timestamp_diff("HOUR", start, F.col("timestamp")), start)
    hourly = _scored(stream, model).groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if(F.col("probability").isNull()).alias("n_rejected"),
        F.count_if(F.col("prediction") == 1.0).alias("n_flagged"), F.avg("probability").alias("mean_probability"))
    return running_counts(hourly, path, checkpoint, trigger_once)


def rekey(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    return _file_sink(msg.hour_key(msg.of_topic(stream, msg.FEATURE_TOPIC)), path, checkpoint, trigger_once)


def tail(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True,
         sink_format: str = "parquet") -> StreamingQuery:
    """Every arriving message as text; ``sink_format="console"`` prints it instead."""
    return _file_sink(msg.as_text(stream), path, checkpoint, trigger_once, sink_format=sink_format)


def running_counts(counts: DataFrame, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep a grouped count in the checkpoint's state and rewrite the whole table after each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def click_counts(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    clicks = msg.click_page(msg.of_topic(stream, msg.CLICK_TOPIC))
    return running_counts(clicks.groupBy("page_id").agg(F.count(F.lit(1)).alias("n")), path, checkpoint, trigger_once)


def topic_counts(stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    return running_counts(stream.groupBy("topic").agg(F.count(F.lit(1)).alias("n")), path, checkpoint, trigger_once)
