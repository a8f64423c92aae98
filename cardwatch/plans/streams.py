"""Streaming jobs run over the stored message table until it is exhausted.

Each job reads the message files in ``data_dir`` as a stream, processes all that is
available (``availableNow``) with its own checkpoint, and returns its output table
read back.  Running a job again resumes from its checkpoint: messages already
processed are neither lost nor written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.ml import classifiers
from cardwatch.plans.modelling import saved_model_path
from cardwatch.streaming import jobs, sources


def _dirs(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    base = config.job_dir(spark, data_dir, f"streams/{job}")
    return base + "/out", base + "/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stream_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "relay")
    _run(jobs.relay(sources.stream_source(spark, data_dir), out, ckpt))
    return _read(spark, out).select("source_partition", "source_offset", "topic", "key", "value")


def stream_parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "parse_features")
    _run(jobs.parse_and_quarantine(sources.stream_source(spark, data_dir), out + "/good", out + "/quarantine", ckpt))
    return _read(spark, out + "/good").drop("batch_id")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    model = classifiers.load(saved_model_path(spark, data_dir, "logistic"))
    out, ckpt = _dirs(spark, data_dir, "score")
    _run(jobs.score(sources.stream_source(spark, data_dir), model, out + "/scored", out + "/predictions_topic",
                    out + "/rejects", ckpt))
    return _read(spark, out + "/scored").select("partition", "offset", "tx_id", "probability", "prediction")


def publish_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = classifiers.load(saved_model_path(spark, data_dir, "logistic"))
    out, ckpt = _dirs(spark, data_dir, "live_scores")
    _run(jobs.publish_scores(sources.stream_source(spark, data_dir), model, out, ckpt))
    return _read(spark, out).select("source_partition", "source_offset", "topic", "key", "value")


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    model = classifiers.load(saved_model_path(spark, data_dir, "logistic"))
    out, ckpt = _dirs(spark, data_dir, "model_metrics")
    _run(jobs.model_metrics(sources.stream_source(spark, data_dir), model, out, ckpt))
    return _read(spark, out).select("hour_start", "n_messages", "n_rejected", "n_flagged", "mean_probability")


def stream_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "rekey")
    _run(jobs.rekey(sources.stream_source(spark, data_dir), out, ckpt))
    return _read(spark, out).select("source_partition", "source_offset", "key", "value")


def stream_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "tail")
    _run(jobs.tail(sources.stream_source(spark, data_dir), out, ckpt))
    return _read(spark, out).select("topic", "partition", "offset", "timestamp", "key", "value")


def stream_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "click_counts")
    _run(jobs.click_counts(sources.stream_source(spark, data_dir), out, ckpt))
    return _read(spark, out).select(F.col("page_id").cast("bigint"), "n")


def stream_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, data_dir, "message_counts")
    _run(jobs.topic_counts(sources.stream_source(spark, data_dir), out, ckpt))
    return _read(spark, out).select("topic", "n")
