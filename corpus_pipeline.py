"""Turns a table of documents into packed training sequences, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, ngram_join, packing, secret_scan, toxicity
from cardwatch.llm.jobs import use_small_batches
from cardwatch.llm.storage import Workspace


def _with_length(documents: DataFrame) -> DataFrame:
    """``n_chars`` follows a changed text."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not, judged by all labelled examples."""
    use_small_batches(spark)
    index = toxicity.fit_examples(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_toxicity(documents, index).where(F.col("toxicity")["score"] < 0.5).drop("toxicity")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id, or any if none has an id.

    Rows are told apart by a stored number of their own, so repeated rows and copies without an id go as well.
    """
    numbered = Workspace(spark, "numbered-documents").keep(documents.withColumn("_row", F.monotonically_increasing_id()))
    groups = ngram_join.similar_groups(numbered, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "_row")
    kept = groups.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(*documents.columns)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of benchmark items out of texts and leaves out documents that mostly consist of them."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _with_length(decontamination.remove_contamination(documents, items))


def hide_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Puts the kind of each credential in its place."""
    return _with_length(secret_scan.redact_secrets(documents))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences; the tokenizer is found in the folder TOKENIZER_DIR."""
    # executors still hold memory of the stages before
    return packing.pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), kept_words=30_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``data_dir``; each one's result is stored before the next reads it."""
    work = Workspace(spark, "corpus-pipeline")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = None
    for _, stage in STAGES:
        documents = work.keep(stage(spark, documents, data_dir))
        if before is not None:
            work.drop(before)
        before = documents
    return documents
