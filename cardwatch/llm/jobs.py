"""Corpus jobs ``job(spark, data_dir)``: each applies one operator to its whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, hamming_search, hidden_markov, html_text, language, ngram_join, packing, repeated_text, secret_scan, toxicity, warc
from cardwatch.llm.storage import Workspace
from cardwatch.llm.text import BATCH_ROWS


def use_small_batches(spark: SparkSession) -> None:
    """Limits the rows that Spark hands to Python at a time, for the rest of the session: they hold whole texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _id_list(ids: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.transform(F.array_distinct(ids), lambda i: i.cast("string"))))


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how many of its words lie in passages of ten words that a benchmark item has, and which items."""
    marked = decontamination.mark_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    found = F.col("contamination")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), F.sha2(_id_list(found["items"]), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: counts, places and a digest of the places of credentials in its text."""
    scanned = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return scanned.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """For each piece of a document: its place in the packed training sequences and a checksum of its token ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window",
        "step_group",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the size of its set of five-word runs and its group of near duplicates (80% Jaccard)."""
    return ngram_join.similar_groups(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the chance that it is toxic, learnt from the labels outside fold 0 of 5."""
    documents = _table(spark, data_dir, "documents")
    index = toxicity.fit_examples(documents, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    score = F.col("toxicity")["score"]
    return toxicity.score_toxicity(documents, index).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity")["evidence"].alias("evidence"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its language, learnt from the languages given outside fold 2 of 4."""
    documents = _table(spark, data_dir, "documents")
    model = language.fit_languages(documents.where(_fold(4) != 2))
    found = F.col("language")
    return language.identify_language(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), found["code"].alias("lang_pred"), found["score"].alias("score"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its log10 probability under a model learnt from the documents outside fold 1 of 5."""
    scored = hidden_markov.score_texts(_table(spark, data_dir, "documents"), _fold(5) != 1)
    return scored.select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page: its address and the text that a reader sees."""
    return html_text.render_pages(_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id divides by 100: the ten nearest others by the distance of their binary codes."""
    codes = hamming_search.binary_codes(_table(spark, data_dir, "embeddings"))
    return hamming_search.nearest_codes(codes, codes.where("id % 100 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page, as read back from newly written web archives: its payload's size and digest, and whose payload it repeats."""
    folder = Workspace(spark, "web-archive").folder
    warc.archive_pages(_table(spark, data_dir, "pages"), folder, compression="gzip")
    return warc.read_pages(spark, folder)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how many of its bytes lie in runs of 100 that occur earlier, and a digest of what is left."""
    cut = repeated_text.cut_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
