"""Arrival batches: names, spans, counts, ordered output and CSV exchange files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import calendar
from cardwatch.operators import ordering
from cardwatch.operators.dedupe import dedupe_by_key
from cardwatch.schemas import CARD_TX
from cardwatch.sources import csv as csv_io
from cardwatch.sources.tables import read_table

TIME_ORDER = ["tx_datetime", "tx_id"]


def batch_cursor(spark: SparkSession, data_dir: str, step_days: int = 7) -> DataFrame:
    """First and last day of each batch and the batch that follows when the cursor moves on."""
    names = read_table(spark, data_dir, "card_tx").select("batch_name").distinct()
    first = calendar.batch_first_day(F.col("batch_name"))
    nxt = F.date_add(first, step_days)
    return names.select(
        "batch_name",
        first.alias("first_day"),
        calendar.batch_last_day(F.col("batch_name")).alias("last_day"),
        nxt.alias("next_first_day"),
        calendar.batch_name_of(nxt, F.date_add(nxt, step_days - 1)).alias("next_batch_name"),
    )


def batch_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last payment time, last day offset and the name the span gives, per batch."""
    tx = read_table(spark, data_dir, "card_tx")
    spans = tx.groupBy("batch_name").agg(
        F.min("tx_datetime").alias("first_ts"),
        F.max("tx_datetime").alias("last_ts"),
        F.max("tx_time_days").alias("last_day"),
    )
    return spans.withColumn(
        "span_name", calendar.batch_name_of(F.to_date("first_ts"), F.to_date("last_ts"))
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows as stored and distinct transactions per batch, plus a whole-table row (batch null).

    Copies of a transaction arrive in the same batch, so the per-batch distinct counts
    are counted from (batch, tx_id) pairs and the total from tx_id alone.  One shuffle by
    tx_id serves both; its number of partitions is fixed, as merged ones would make large hash tables.
    """
    tx = read_table(spark, data_dir, "card_tx").select("batch_name", "tx_id")
    tx = tx.repartition(ordering.partitions(tx), "tx_id")
    pairs = tx.groupBy("batch_name", "tx_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = pairs.groupBy("batch_name").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("distinct_tx")
    )
    per_tx = pairs.groupBy("tx_id").agg(F.sum("_copies").alias("_copies"))
    total = per_tx.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("distinct_tx")
    ).select(F.lit(None).cast("string").alias("batch_name"), "n_rows", "distinct_tx")
    return per_batch.unionByName(total)


def chronological_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless sequence numbers in time order, ties by transaction id, one per transaction."""
    tx = dedupe_by_key(read_table(spark, data_dir, "card_tx").select("tx_id", "tx_datetime"), "tx_id")
    return ordering.chronological_ids(tx, TIME_ORDER, "seq").select("tx_id", "tx_datetime", "seq")


def time_ordered_tx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All payments sorted by time then id, written so that files in name order are in order.

    Spark's global sort range-partitions the rows; each output file holds one range
    and file names carry the range's index.
    """
    out_dir = out_dir or config.job_dir(spark, data_dir, "time_ordered")
    tx = read_table(spark, data_dir, "card_tx")
    ordering.sort_by_time(tx, TIME_ORDER).write.mode("overwrite").parquet(out_dir)
    return ordering.sort_by_time(spark.read.schema(CARD_TX).parquet(out_dir), TIME_ORDER)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ordering.preview(read_table(spark, data_dir, "card_tx"), n, TIME_ORDER)


def export_batch_csv(spark: SparkSession, data_dir: str, batch: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Write a batch's payments, and the cards and terminals that they name, as CSV with a header.

    Each of the three tables has one folder per batch, so exporting one batch again replaces only its files.  Returns
    the payments read back.
    """
    out_dir = out_dir or config.job_dir(spark, data_dir, "csv_batches")
    tx = read_table(spark, data_dir, "card_tx")
    if batch is not None:
        tx = tx.where(F.col("batch_name") == F.lit(batch))
    csv_io.csv_sink(tx, f"{out_dir}/transactions", partition_by=["batch_name"], whole=batch is None)
    for name, key in (("customers", "customer_id"), ("terminals", "terminal_id")):
        named = tx.select("batch_name", key).distinct()
        own = read_table(spark, data_dir, name)
        csv_io.csv_sink(own.join(named, key).select(*own.columns, "batch_name"), f"{out_dir}/{name}", partition_by=["batch_name"], whole=batch is None)
    back = csv_io.csv_scan(spark, f"{out_dir}/transactions", CARD_TX)
    if batch is not None:
        back = back.where(F.col("batch_name") == F.lit(batch))
    return back.select(*CARD_TX.fieldNames())


# Reference SQL of the batch cursor.
BATCH_CURSOR_SQL = """
SELECT batch_name,
       strptime(split_part(batch_name, '-', 1), '%d_%m_%Y')::DATE AS first_day,
       strptime(split_part(batch_name, '-', 2), '%d_%m_%Y')::DATE AS last_day,
       (strptime(split_part(batch_name, '-', 1), '%d_%m_%Y')::DATE + 7) AS next_first_day,
       strftime(strptime(split_part(batch_name, '-', 1), '%d_%m_%Y')::DATE + 7, '%d_%m_%Y') || '-' ||
       strftime(strptime(split_part(batch_name, '-', 1), '%d_%m_%Y')::DATE + 13, '%d_%m_%Y') AS next_batch_name
FROM (SELECT DISTINCT batch_name FROM card_tx)
"""

# Reference SQL of the batch spans.
BATCH_SPAN_SQL = """
SELECT batch_name, min(tx_datetime) AS first_ts, max(tx_datetime) AS last_ts, max(tx_time_days) AS last_day,
       strftime(min(tx_datetime)::DATE, '%d_%m_%Y') || '-' || strftime(max(tx_datetime)::DATE, '%d_%m_%Y') AS span_name
FROM card_tx GROUP BY batch_name
"""

# Reference SQL of the row counts per batch and in total.
BATCH_ROW_COUNTS_SQL = """
SELECT batch_name, count(*) AS n_rows, count(DISTINCT tx_id) AS distinct_tx FROM card_tx GROUP BY batch_name
UNION ALL
SELECT NULL, count(*), count(DISTINCT tx_id) FROM card_tx
"""

# Reference SQL of the gapless time-ordered ids.
CHRONOLOGICAL_IDS_SQL = """
SELECT tx_id, tx_datetime, row_number() OVER (ORDER BY tx_datetime, tx_id) - 1 AS seq
FROM (SELECT DISTINCT tx_id, tx_datetime FROM card_tx)
"""

# Reference SQL of the first ten payments in time order.
PREVIEW_ROWS_SQL = """
SELECT * FROM card_tx ORDER BY tx_datetime, tx_id LIMIT 10
"""
