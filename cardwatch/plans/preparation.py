"""Preparing raw payment batches: deduplicate, validate, clean, enrich, add calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import calendar
from cardwatch.operators import joins, validation
from cardwatch.operators.dedupe import dedupe_by_key
from cardwatch.schemas import PREPARED_FEATURE_COLUMNS
from cardwatch.sources.tables import parquet_sink, read_table, replace_batches

PREPARED_COLUMNS = [
    "tx_id", "customer_id", "terminal_id", "tx_datetime", "tx_amount", "tx_fraud",
    "x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day",
    "x_terminal_id", "y_terminal_id", "day_of_week", "hour",
]


def raw_payments(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Raw payments, optionally of one arrival batch (the filter reaches the Parquet scan)."""
    tx = read_table(spark, data_dir, "card_tx")
    if batch is not None:
        tx = tx.where(F.col("batch_name") == F.lit(batch))
    return tx


def payment_hot_keys(spark: SparkSession, data_dir: str) -> dict:
    """Cards and terminals holding a large share of the payments (see ``joins.hot_keys``)."""
    from cardwatch.sources.tables import table_path

    return joins.table_hot_keys(
        spark, table_path(data_dir, "card_tx"), ["customer_id", "terminal_id"],
        lambda: read_table(spark, data_dir, "card_tx"),
    )


def prepared_frame(spark: SparkSession, data_dir: str, batch: str | None = None,
                   keep_batch: bool = False) -> DataFrame:
    """The prepared table of one batch, or of all batches, without writing it.

    One row per transaction; card and terminal attributes joined with left joins;
    ``day_of_week`` (Sunday 1) and ``hour`` of the payment time.  Nothing is rounded
    or cleaned.
    """
    used = ["tx_id", "customer_id", "terminal_id", "tx_datetime", "tx_amount", "tx_fraud"] + (["batch_name"] if keep_batch else [])
    enriched = joins.enrich(
        raw_payments(spark, data_dir, batch).select(*used),
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "terminals"),
        how="left",
        hot=payment_hot_keys(spark, data_dir),
        distinct=True,  # rows equal in tx_id are exact copies of one delivery
    )
    out = enriched.withColumn("day_of_week", calendar.day_of_week(F.col("tx_datetime"))).withColumn(
        "hour", calendar.hour_of_day(F.col("tx_datetime"))
    )
    cols = PREPARED_COLUMNS + (["batch_name"] if keep_batch else [])
    return out.select(*cols)


def training_columns(prepared: DataFrame) -> DataFrame:
    """The 11 feature and label columns alone, in training order."""
    return prepared.select(*PREPARED_FEATURE_COLUMNS)


def prepare_batch(spark: SparkSession, data_dir: str, batch: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Prepare one batch (or all) and write it as Parquet, one folder per batch.

    A rerun for one batch replaces only its folder; a rerun for all replaces every
    folder.  Returns the rows read back from what was written.
    """
    out_dir = out_dir or config.job_dir(spark, data_dir, "prepared")
    prepared = prepared_frame(spark, data_dir, batch, keep_batch=True)
    return replace_batches(prepared, out_dir, batch).select(*PREPARED_COLUMNS)


def enrich_matched_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments joined to cards and terminals with inner joins; every side as stored."""
    tx = read_table(spark, data_dir, "card_tx").select(
        "tx_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud"
    )
    cust = read_table(spark, data_dir, "customers")
    term = read_table(spark, data_dir, "terminals")
    with_cust = joins.skew_safe_join(tx, cust, "customer_id", "inner")
    both = joins.skew_safe_join(with_cust, term, "terminal_id", "inner")
    return both.select(
        "tx_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud",
        "x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day",
        "x_terminal_id", "y_terminal_id",
    )


def dedupe_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per transaction, written as Parquet; rerunning gives the same table."""
    out_dir = out_dir or config.job_dir(spark, data_dir, "deduplicated")
    tx = read_table(spark, data_dir, "card_tx")
    parquet_sink(dedupe_by_key(tx, "tx_id"), out_dir, mode="overwrite")
    return spark.read.schema(tx.schema).parquet(out_dir)


def weekly_slice(spark: SparkSession, data_dir: str, start: str = "2018-06-17", days: int = 7) -> DataFrame:
    """Payments whose event date lies in ``[start, start + days)``, whatever their batch."""
    tx = read_table(spark, data_dir, "card_tx")
    lo = F.to_timestamp_ntz(F.lit(start))
    hi = F.timestamp_add("DAY", F.lit(days), lo)
    # A range on the timestamp column itself lets Parquet row-group statistics prune.
    return tx.where((F.col("tx_datetime") >= lo) & (F.col("tx_datetime") < hi))


def clean_transactions(spark: SparkSession, data_dir: str, low: int = 0, high: int = 86400) -> DataFrame:
    return validation.clean_transactions(
        read_table(spark, data_dir, "card_tx"), read_table(spark, data_dir, "customers"), low, high
    )


def check_time_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_table(spark, data_dir, "card_tx")
    return validation.offsets_consistent(tx).select("tx_id", "batch_start", "rebuilt_ts", "matches")


def validate_raw_batch(spark: SparkSession, data_dir: str, batch: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Check raw payments; write passing and quarantined rows to separate tables.

    Returns the quarantined rows with the first rule each breaks.
    """
    out_dir = out_dir or config.job_dir(spark, data_dir, "validated")
    tx = raw_payments(spark, data_dir, batch)
    checked = validation.classify_raw(
        tx, read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "terminals"),
        hot=payment_hot_keys(spark, data_dir),
    )
    staged = checked.withColumn("status", F.when(F.col("reason").isNull(), "passed").otherwise("quarantined"))
    back = replace_batches(staged, out_dir, batch, ("status",))
    return back.where(F.col("status") == "quarantined").select("tx_id", "batch_name", "reason")


def weekday_hour_monday0(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday from Monday 0 and hour of day, one row per transaction."""
    tx = dedupe_by_key(read_table(spark, data_dir, "card_tx").select("tx_id", "tx_datetime"), "tx_id")
    return tx.select(
        "tx_id",
        calendar.weekday_monday0(F.col("tx_datetime")).alias("weekday"),
        calendar.hour_of_day(F.col("tx_datetime")).alias("hour"),
    )


# Reference SQL of the prepared table over all batches (tables as views by name).
PREPARED_TABLE_SQL = """
WITH tx AS (SELECT DISTINCT * FROM card_tx),
cust AS (
  SELECT customer_id,
         CASE WHEN COUNT(*) = 1 THEN MAX(x_customer_id) END AS x_customer_id,
         CASE WHEN COUNT(*) = 1 THEN MAX(y_customer_id) END AS y_customer_id,
         CASE WHEN COUNT(*) = 1 THEN MAX(mean_amount) END AS mean_amount,
         CASE WHEN COUNT(*) = 1 THEN MAX(std_amount) END AS std_amount,
         CASE WHEN COUNT(*) = 1 THEN MAX(mean_nb_tx_per_day) END AS mean_nb_tx_per_day
  FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id),
term AS (
  SELECT terminal_id,
         CASE WHEN COUNT(*) = 1 THEN MAX(x_terminal_id) END AS x_terminal_id,
         CASE WHEN COUNT(*) = 1 THEN MAX(y_terminal_id) END AS y_terminal_id
  FROM (SELECT DISTINCT * FROM terminals) GROUP BY terminal_id)
SELECT tx.tx_id, tx.customer_id, tx.terminal_id, tx.tx_datetime, tx.tx_amount, tx.tx_fraud,
       c.x_customer_id, c.y_customer_id, c.mean_amount, c.std_amount, c.mean_nb_tx_per_day,
       t.x_terminal_id, t.y_terminal_id,
       CAST(dayofweek(tx.tx_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(tx.tx_datetime) AS INTEGER) AS hour
FROM tx LEFT JOIN cust c ON tx.customer_id = c.customer_id
        LEFT JOIN term t ON tx.terminal_id = t.terminal_id
"""

# Reference SQL of the deduplicated payments.
DEDUPED_SQL = "SELECT DISTINCT * FROM card_tx"

# Reference SQL of the first weekly window.
WEEKLY_SLICE_SQL = """
SELECT * FROM card_tx
WHERE tx_datetime >= TIMESTAMP '2018-06-17 00:00:00' AND tx_datetime < TIMESTAMP '2018-06-24 00:00:00'
"""

# Reference SQL of the rebuilt payment times.
TIME_OFFSETS_SQL = """
WITH t AS (SELECT tx_id, tx_datetime, tx_time_seconds, tx_time_days,
                  strptime(split_part(batch_name, '-', 1), '%d_%m_%Y') AS batch_start FROM card_tx)
SELECT tx_id, batch_start, batch_start + to_seconds(tx_time_seconds) AS rebuilt_ts,
       coalesce(batch_start + to_seconds(tx_time_seconds) = tx_datetime
                AND tx_time_days = floor(tx_time_seconds / 86400), false) AS matches
FROM t
"""

# Reference SQL of weekday from Monday 0 and hour.
WEEKDAY_HOUR_SQL = """
SELECT DISTINCT tx_id, CAST(isodow(tx_datetime) - 1 AS INTEGER) AS weekday, CAST(hour(tx_datetime) AS INTEGER) AS hour
FROM card_tx
"""

# Reference SQL of the inner-join enrichment.
ENRICH_MATCHED_SQL = """
SELECT t.tx_id, t.tx_datetime, t.customer_id, t.terminal_id, t.tx_amount, t.tx_fraud,
       c.x_customer_id, c.y_customer_id, c.mean_amount, c.std_amount, c.mean_nb_tx_per_day,
       m.x_terminal_id, m.y_terminal_id
FROM card_tx t JOIN customers c ON t.customer_id = c.customer_id JOIN terminals m ON t.terminal_id = m.terminal_id
"""

# Reference SQL of the cleaned payments.
CLEAN_TRANSACTIONS_SQL = """
WITH means AS (
  SELECT customer_id, CASE WHEN count(*) = 1 THEN max(mean_amount) END AS mean_amount
  FROM (SELECT DISTINCT customer_id, mean_amount FROM customers) GROUP BY customer_id),
kept AS (SELECT * FROM card_tx
         WHERE hour(tx_datetime) * 3600 + minute(tx_datetime) * 60 + second(tx_datetime) > 0)
SELECT k.tx_id, k.tx_datetime, k.customer_id, k.terminal_id,
       round_even(CASE WHEN k.tx_amount < 0 THEN m.mean_amount ELSE k.tx_amount END * 100, 0) / 100 AS tx_amount,
       k.tx_time_seconds, k.tx_time_days, k.tx_fraud, k.batch_name
FROM kept k LEFT JOIN means m ON k.customer_id = m.customer_id
"""
