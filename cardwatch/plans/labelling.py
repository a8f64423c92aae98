"""Fraud labelling jobs over payments and incident reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.operators import labels
from cardwatch.operators.dedupe import dedupe_by_key
from cardwatch.plans.preparation import payment_hot_keys
from cardwatch.sources.tables import read_table


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_by_key(read_table(spark, data_dir, "card_tx"), "tx_id")


def _hot(spark: SparkSession, data_dir: str) -> dict:
    """Hot cards and terminals, counted on a two-column scan of the raw payments."""
    return payment_hot_keys(spark, data_dir)


def tx_in_incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.incident_matches(_payments(spark, data_dir), read_table(spark, data_dir, "incidents"),
                                   _hot(spark, data_dir))


def label_high_amount(spark: SparkSession, data_dir: str, threshold: float = labels.HIGH_AMOUNT) -> DataFrame:
    tx = dedupe_by_key(read_table(spark, data_dir, "card_tx").select("tx_id", "tx_amount"), "tx_id")
    return labels.flag_high_amount(tx, threshold).select("tx_id", "tx_amount", "flag_amount")


def label_terminal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = _payments(spark, data_dir)
    ids = labels.terminal_window_ids(tx, read_table(spark, data_dir, "incidents"), _hot(spark, data_dir))
    ids = ids.withColumn("flag_terminal", F.lit(1))
    return tx.select("tx_id").join(ids, "tx_id", "left").select(
        "tx_id", F.coalesce(F.col("flag_terminal"), F.lit(0)).alias("flag_terminal")
    )


def customer_window_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = labels.customer_window_hits(_payments(spark, data_dir), read_table(spark, data_dir, "incidents"),
                                       hot=_hot(spark, data_dir))
    return hits.select("start_date", "tx_id")


def label_customer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = labels.label_customer_windows(_payments(spark, data_dir), read_table(spark, data_dir, "incidents"),
                                        hot=_hot(spark, data_dir))
    return out.select("tx_id", "hits", "flag_customer", "amount")


def labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_fraud(_payments(spark, data_dir), read_table(spark, data_dir, "incidents"),
                              hot=_hot(spark, data_dir))


def label_fraud(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every payment and write the labelled table beside the raw one; return it read back."""
    out_dir = out_dir or config.job_dir(spark, data_dir, "labelled")
    labelled = labelled_payments(spark, data_dir).select(
        "tx_id", "amount", "scenario", "rule_fraud", "flag_amount", "flag_terminal", "flag_customer", "hits"
    )
    labelled.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("tx_id", "amount", "scenario", "rule_fraud")


def scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.scenario_counts(labelled_payments(spark, data_dir))


def daily_compromise_draw(spark: SparkSession, data_dir: str, first_day: str = "2018-06-17",
                          n_days: int = 90) -> DataFrame:
    """Stand-in compromise windows: 2 terminals (28 days) and 3 cards (14 days) per start day."""
    term = labels.daily_draw(read_table(spark, data_dir, "terminals"), "terminal_id", "terminal", 2,
                             labels.TERMINAL_WINDOW_DAYS, first_day, n_days)
    cust = labels.daily_draw(read_table(spark, data_dir, "customers"), "customer_id", "customer", 3,
                             labels.CUSTOMER_WINDOW_DAYS, first_day, n_days)
    return term.unionByName(cust)


# Reference SQL of the transactions inside incident windows.
INCIDENT_MATCHES_SQL = """
WITH tx AS (SELECT DISTINCT tx_id, customer_id, terminal_id, CAST(tx_datetime AS DATE) AS d FROM card_tx),
w AS (SELECT incident_id, lower(trim(kind)) AS kind, entity_id, start_date, end_date FROM incidents)
SELECT DISTINCT tx.tx_id, w.incident_id, w.kind, w.entity_id
FROM tx JOIN w ON (w.kind = 'terminal' AND tx.terminal_id = w.entity_id OR
                  w.kind = 'customer' AND tx.customer_id = w.entity_id)
           AND tx.d >= w.start_date AND tx.d < w.end_date
"""

# Reference SQL of the third rule's draws.
CUSTOMER_WINDOW_HITS_SQL = """
WITH tx AS (SELECT DISTINCT tx_id, customer_id, CAST(tx_datetime AS DATE) AS d FROM card_tx),
w AS (SELECT entity_id, start_date, end_date FROM incidents WHERE lower(trim(kind)) = 'customer'),
pool AS (SELECT DISTINCT w.start_date, tx.tx_id FROM tx JOIN w
         ON tx.customer_id = w.entity_id AND tx.d >= w.start_date AND tx.d < w.end_date),
drawn AS (SELECT start_date, tx_id,
          (('0x' || substr(md5('0:hit:' || strftime(start_date, '%Y-%m-%d') || ':' || tx_id), 1, 13))::BIGINT + 0.5)
            / 4503599627370496.0 AS u FROM pool),
ranked AS (SELECT *, row_number() OVER (PARTITION BY start_date ORDER BY u, tx_id) AS rn,
           count(*) OVER (PARTITION BY start_date) AS n FROM drawn)
SELECT start_date, tx_id FROM ranked WHERE rn <= floor(n / 3)
"""

# Reference SQL of the final labels.
LABEL_FRAUD_SQL = """
WITH tx AS (SELECT DISTINCT tx_id, customer_id, terminal_id, tx_amount, CAST(tx_datetime AS DATE) AS d FROM card_tx),
tw AS (SELECT entity_id, start_date, end_date FROM incidents WHERE lower(trim(kind)) = 'terminal'),
term AS (SELECT DISTINCT tx.tx_id FROM tx JOIN tw
         ON tx.terminal_id = tw.entity_id AND tx.d >= tw.start_date AND tx.d < tw.end_date),
hits AS (SELECT tx_id, count(*) AS hits FROM (""" + CUSTOMER_WINDOW_HITS_SQL + """) GROUP BY tx_id)
SELECT tx.tx_id,
       tx.tx_amount * pow(5, coalesce(hits.hits, 0)) AS amount,
       CASE WHEN hits.hits > 0 THEN 3 WHEN term.tx_id IS NOT NULL THEN 2
            WHEN tx.tx_amount > 220 THEN 1 ELSE 0 END AS scenario,
       CASE WHEN hits.hits > 0 OR term.tx_id IS NOT NULL OR tx.tx_amount > 220 THEN 1 ELSE 0 END AS rule_fraud
FROM tx LEFT JOIN term ON tx.tx_id = term.tx_id LEFT JOIN hits ON tx.tx_id = hits.tx_id
"""

# Reference SQL of the first rule's flags.
HIGH_AMOUNT_SQL = """
SELECT DISTINCT tx_id, tx_amount, CAST(tx_amount > 220 AS INTEGER) AS flag_amount FROM card_tx
"""

# Reference SQL of the stand-in compromise windows.
DAILY_DRAW_SQL = """
WITH d AS (SELECT range AS d FROM range(0, 90)),
t AS (SELECT d.d, t.terminal_id AS entity_id,
        row_number() OVER (PARTITION BY d.d ORDER BY
          (('0x' || substr(md5('0:terminal:' || d.d || ':' || t.terminal_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0,
          t.terminal_id) AS rn
      FROM d, (SELECT DISTINCT terminal_id FROM terminals) t),
c AS (SELECT d.d, c.customer_id AS entity_id,
        row_number() OVER (PARTITION BY d.d ORDER BY
          (('0x' || substr(md5('0:customer:' || d.d || ':' || c.customer_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0,
          c.customer_id) AS rn
      FROM d, (SELECT DISTINCT customer_id FROM customers) c)
SELECT 'terminal' AS kind, entity_id, DATE '2018-06-17' + CAST(d AS INTEGER) AS start_date,
       DATE '2018-06-17' + CAST(d AS INTEGER) + 28 AS end_date FROM t WHERE rn <= 2
UNION ALL
SELECT 'customer', entity_id, DATE '2018-06-17' + CAST(d AS INTEGER), DATE '2018-06-17' + CAST(d AS INTEGER) + 14
FROM c WHERE rn <= 3
"""
