"""Evaluation jobs over exported validation scores of earlier model runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from cardwatch import config
from cardwatch.evaluation import bootstrap, metrics
from cardwatch.ml import runs
from cardwatch.operators import labels
from cardwatch.plans.preparation import payment_hot_keys
from cardwatch.sources import csv as csv_io
from cardwatch.sources.tables import read_table

# Columns of an exported prediction file; model and run come from the folder names.
PREDICTION_EXPORT = StructType([
    StructField("tx_id", LongType()),
    StructField("tx_fraud", IntegerType()),
    StructField("prediction", DoubleType()),
])


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_tx")


def roc_auc(spark: SparkSession, data_dir: str, score: str = "probability") -> DataFrame:
    return metrics.roc_auc(_scores(spark, data_dir), "tx_fraud", score)


def pr_auc(spark: SparkSession, data_dir: str, score: str = "probability") -> DataFrame:
    return metrics.pr_auc(_scores(spark, data_dir), "tx_fraud", score)


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(_scores(spark, data_dir), "tx_fraud", "probability")


def f1_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.f1_binary(_scores(spark, data_dir)).select("model", "tp", "fp", "fn", "tn", "f1")


def f1_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.f1_macro(_scores(spark, data_dir))


def score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rmse(_scores(spark, data_dir), "tx_fraud", "probability")


def card_precision_at_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return metrics.card_precision_at_k(_scores(spark, data_dir), k)


def card_precision_at_k_by_batch(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Card precision@k of each model on each arrival batch.

    A payment that arrived late counts on its batch's first day: nobody could check it earlier.
    """
    arrivals = read_table(spark, data_dir, "card_tx").select(
        "tx_id", "batch_name", F.greatest("tx_time_days", F.lit(0)).alias("day")
    ).distinct()
    scores = _scores(spark, data_dir).join(arrivals, "tx_id")
    return metrics.card_precision_at_k(scores, k, by=("model", "batch_name"), day="day")


# Reference SQL of card precision@100 by batch.
CARD_PRECISION_BY_BATCH_SQL = """
WITH cards AS (
  SELECT model, batch_name, greatest(tx_time_days, 0) AS day, s.customer_id, max(probability) AS score, max(s.tx_fraud) AS fraud
  FROM scored_tx s JOIN card_tx t USING (tx_id) WHERE probability IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model, batch_name, day ORDER BY score DESC, customer_id) AS place FROM cards),
days AS (SELECT model, batch_name, day, count(*) FILTER (WHERE place <= 100 AND fraud = 1) / 100.0 AS hits FROM ranked GROUP BY ALL)
SELECT model, batch_name, count(*) AS n_days, avg(hits) AS cp_at_k FROM days GROUP BY ALL
"""


def _ranked_cards(scores: DataFrame) -> DataFrame:
    """One row per model, day and card with its place among the day's cards, the most suspicious first.

    A filter on ``rank`` becomes a group limit before the shuffle, so a day's cards never meet in one task.
    """
    cards = scores.where(F.col("probability").isNotNull()).groupBy("model", F.to_date("tx_datetime").alias("day"), "customer_id").agg(
        F.max("probability").alias("score"), F.max("tx_fraud").alias("fraud"), F.count_distinct("tx_id").alias("n_tx"),
        F.max(F.struct("probability", (-F.col("tx_id")).alias("id"))).alias("_top"),
    )
    place = F.row_number().over(Window.partitionBy("model", "day").orderBy(F.desc("score"), "customer_id"))
    return cards.select("model", "day", place.alias("rank"), "customer_id", "score", "n_tx", (-F.col("_top")["id"]).alias("top_tx_id"), "fraud")


def daily_review_list(spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None) -> DataFrame:
    """The k most suspicious cards of each day, for the experts to check, with the payment to look at first.

    Writes one folder per model and day and returns the stored lists.
    """
    out_dir = out_dir or config.job_dir(spark, data_dir, "review_lists")
    lists = _ranked_cards(_scores(spark, data_dir)).where(F.col("rank") <= k).drop("fraud")
    lists.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("model", "day").parquet(out_dir)
    return spark.read.schema(lists.schema).parquet(out_dir).select(*lists.columns)


def fraud_caught_by_cause(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Frauds and their money by cause, and how much of both is on cards that the model's daily lists name.

    The cause is a reported window of the card, else one of the terminal, else a high amount.  Only payments that are
    frauds are matched against the reports.
    """
    scored = _scores(spark, data_dir).where(F.col("probability").isNotNull() & (F.col("tx_fraud") == 1))
    frauds = scored.select("model", "tx_id", "customer_id", F.to_date("tx_datetime").alias("day")).distinct()
    tx = read_table(spark, data_dir, "card_tx").select("tx_id", "customer_id", "terminal_id", "tx_datetime", "tx_amount")
    config.checkpoint_root(spark)
    tx = tx.join(frauds.select("tx_id").distinct(), "tx_id", "semi").distinct().checkpoint()  # few rows, read several times
    matches = labels.incident_matches(tx, read_table(spark, data_dir, "incidents"), payment_hot_keys(spark, data_dir))
    reported = matches.groupBy("tx_id").agg(F.min("kind").alias("kind"))  # 'customer' sorts before 'terminal'
    cause = F.coalesce("kind", F.when(F.col("tx_amount") > labels.HIGH_AMOUNT, "amount").otherwise("other"))
    caused = tx.join(reported, "tx_id", "left").select("tx_id", "tx_amount", cause.alias("cause"))
    listed = daily_review_list(spark, data_dir, k).select("model", "day", "customer_id", F.lit(True).alias("listed"))
    found = frauds.join(caused, "tx_id").join(listed, ["model", "day", "customer_id"], "left")
    return found.groupBy("model", "cause").agg(
        F.count(F.lit(1)).alias("n_fraud"), F.count("listed").alias("n_caught"), F.sum("tx_amount").alias("fraud_amount"),
        F.coalesce(F.sum(F.when(F.col("listed"), F.col("tx_amount"))), F.lit(0.0)).alias("caught_amount"))


def review_productivity_gain(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """How many times more defrauded cards k checks a day find by each model's ranking than by picking cards blindly."""
    scores = _scores(spark, data_dir)
    found = _ranked_cards(scores).where(F.col("rank") <= k).groupBy("model").agg(F.count_if(F.col("fraud") == 1).alias("found"))
    cards = scores.where(F.col("probability").isNotNull()).groupBy("model", F.to_date("tx_datetime").alias("day"), "customer_id").agg(
        F.max("tx_fraud").alias("fraud")
    )
    days = cards.groupBy("model", "day").agg(F.count(F.lit(1)).alias("cards"), F.count_if(F.col("fraud") == 1).alias("defrauded"))
    blind = days.groupBy("model").agg(F.sum(F.least(F.lit(k), "cards") * F.col("defrauded") / F.col("cards")).alias("found_blind"))
    return found.join(blind, "model").select("model", "found", "found_blind", F.try_divide("found", "found_blind").alias("gain"))


_RANKED_CARDS_SQL = """
WITH cards AS (
  SELECT model, tx_datetime::DATE AS day, customer_id, max(probability) AS score, max(tx_fraud) AS fraud, count(DISTINCT tx_id) AS n_tx
  FROM scored_tx WHERE probability IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model, day ORDER BY score DESC, customer_id) AS rank FROM cards)
"""

# Reference SQL of the daily lists of 100 cards.
REVIEW_LIST_SQL = _RANKED_CARDS_SQL + """
SELECT r.model, day, rank::INTEGER AS rank, r.customer_id, score, n_tx, min(tx_id) AS top_tx_id
FROM ranked r JOIN scored_tx s ON s.model = r.model AND s.customer_id = r.customer_id AND s.tx_datetime::DATE = day AND s.probability = score
WHERE rank <= 100 GROUP BY ALL
"""

# Reference SQL of the frauds that lists of 100 cards catch, by cause.
CAUGHT_BY_CAUSE_SQL = _RANKED_CARDS_SQL + """,
frauds AS (SELECT DISTINCT model, tx_id, customer_id, tx_datetime::DATE AS day FROM scored_tx WHERE probability IS NOT NULL AND tx_fraud = 1),
tx AS (SELECT DISTINCT tx_id, customer_id, terminal_id, tx_datetime::DATE AS day, tx_amount FROM card_tx),
w AS (SELECT lower(trim(kind)) AS kind, entity_id, start_date, end_date FROM incidents),
causes AS (
  SELECT tx_id, tx_amount, CASE
    WHEN EXISTS (SELECT 1 FROM w WHERE kind = 'customer' AND entity_id = customer_id AND day >= start_date AND day < end_date) THEN 'customer'
    WHEN EXISTS (SELECT 1 FROM w WHERE kind = 'terminal' AND entity_id = terminal_id AND day >= start_date AND day < end_date) THEN 'terminal'
    WHEN tx_amount > 220 THEN 'amount' ELSE 'other' END AS cause
  FROM tx WHERE tx_id IN (SELECT tx_id FROM frauds))
SELECT f.model, cause, count(*) AS n_fraud, count(*) FILTER (rank <= 100) AS n_caught, sum(tx_amount) AS fraud_amount,
       coalesce(sum(tx_amount) FILTER (rank <= 100), 0) AS caught_amount
FROM frauds f JOIN causes USING (tx_id) JOIN ranked r ON r.model = f.model AND r.day = f.day AND r.customer_id = f.customer_id
GROUP BY ALL
"""

# Reference SQL of the gain of 100 ranked checks a day over blind ones.
PRODUCTIVITY_GAIN_SQL = _RANKED_CARDS_SQL + """,
days AS (
  SELECT model, count(*) FILTER (WHERE fraud = 1 AND rank <= 100) AS found,
         least(100, count(*)) * count(*) FILTER (WHERE fraud = 1) / count(*)::DOUBLE AS blind
  FROM ranked GROUP BY model, day)
SELECT model, sum(found)::BIGINT AS found, sum(blind) AS found_blind, CASE WHEN sum(blind) > 0 THEN sum(found) / sum(blind) END AS gain
FROM days GROUP BY model
"""


def bootstrap_resample(spark: SparkSession, data_dir: str, replicates: int = bootstrap.REPLICATES,
                       seed: int = bootstrap.SEED) -> DataFrame:
    rows = _scores(spark, data_dir).where(F.col("prediction").isNotNull()).select("model", "tx_id")
    drawn = bootstrap.resample(rows, "model", "tx_id", replicates, seed, columns=["tx_id"])
    return drawn.select("model", F.col("replicate").cast("int").alias("replicate"), "draw", "tx_id")


def bootstrap_f1(spark: SparkSession, data_dir: str, replicates: int = bootstrap.REPLICATES,
                 seed: int = bootstrap.SEED) -> DataFrame:
    return bootstrap.bootstrap_f1(_scores(spark, data_dir), replicates=replicates, seed=seed).select(
        "model", "replicate", "tp", "fp", "fn", "f1"
    )


def bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap.interval(bootstrap_f1(spark, data_dir))


def _exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """All prediction files, written anew and read back, with model and run from the folder names."""
    folder = config.job_dir(spark, data_dir, "predictions_csv")
    export_predictions(spark, data_dir, out_dir=folder)
    return csv_io.csv_scan(spark, folder, PREDICTION_EXPORT)


def _log_verdicts(verdicts: DataFrame, run_name: Column, folder: str) -> DataFrame:
    """Keeps the verdicts as a table and appends the p-value and verdict of each to the run records."""
    spark = verdicts.sparkSession
    verdicts.write.mode("overwrite").parquet(f"{folder}/verdicts")
    verdicts = spark.read.schema(verdicts.schema).parquet(f"{folder}/verdicts")
    both = F.explode(F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in ("p_value", "reject"))))
    long = verdicts.select(run_name.alias("run_name"), both.alias("m")).select("run_name", "m.*")
    runs.append_run(runs.long_metrics_to_record(long, F.col("run_name"), "forest", {"task": "t-test against logistic"}), f"{folder}/runs")
    return verdicts


def bootstrap_ttest(spark: SparkSession, data_dir: str, alpha: float = bootstrap.ALPHA) -> DataFrame:
    """Forest against logistic model on the replicate F1 of their exported predictions; logs p-value and verdict."""
    verdict = bootstrap.pooled_t_test(bootstrap.bootstrap_f1(_exported(spark, data_dir)), "model", "f1", "logistic", "forest", alpha)
    return _log_verdicts(verdict, F.lit("all runs"), config.job_dir(spark, data_dir, "bootstrap_ttest"))


def compare_prediction_exports(spark: SparkSession, data_dir: str, alpha: float = bootstrap.ALPHA) -> DataFrame:
    """For each batch, whether the forest beats the logistic model, from the two runs' exported predictions.

    Replicates are drawn from each run's confusion counts, so their cost does not grow with the exported rows.  A batch
    with a run of one model only has no row.
    """
    batch = F.expr("substring(run_name, length(model) + 2)")  # a run is named by its model and batch
    rows = _exported(spark, data_dir).where(F.col("model").isin("logistic", "forest"))
    size = rows.groupBy("run_name").agg(F.first("model").alias("model"), F.count(F.lit(1)).alias("n"))
    drawn = bootstrap.bootstrap_f1_multinomial(rows, group="run_name").groupBy("run_name").agg(
        F.avg("f1").alias("mean"), F.var_samp("f1").alias("var"))
    found = size.join(metrics.f1_binary(rows, by=("run_name",)).select("run_name", "f1"), "run_name").join(drawn, "run_name")
    found = found.withColumn("batch", batch)

    def side(model: str, tag: str) -> DataFrame:
        return found.where(F.col("model") == model).select("batch", *(F.col(c).alias(f"{c}_{tag}") for c in ("n", "f1", "mean", "var")))

    pairs = side("logistic", "a").join(side("forest", "b"), "batch").withColumnsRenamed({"n_a": "rows_a", "n_b": "rows_b"})
    replicates = F.lit(bootstrap.REPLICATES)  # the test compares replicates, not exported rows
    verdicts = bootstrap.with_t_test(pairs.withColumns({"n_a": replicates, "n_b": replicates}), alpha).select(
        "batch", F.col("rows_a").alias("n_a"), F.col("rows_b").alias("n_b"), "f1_a", "f1_b", "mean_a", "mean_b", "var_a", "var_b",
        "t", "p_value", "reject")
    return _log_verdicts(verdicts, F.col("batch"), config.job_dir(spark, data_dir, "compared_exports"))


def metric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    config.checkpoint_root(spark)
    return bootstrap.kernel_density(bootstrap_f1(spark, data_dir).checkpoint(), "model", "f1")  # read twice, drawn once


def export_predictions(spark: SparkSession, data_dir: str, model: str | None = None,
                       run_name: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write label and prediction per model and run as CSV with a header, from the executors.

    Returns the rows read back from the written files.
    """
    out_dir = out_dir or config.job_dir(spark, data_dir, "predictions_csv")
    rows = _scores(spark, data_dir).where(F.col("prediction").isNotNull())
    if model is not None:
        rows = rows.where(F.col("model") == model)
    if run_name is not None:
        rows = rows.where(F.col("run_name") == run_name)
    csv_io.csv_sink(rows.select("model", "run_name", "tx_id", "tx_fraud", "prediction"), out_dir,
                    partition_by=["model", "run_name"], whole=model is None and run_name is None)
    back = csv_io.csv_scan(spark, out_dir, PREDICTION_EXPORT)
    if model is not None:
        back = back.where(F.col("model") == model)
    if run_name is not None:
        back = back.where(F.col("run_name") == run_name)
    return back.select("tx_id", "tx_fraud", "prediction")


# Reference SQL of the confusion counts and F1.
F1_BINARY_SQL = """
WITH c AS (SELECT model,
  count(*) FILTER (WHERE tx_fraud = 1 AND prediction = 1.0) AS tp,
  count(*) FILTER (WHERE tx_fraud <> 1 AND prediction = 1.0) AS fp,
  count(*) FILTER (WHERE tx_fraud = 1 AND prediction <> 1.0) AS fn,
  count(*) FILTER (WHERE tx_fraud <> 1 AND prediction <> 1.0) AS tn
  FROM scored_tx WHERE prediction IS NOT NULL GROUP BY model)
SELECT model, tp, fp, fn, tn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c
"""

# Reference SQL of the macro F1.
F1_MACRO_SQL = """
WITH c AS (SELECT model,
  count(*) FILTER (WHERE tx_fraud = 1 AND prediction = 1.0) AS tp,
  count(*) FILTER (WHERE tx_fraud <> 1 AND prediction = 1.0) AS fp,
  count(*) FILTER (WHERE tx_fraud = 1 AND prediction <> 1.0) AS fn,
  count(*) FILTER (WHERE tx_fraud <> 1 AND prediction <> 1.0) AS tn
  FROM scored_tx WHERE prediction IS NOT NULL GROUP BY model),
f AS (SELECT model,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_fraud,
  CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f1_genuine FROM c)
SELECT model, f1_fraud, f1_genuine, (f1_fraud + f1_genuine) / 2 AS f1_macro FROM f
"""

# Reference SQL of the probability RMSE.
SCORE_RMSE_SQL = """
SELECT model, count(*) AS n, sqrt(avg((probability - tx_fraud) ^ 2)) AS rmse
FROM scored_tx WHERE probability IS NOT NULL GROUP BY model
"""

# Reference SQL of card precision at 100.
CARD_PRECISION_SQL = """
WITH cards AS (SELECT model, tx_datetime::DATE AS day, customer_id, max(probability) AS score, max(tx_fraud) AS fraud
               FROM scored_tx WHERE probability IS NOT NULL GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model, day ORDER BY score DESC, customer_id) AS rn FROM cards),
daily AS (SELECT model, day, count(*) FILTER (WHERE rn <= 100 AND fraud = 1) / 100.0 AS prec FROM ranked GROUP BY 1, 2)
SELECT model, count(*) AS n_days, avg(prec) AS cp_at_k FROM daily GROUP BY model
"""

_CURVE_SQL = """
WITH pts AS (SELECT model, probability AS s, count(*) FILTER (WHERE tx_fraud = 1) AS pos,
                    count(*) FILTER (WHERE tx_fraud <> 1) AS neg
             FROM scored_tx WHERE probability IS NOT NULL GROUP BY model, probability),
cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
               sum(pos) OVER (PARTITION BY model) AS n_pos, sum(neg) OVER (PARTITION BY model) AS n_neg
        FROM pts WINDOW w AS (PARTITION BY model ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
pr AS (SELECT *, cum_pos / n_pos AS r, cum_pos / (cum_pos + cum_neg) AS p,
              (cum_pos - pos) / n_pos AS r0,
              CASE WHEN cum_pos - pos + cum_neg - neg > 0 THEN (cum_pos - pos) / (cum_pos - pos + cum_neg - neg)
                   ELSE cum_pos / (cum_pos + cum_neg) END AS p0
       FROM cum)
"""

# Reference SQL of the ROC AUC of the probabilities.
ROC_AUC_SQL = _CURVE_SQL + """
SELECT model, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_fraud,
       CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
            THEN sum(pos * (n_neg - cum_neg + 0.5 * neg)) / (max(n_pos) * max(n_neg)) END AS roc_auc
FROM pr GROUP BY model
"""

# Reference SQL of the PR AUC of the probabilities.
PR_AUC_SQL = _CURVE_SQL + """
SELECT model, CAST(sum(pos + neg) AS BIGINT) AS n,
       CASE WHEN max(n_pos) > 0 THEN sum((r - r0) * (p + p0) / 2) END AS pr_auc
FROM pr GROUP BY model
"""

# Reference SQL of the average precision.
AVERAGE_PRECISION_SQL = _CURVE_SQL + """
SELECT model, CASE WHEN max(n_pos) > 0 THEN sum((r - r0) * p) END AS average_precision FROM pr GROUP BY model
"""

# Reference SQL of the bootstrap F1 of every replicate.
BOOTSTRAP_F1_SQL = """
WITH rows AS (SELECT model, tx_id, tx_fraud, prediction,
                     row_number() OVER (PARTITION BY model ORDER BY tx_id) - 1 AS i,
                     count(*) OVER (PARTITION BY model) AS n
              FROM scored_tx WHERE prediction IS NOT NULL),
sizes AS (SELECT DISTINCT model, n FROM rows),
draws AS (SELECT s.model, b.range AS replicate, j.range AS draw, s.n FROM sizes s,
          range(0, 1000) b, LATERAL range(0, s.n) j),
picks AS (SELECT model, replicate,
          CAST(floor(n * ((('0x' || substr(md5('42:boot:' || model || ':' || replicate || ':' || draw), 1, 13))::BIGINT
                          + 0.5) / 4503599627370496.0)) AS BIGINT) AS i FROM draws),
hits AS (SELECT p.model, p.replicate,
          count(*) FILTER (WHERE r.tx_fraud = 1 AND r.prediction = 1.0) AS tp,
          count(*) FILTER (WHERE r.tx_fraud <> 1 AND r.prediction = 1.0) AS fp,
          count(*) FILTER (WHERE r.tx_fraud = 1 AND r.prediction <> 1.0) AS fn
         FROM picks p JOIN rows r ON p.model = r.model AND p.i = r.i GROUP BY p.model, p.replicate)
SELECT model, CAST(replicate AS INTEGER) AS replicate, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM hits
"""
