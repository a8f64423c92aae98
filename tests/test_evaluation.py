import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from cardwatch.evaluation import metrics


def _hard(spark, tp, fp, fn, tn):
    rows = [(1, 1.0)] * tp + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(0, 0.0)] * tn
    return spark.createDataFrame([("m", y, p, p) for y, p in rows],
                                 "model string, tx_fraud int, prediction double, probability double")


def _one(df, col):
    return df.first()[col]


def test_hard_label_metrics(spark):
    df = _hard(spark, 3, 1, 2, 14)
    assert _one(metrics.roc_auc(df, score="prediction"), "roc_auc") == pytest.approx(0.766667, abs=1e-6)
    assert _one(metrics.pr_auc(df, score="prediction"), "pr_auc") == pytest.approx(0.65, abs=1e-9)
    assert _one(metrics.f1_binary(df), "f1") == pytest.approx(0.666667, abs=1e-6)
    assert _one(metrics.f1_macro(df), "f1_macro") == pytest.approx(0.784946, abs=1e-6)


def test_nothing_predicted_positive(spark):
    df = _hard(spark, 0, 0, 5, 15)
    assert _one(metrics.roc_auc(df, score="prediction"), "roc_auc") == pytest.approx(0.5)
    assert _one(metrics.pr_auc(df, score="prediction"), "pr_auc") == pytest.approx(0.25)
    assert _one(metrics.f1_binary(df), "f1") == 0.0


def test_scored_curve_metrics(spark):
    pts = [(1, .9), (0, .8), (1, .7), (0, .7), (1, .3), (0, .1)]
    df = spark.createDataFrame([("m", y, s) for y, s in pts], "model string, tx_fraud int, probability double")
    assert _one(metrics.roc_auc(df), "roc_auc") == pytest.approx(0.611111, abs=1e-6)
    assert _one(metrics.pr_auc(df), "pr_auc") == pytest.approx(0.683333, abs=1e-6)
    assert _one(metrics.average_precision(df), "average_precision") == pytest.approx(0.7)


def test_metrics_agree_with_spark_evaluators(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [("m", (i * 7) % 3 == 0 and 1 or 0, round(((i * 37) % 101) / 101, 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "model string, tx_fraud int, probability double")
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="tx_fraud", numBins=0)
    lab = df.withColumn("tx_fraud", F.col("tx_fraud").cast("double"))
    assert _one(metrics.roc_auc(df), "roc_auc") == pytest.approx(ev.evaluate(lab, {ev.metricName: "areaUnderROC"}))
    assert _one(metrics.pr_auc(df), "pr_auc") == pytest.approx(ev.evaluate(lab, {ev.metricName: "areaUnderPR"}))


def test_card_precision_at_k(spark):
    t = dt.datetime(2018, 6, 17, 10)
    rows = [(1, .9, 0), (1, .2, 1), (2, .8, 0), (3, .7, 1)]
    df = spark.createDataFrame([("m", c, t, y, p) for c, p, y in rows],
                               "model string, customer_id bigint, tx_datetime timestamp_ntz, tx_fraud int, probability double")
    r = metrics.card_precision_at_k(df, k=2).first()
    assert (r.n_days, r.cp_at_k) == (1, 0.5)


def _u(*parts):
    h = int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:13], 16)
    return (h + 0.5) / 2**52


def test_shared_curve_gives_both_areas(spark):
    pts = [(1, .9), (0, .8), (1, .7), (0, .7), (1, .3), (0, .1)]
    df = spark.createDataFrame([("m", y, s) for y, s in pts], "model string, tx_fraud int, probability double")
    r = metrics.curve_areas(df).first()
    assert r.roc_auc == pytest.approx(0.611111, abs=1e-6)
    assert r.pr_auc == pytest.approx(0.683333, abs=1e-6)
    assert r.n == 6


def test_scores_of_a_curve_are_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return i % 2 / 1

    rows = spark.range(100).select(F.lit("m").alias("model"), (F.col("id") % 3 == 0).cast("int").alias("tx_fraud"), score("id").alias("probability"))
    assert metrics.curve_areas(rows.where("probability >= 0")).first().n == 100
    once = calls.value
    calls.value = 0
    rows.where("probability >= 0").groupBy("probability").count().collect()
    assert once == calls.value


def test_density_draws_the_replicates_once(spark, sf_small):
    from cardwatch.plans import evaluation

    density = evaluation.metric_density(spark, sf_small)
    assert "MapInArrow" not in density._jdf.queryExecution().executedPlan().toString()
