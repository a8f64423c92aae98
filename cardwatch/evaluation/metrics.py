"""Classification and regression metrics computed by Spark, grouped by any columns.

Every metric takes ``by`` (for example the model name) and returns one row per
group, so many models, runs or periods are scored in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.running import running_totals
from cardwatch.operators.sampling import lowest_n_per_group
from cardwatch.sources.tables import stored


# Curves with at most this many (group, score) points are summed with a window per
# group; larger ones with the distributed running totals.
SMALL_CURVE_POINTS = 50_000


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def confusion_counts(df: DataFrame, label: str, prediction: str, by: list[str]) -> DataFrame:
    """tp, fp, fn, tn per group; positive means label 1 and prediction 1.0."""
    y = F.col(label) == 1
    p = F.col(prediction) == 1.0
    return df.groupBy(*by).agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """``2tp / (2tp + fp + fn)``, 0 when the denominator is 0."""
    den = F.lit(2) * tp + fp + fn
    return F.coalesce(_safe_ratio((F.lit(2) * tp).cast("double"), den.cast("double")), F.lit(0.0))


def f1_binary(df: DataFrame, label: str = "tx_fraud", prediction: str = "prediction", by=("model",)) -> DataFrame:
    c = confusion_counts(df.where(F.col(prediction).isNotNull()), label, prediction, list(by))
    return c.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


def f1_macro(df: DataFrame, label: str = "tx_fraud", prediction: str = "prediction", by=("model",)) -> DataFrame:
    c = confusion_counts(df.where(F.col(prediction).isNotNull()), label, prediction, list(by))
    fraud = f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"))
    genuine = f1_from_counts(F.col("tn"), F.col("fn"), F.col("fp"))
    return c.select(*by, fraud.alias("f1_fraud"), genuine.alias("f1_genuine")).withColumn(
        "f1_macro", (F.col("f1_fraud") + F.col("f1_genuine")) / F.lit(2.0)
    )


def rmse(df: DataFrame, label: str, prediction: str, by=("model",)) -> DataFrame:
    err = F.col(prediction) - F.col(label).cast("double")
    return df.where(F.col(prediction).isNotNull() & F.col(label).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def score_curve(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    """One row per group and distinct score, descending, with running counts.

    Columns: ``pos``, ``neg`` at the score; ``cum_pos``, ``cum_neg`` over scores at
    or above it; and the group totals ``n_pos``, ``n_neg``.
    """
    y = F.col(label) == 1
    # stored, as they are read several times and the scores may be costly to compute
    points = stored(df.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(y).cast("double").alias("pos"), F.count_if(~y).cast("double").alias("neg")
    ))
    n_points = points.count()
    if n_points <= SMALL_CURVE_POINTS:
        # few distinct scores (hard predictions, coarse scores): a window per group is cheap
        w = Window.partitionBy(*by).orderBy(F.col("_s").desc()).rowsBetween(Window.unboundedPreceding, 0)
        curve = points.withColumn("cum_pos", F.sum("pos").over(w)).withColumn("cum_neg", F.sum("neg").over(w))
    else:
        curve = running_totals(points, list(by), ["_s"], ["pos", "neg"], descending=True)
    totals = points.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    return curve.join(totals, list(by))


def roc_auc(df: DataFrame, label: str = "tx_fraud", score: str = "probability", by=("model",)) -> DataFrame:
    """Chance that a fraud scores above a genuine row, ties counting one half; null without both classes."""
    by = list(by)
    curve = score_curve(df, label, score, by)
    # negatives strictly below this score = all negatives minus those at or above it
    below = F.col("n_neg") - F.col("cum_neg")
    contrib = F.col("pos") * (below + F.lit(0.5) * F.col("neg"))
    agg = curve.groupBy(*by).agg(
        F.sum(contrib).alias("_area"), F.first("n_pos").alias("_p"), F.first("n_neg").alias("_n")
    )
    counts = df.where(F.col(score).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_fraud")
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.try_divide(F.col("_area"), F.col("_p") * F.col("_n")))
    return counts.join(agg.select(*by, auc.alias("roc_auc")), by, "left").select(*by, "n", "n_fraud", "roc_auc")


def _pr_points(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    curve = score_curve(df, label, score, by)
    recall = F.try_divide(F.col("cum_pos"), F.col("n_pos"))
    precision = F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    prev_pos = F.col("cum_pos") - F.col("pos")
    prev_all = prev_pos + F.col("cum_neg") - F.col("neg")
    prev_recall = F.try_divide(prev_pos, F.col("n_pos"))
    # the curve starts at recall 0 with the first point's precision
    prev_precision = F.when(prev_all > 0, F.try_divide(prev_pos, prev_all)).otherwise(precision)
    return curve.select(
        *by, "n_pos", recall.alias("r"), precision.alias("p"),
        prev_recall.alias("r0"), prev_precision.alias("p0"),
    )


def pr_auc(df: DataFrame, label: str = "tx_fraud", score: str = "probability", by=("model",)) -> DataFrame:
    """Trapezoid area under the precision-recall curve of each group; null without frauds."""
    by = list(by)
    pts = _pr_points(df, label, score, by)
    area = (F.col("r") - F.col("r0")) * (F.col("p") + F.col("p0")) / F.lit(2.0)
    agg = pts.groupBy(*by).agg(F.sum(area).alias("_a"), F.first("n_pos").alias("_p"))
    counts = df.where(F.col(score).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(
        agg.select(*by, F.when(F.col("_p") > 0, F.col("_a")).alias("pr_auc")), by, "left"
    ).select(*by, "n", "pr_auc")


def average_precision(df: DataFrame, label: str = "tx_fraud", score: str = "probability", by=("model",)) -> DataFrame:
    """Sum over thresholds of the recall gained times the precision there."""
    by = list(by)
    pts = _pr_points(df, label, score, by)
    agg = pts.groupBy(*by).agg(
        F.sum((F.col("r") - F.col("r0")) * F.col("p")).alias("_a"), F.first("n_pos").alias("_p")
    )
    return agg.select(*by, F.when(F.col("_p") > 0, F.col("_a")).alias("average_precision"))


def curve_areas(df: DataFrame, label: str = "tx_fraud", score: str = "probability", by=("model",)) -> DataFrame:
    """ROC AUC and PR AUC of each group from one shared curve table: ``n``, ``roc_auc``, ``pr_auc``."""
    by = list(by)
    curve = score_curve(df, label, score, by)
    recall = F.try_divide(F.col("cum_pos"), F.col("n_pos"))
    precision = F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    prev_pos = F.col("cum_pos") - F.col("pos")
    prev_all = prev_pos + F.col("cum_neg") - F.col("neg")
    prev_recall = F.try_divide(prev_pos, F.col("n_pos"))
    prev_precision = F.when(prev_all > 0, F.try_divide(prev_pos, prev_all)).otherwise(precision)
    below = F.col("n_neg") - F.col("cum_neg")
    agg = curve.groupBy(*by).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"),
        F.sum(F.col("pos") * (below + F.lit(0.5) * F.col("neg"))).alias("_roc"),
        F.sum((recall - prev_recall) * (precision + prev_precision) / F.lit(2.0)).alias("_pr"),
        F.first("n_pos").alias("_p"), F.first("n_neg").alias("_n"),
    )
    return agg.select(
        *by, "n",
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.try_divide(F.col("_roc"), F.col("_p") * F.col("_n"))).alias("roc_auc"),
        F.when(F.col("_p") > 0, F.col("_pr")).alias("pr_auc"),
    )


def card_precision_at_k(df: DataFrame, k: int = 100, card: str = "customer_id", ts: str = "tx_datetime",
                        label: str = "tx_fraud", score: str = "probability", by=("model",), day: str | None = None) -> DataFrame:
    """Daily share of defrauded cards among the k highest-scored cards, averaged over days.

    Days are the dates of ``ts``, or the values of the column ``day`` where it is given.

    Each card's day is one row (its highest score and label).  The per-day top k is a
    ``row_number() <= k`` filter, which Spark evaluates with a partial group limit
    before the shuffle, so a day with many cards never reaches one task whole.
    """
    by = list(by)
    cards = df.where(F.col(score).isNotNull()).groupBy(*by, (F.to_date(ts) if day is None else F.col(day)).alias("_day"), card).agg(
        F.max(score).alias("_score"), F.max(label).alias("_fraud")
    )
    top = lowest_n_per_group(cards, by + ["_day"], [F.col("_score").desc(), F.col(card).asc()], k)
    days = cards.select(*by, "_day").distinct()
    hits = top.groupBy(*by, "_day").agg(F.sum(F.when(F.col("_fraud") == 1, 1).otherwise(0)).alias("_hits"))
    per_day = days.join(hits, by + ["_day"], "left").select(
        *by, (F.coalesce(F.col("_hits"), F.lit(0)) / F.lit(float(k))).alias("_prec")
    )
    return per_day.groupBy(*by).agg(F.count(F.lit(1)).alias("n_days"), F.avg("_prec").alias("cp_at_k"))
