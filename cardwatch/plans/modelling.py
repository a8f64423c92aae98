"""Feature tables, model training, saved-model scoring, periodic retraining and model comparison."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.evaluation import bootstrap, metrics
from cardwatch.ml import classifiers, runs
from cardwatch.ml.features import as_array, calendar_encoder, complete_rows, feature_stages
from cardwatch.operators.dedupe import dedupe_by_key
from cardwatch.operators.sampling import train_valid_split as split_rows
from cardwatch.plans.preparation import prepared_frame
from cardwatch.schemas import NUMERIC_FEATURES
from cardwatch.sources import csv as csv_io
from cardwatch.sources.tables import read_table, replace_batches, stored

log = logging.getLogger(__name__)

SPLIT_SEED = 26
VALID_SHARE = 0.2


def model_input(spark: SparkSession, data_dir: str, rejects_dir: str | None = None,
                window: tuple[str, int] | None = None) -> DataFrame:
    """Prepared rows of all batches (or of one date window) with their split; null features rejected.

    The prepared rows are stored once (in the session's checkpoint folder), so
    the rejects, the fit's passes and the scoring all read the same materialised
    rows instead of repeating the deduplication and joins.  With ``rejects_dir``
    the rows that have a null feature are written there.
    """
    prepared = prepared_frame(spark, data_dir)
    if window is not None:
        start, days = window
        lo = F.to_timestamp_ntz(F.lit(start))
        prepared = prepared.where(
            (F.col("tx_datetime") >= lo) & (F.col("tx_datetime") < F.timestamp_add("DAY", F.lit(days), lo))
        )
    flagged = stored(split_rows(complete_rows_flag(prepared), "tx_id", VALID_SHARE, SPLIT_SEED))
    if rejects_dir is not None:
        flagged.where(~F.col("_complete")).select(*prepared.columns).write.mode("overwrite").parquet(rejects_dir)
    return flagged.where(F.col("_complete")).drop("_complete")


def complete_rows_flag(prepared: DataFrame) -> DataFrame:
    """Adds ``_complete``: no null among the model's input columns."""
    ok = F.lit(True)
    for c in NUMERIC_FEATURES + ["hour", "day_of_week"]:
        ok = ok & F.col(c).isNotNull()
    return prepared.withColumn("_complete", ok)


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = dedupe_by_key(read_table(spark, data_dir, "card_tx").select("tx_id"), "tx_id")
    return split_rows(tx, "tx_id", VALID_SHARE, SPLIT_SEED).select("tx_id", "u", "split")


def one_hot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardwatch.functions import calendar

    tx = dedupe_by_key(read_table(spark, data_dir, "card_tx").select("tx_id", "tx_datetime"), "tx_id")
    tx = tx.select(
        "tx_id",
        calendar.hour_of_day(F.col("tx_datetime")).alias("hour"),
        calendar.day_of_week(F.col("tx_datetime")).alias("day_of_week"),
    )
    encoded = calendar_encoder(spark).transform(tx)
    return encoded.select("tx_id", as_array("hour_vec").alias("hour_vec"), as_array("weekday_vec").alias("weekday_vec"))


def _fitted_features(spark: SparkSession, rows: DataFrame, fit_rows: DataFrame):
    return Pipeline(stages=feature_stages(spark, scaled=True)).fit(fit_rows).transform(rows)


def min_max_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numbers scaled to the range of the training rows; rows with nulls go to rejects."""
    rows = model_input(spark, data_dir, config.job_dir(spark, data_dir, "feature_rejects"))
    out = _fitted_features(spark, rows, rows.where(F.col("split") == "train"))
    scaled = as_array("scaled")
    return out.select("tx_id", *[scaled[i].alias(c) for i, c in enumerate(NUMERIC_FEATURES)])


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_input(spark, data_dir)
    out = _fitted_features(spark, rows, rows.where(F.col("split") == "train"))
    return out.select("tx_id", as_array("features").alias("features"), "tx_fraud")


def scaled_features_all_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table with scaling fitted on all rows, written as Parquet per batch."""
    out_dir = out_dir or config.job_dir(spark, data_dir, "features_all_rows")
    prepared = prepared_frame(spark, data_dir, keep_batch=True)
    rows, _ = complete_rows(prepared)
    out = _fitted_features(spark, rows, rows).select(
        "tx_id", as_array("features").alias("features"), "tx_fraud", "batch_name"
    )
    return replace_batches(out, out_dir, None).select("tx_id", "features", "tx_fraud")


def _train(spark: SparkSession, data_dir: str, kind: str, rows: DataFrame | None = None):
    """Fit one model kind on the training rows; save it, export and record its validation run.

    ``rows`` is the model input when the caller already built it (several models on
    one split share one materialised input).
    """
    base = config.job_dir(spark, data_dir, f"models/{kind}")
    if rows is None:
        rows = model_input(spark, data_dir, f"{base}/rejects")
    train = rows.where(F.col("split") == "train")
    valid = rows.where(F.col("split") == "valid")
    pipeline = classifiers.logistic_pipeline(spark) if kind == "logistic" else classifiers.forest_pipeline(spark)
    model = classifiers.fit(pipeline, train)
    classifiers.save(model, f"{base}/model")
    keep = ["tx_id", "tx_fraud", "customer_id", "tx_datetime"]
    scored_valid = classifiers.score(model, valid, keep)
    scored_valid.write.mode("overwrite").parquet(f"{base}/validation_scores")
    scored_valid = spark.read.parquet(f"{base}/validation_scores")
    csv_io.csv_sink(scored_valid.select("tx_id", "tx_fraud", "prediction"), f"{base}/validation_predictions_csv")
    scored_train = classifiers.score(model, train, ["tx_id", "tx_fraud"])
    record_run(model, kind, scored_train, scored_valid, f"{base}/runs", f"{kind} all batches")
    return model, scored_valid


def record_run(model, kind: str, scored_train: DataFrame, scored_valid: DataFrame, runs_dir: str,
               run_name: str) -> None:
    """Append PR AUC and ROC AUC of the hard predictions on training and validation rows."""
    both = scored_train.withColumn("_split", F.lit("train")).unionByName(
        scored_valid.select(*scored_train.columns).withColumn("_split", F.lit("valid"))
    )
    areas = metrics.curve_areas(both, "tx_fraud", "prediction", by=["_split"])
    long = areas.select(F.explode(F.array(
        F.struct(F.concat(F.col("_split"), F.lit("_pr_auc")).alias("metric"), F.col("pr_auc").alias("value")),
        F.struct(F.concat(F.col("_split"), F.lit("_roc_auc")).alias("metric"), F.col("roc_auc").alias("value")),
    )).alias("m")).select("m.*")
    params = {k.name: v for k, v in model.stages[-1].extractParamMap().items()
              if isinstance(v, (int, float, str, bool))}
    runs.append_run(runs.long_metrics_to_record(long, run_name, kind, params), runs_dir)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _train(spark, data_dir, "logistic")
    return scored.select("tx_id", "tx_fraud", "probability", "prediction")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _train(spark, data_dir, "forest")
    return scored.select("tx_id", "tx_fraud", "probability", "prediction", "leaf_ids")


def saved_model_path(spark: SparkSession, data_dir: str, kind: str = "logistic") -> str:
    """Folder of a saved model; the model is trained first when it is not there yet."""
    path = config.job_dir(spark, data_dir, f"models/{kind}") + "/model"
    if not config.path_exists(spark, path + "/metadata"):
        _train(spark, data_dir, kind)
    return path


def score_saved_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the saved logistic pipeline and score every prepared row; write the scores."""
    model = classifiers.load(saved_model_path(spark, data_dir, "logistic"))
    out_dir = out_dir or config.job_dir(spark, data_dir, "saved_model_scores")
    rows = model_input(spark, data_dir, out_dir + "_rejects")
    classifiers.score(model, rows, ["tx_id"]).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("tx_id", "probability", "prediction")


def retrain_by_period(spark: SparkSession, data_dir: str, start: str = "2018-06-17", days: int = 7,
                      parallelism: int = 4) -> DataFrame:
    """Refit the logistic model on each window of ``days`` days alone and report its validation metrics.

    The model input is built once and stored with one folder per window, so each fit
    reads its own rows only; the fits are independent jobs, a few in flight at a time.  A window
    without both classes among its training rows is skipped.  Every window's
    validation predictions are written, and the report is computed from them in one
    grouped job, so each metric can be recomputed from the written predictions.
    """
    base = config.job_dir(spark, data_dir, "retrain_by_period")
    first = F.to_date(F.lit(start))
    offset = F.datediff(F.to_date("tx_datetime"), first)
    dated = model_input(spark, data_dir).where(offset >= 0).withColumn(
        "window_start", F.date_add(first, (F.floor(offset / F.lit(days)) * F.lit(days)).cast("int"))
    )
    dated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("window_start").parquet(f"{base}/rows")
    rows = spark.read.schema(dated.schema).parquet(f"{base}/rows")
    counts = rows.where(F.col("split") == "train").groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_train"),
        F.count_if(F.col("tx_fraud") == 1).alias("p"),
        F.count_if(F.col("tx_fraud") != 1).alias("n"),
    ).collect()
    windows = sorted(r["window_start"] for r in counts if r["p"] and r["n"])
    n_train = {r["window_start"]: r["n_train"] for r in counts}

    def fit_window(w_start):
        in_window = rows.where(F.col("window_start") == F.lit(w_start))
        model = classifiers.fit(classifiers.logistic_pipeline(spark), in_window.where(F.col("split") == "train"))
        valid = in_window.where(F.col("split") == "valid")
        classifiers.score(model, valid, ["window_start", "tx_id", "tx_fraud"]).write.mode("overwrite").parquet(
            f"{base}/predictions/window={w_start.isoformat()}"
        )
        return w_start

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        done = list(pool.map(fit_window, windows))
    schema = ("window_start date, n_train bigint, n_valid bigint, valid_f1 double, "
              "valid_pr_auc double, valid_roc_auc double")
    if not done:
        return spark.createDataFrame([], schema)
    preds = spark.read.parquet(*[f"{base}/predictions/window={w.isoformat()}" for w in done])
    by = ["window_start"]
    f1 = metrics.f1_binary(preds, by=by).select(*by, F.col("f1").alias("valid_f1"))
    areas = metrics.curve_areas(preds, by=by).select(
        *by, "n", F.col("pr_auc").alias("valid_pr_auc"), F.col("roc_auc").alias("valid_roc_auc"))
    sizes = spark.createDataFrame([(w, int(n_train[w])) for w in done], "window_start date, n_train bigint")
    # a window may have no validation rows to rate
    report = sizes.join(f1, by, "left").join(areas, by, "left").select(
        "window_start", "n_train", F.coalesce("n", F.lit(0)).alias("n_valid"), "valid_f1", "valid_pr_auc", "valid_roc_auc"
    )
    report.write.mode("overwrite").parquet(f"{base}/report")
    report = spark.read.parquet(f"{base}/report")
    long = report.select("window_start", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("n_train", "n_valid", "valid_f1", "valid_pr_auc", "valid_roc_auc")
    ])).alias("m")).select("window_start", "m.*")
    record = runs.long_metrics_to_record(long, F.concat(F.lit("logistic "), F.col("window_start").cast("string")), "logistic",
                                         {"days": days, "start": start})
    runs.append_run(record, f"{base}/runs")
    return report


def compare_models(spark: SparkSession, data_dir: str, replicates: int = bootstrap.REPLICATES,
                   alpha: float = bootstrap.ALPHA) -> DataFrame:
    """Train both models on one split, bootstrap their validation F1 and test whether the forest is better.

    Also bounds the paired F1 difference (forest minus logistic) with replicates that
    draw validation rows jointly, so each draw carries both models' predictions.
    """
    rows = model_input(spark, data_dir, config.job_dir(spark, data_dir, "compare_models_rejects"))
    # the two fits are independent jobs over the same materialised input
    with ThreadPoolExecutor(max_workers=2) as pool:
        fits = list(pool.map(lambda kind: _train(spark, data_dir, kind, rows), ["logistic", "forest"]))
    (_, logistic), (_, forest) = fits
    both = logistic.select("tx_id", "tx_fraud", F.lit("logistic").alias("model"), "prediction").unionByName(
        forest.select("tx_id", "tx_fraud", F.lit("forest").alias("model"), "prediction")
    )
    f1_all = metrics.f1_binary(both).select("model", "f1")
    reps = bootstrap.bootstrap_f1(both, replicates=replicates)
    test = bootstrap.pooled_t_test(reps, "model", "f1", "logistic", "forest", alpha)
    paired = logistic.select("tx_id", "tx_fraud", F.col("prediction").alias("pred_l")).join(
        forest.select("tx_id", F.col("prediction").alias("pred_f")), "tx_id"
    ).withColumn("model", F.lit("paired"))
    y = F.col("tx_fraud") == 1
    answers = [(fraud, by_l, by_f) for fraud in (True, False) for by_l in (True, False) for by_f in (True, False)]
    kinds = [(y == fraud) & ((F.col("pred_l") == 1.0) == by_l) & ((F.col("pred_f") == 1.0) == by_f) for fraud, by_l, by_f in answers]
    drawn = bootstrap.count_drawn(paired, kinds, "model", ("tx_id", "tx_fraud", "pred_l", "pred_f"), replicates, bootstrap.SEED, "pair")

    def total(fraud: bool, flagged: bool, model: int):
        return sum(F.col("counts")[i] for i, a in enumerate(answers) if a[0] == fraud and a[model] == flagged)

    per_rep = drawn.select(*(
        total(fraud, flagged, model).alias(f"{cell}_{m}") for model, m in ((1, "l"), (2, "f"))
        for cell, fraud, flagged in (("tp", True, True), ("fp", False, True), ("fn", True, False))))
    diff = metrics.f1_from_counts(F.col("tp_f"), F.col("fp_f"), F.col("fn_f")) - metrics.f1_from_counts(
        F.col("tp_l"), F.col("fp_l"), F.col("fn_l"))
    bounds = per_rep.agg(F.percentile(diff, F.array(F.lit(0.025), F.lit(0.975))).alias("_q"))
    sizes = rows.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "valid").alias("n_valid")
    )
    f1s = f1_all.groupBy().agg(
        F.max(F.when(F.col("model") == "logistic", F.col("f1"))).alias("f1_logistic"),
        F.max(F.when(F.col("model") == "forest", F.col("f1"))).alias("f1_forest"),
    )
    row = (
        sizes.withColumn("_k", F.lit(1))
        .join(f1s.withColumn("_k", F.lit(1)), "_k")
        .join(test.select("p_value", "reject").withColumn("_k", F.lit(1)), "_k")
        .join(bounds.withColumn("_k", F.lit(1)), "_k")
    )
    result = row.select(
        "n_train", "n_valid", "f1_logistic", "f1_forest", "p_value", "reject",
        F.col("_q")[0].alias("diff_low"), F.col("_q")[1].alias("diff_high"),
    )
    out = config.job_dir(spark, data_dir, "compare_models")
    result.write.mode("overwrite").parquet(out)
    verdict = spark.read.parquet(out)
    first = verdict.first()
    if first is not None:
        log.info("forest better than logistic: %s (p = %s)", first["reject"], first["p_value"])
    return verdict


# Reference SQL of the keyed split.
SPLIT_SQL = """
WITH t AS (SELECT DISTINCT tx_id FROM card_tx),
u AS (SELECT tx_id, (('0x' || substr(md5('26:split:' || tx_id), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u FROM t)
SELECT tx_id, u, CASE WHEN u >= 0.8 THEN 'valid' ELSE 'train' END AS split FROM u
"""
