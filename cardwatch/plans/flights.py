"""Flight duration models: fit, save, reload and tune."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.hashing import keyed_uniform
from cardwatch.ml import regression, runs
from cardwatch.sources.tables import read_table

log = logging.getLogger(__name__)


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _linear_path(spark: SparkSession, data_dir: str) -> str:
    return config.job_dir(spark, data_dir, "models/flights_linear")


def flights_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of duration on distance; saves the model and records its RMSE."""
    rows = _flights(spark, data_dir).where(F.col("mile").isNotNull() & F.col("duration").isNotNull())
    model = regression.distance_pipeline().fit(rows)
    base = _linear_path(spark, data_dir)
    model.write().overwrite().save(base + "/model")
    lr = regression.fitted_linear(model)
    pred = model.transform(rows)
    err = F.col("prediction") - F.col("duration")
    summary = pred.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")).select(
        "n", F.lit(float(lr.coefficients[0])).alias("slope"), F.lit(float(lr.intercept)).alias("intercept"), "rmse"
    )
    summary.write.mode("overwrite").parquet(base + "/summary")
    summary = spark.read.parquet(base + "/summary")
    long = summary.select(F.col("rmse").alias("value"), F.lit("rmse").alias("metric"))
    runs.append_run(runs.long_metrics_to_record(long, "flights linear", "linear", {"features": "mile"}), base + "/runs")
    return summary


def flights_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shared slope and one intercept per origin airport; saves the model with its indexing."""
    rows = _flights(spark, data_dir).where(
        F.col("org").isNotNull() & F.col("mile").isNotNull() & F.col("duration").isNotNull()
    )
    model = regression.origin_pipeline().fit(rows)
    model.write().overwrite().save(config.job_dir(spark, data_dir, "models/flights_by_origin") + "/model")
    indexer, lr = model.stages[0], model.stages[-1]
    coefs = [float(c) for c in lr.coefficients]
    labels = list(indexer.labels)
    # indicator i belongs to the i-th most frequent origin; the last origin has none
    offsets = {org: (coefs[1 + i] if i < len(labels) - 1 else 0.0) for i, org in enumerate(labels)}
    offset_col = F.create_map(*[x for org, off in offsets.items() for x in (F.lit(org), F.lit(off))])
    counts = rows.groupBy("org").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "org", "n", F.lit(coefs[0]).alias("slope"),
        (F.lit(float(lr.intercept)) + offset_col[F.col("org")]).alias("org_intercept"),
    )


def index_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin index by falling frequency, ties by origin in byte order."""
    counts = _flights(spark, data_dir).where(F.col("org").isNotNull()).groupBy("org").agg(
        F.count(F.lit(1)).alias("n")
    )
    from cardwatch.operators.ordering import chronological_ids

    ranked = chronological_ids(
        counts.withColumn("_neg", -F.col("n")).withColumn("_bytes", F.encode("org", "UTF-8")),
        ["_neg", "_bytes"], "org_idx",
    )
    return ranked.select("org", "n", F.col("org_idx").cast("int"))


def flights_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of each grid setting; the best is refitted on all rows and saved."""
    rows = _flights(spark, data_dir).where(
        F.col("org").isNotNull() & F.col("mile").isNotNull() & F.col("duration").isNotNull()
    )
    stages = Pipeline(stages=regression.origin_stages()).fit(rows)
    table = stages.transform(rows).select(
        "features", "duration", (keyed_uniform(0, "split", F.col("flight_id")) >= F.lit(0.8)).alias("_holdout")
    ).checkpoint(eager=True)
    train = table.where(~F.col("_holdout"))
    holdout = table.where(F.col("_holdout"))
    results = regression.grid_search(table, train, holdout)
    best = min(results, key=lambda r: (r["holdout_rmse"], not r["fit_intercept"], r["reg_param"], r["elastic_net"]))
    for r in results:
        r["chosen"] = r is best
        log.info("setting %s hold-out RMSE %s", {k: r[k] for k in ("fit_intercept", "reg_param", "elastic_net")},
                 r["holdout_rmse"])
    from pyspark.ml.regression import LinearRegression

    final = LinearRegression(featuresCol="features", labelCol="duration", fitIntercept=best["fit_intercept"],
                             regParam=best["reg_param"], elasticNetParam=best["elastic_net"]).fit(table)
    PipelineModel(stages=list(stages.stages) + [final]).write().overwrite().save(
        config.job_dir(spark, data_dir, "models/flights_grid_search") + "/model"
    )
    return spark.createDataFrame(
        [(r["fit_intercept"], float(r["reg_param"]), float(r["elastic_net"]), float(r["holdout_rmse"]), r["chosen"])
         for r in results],
        "fit_intercept boolean, reg_param double, elastic_net double, holdout_rmse double, chosen boolean",
    )


def flights_score_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flight with a distance using the saved distance model."""
    path = _linear_path(spark, data_dir) + "/model"
    if not config.path_exists(spark, path + "/metadata"):
        flights_linear(spark, data_dir)
    model = PipelineModel.load(path)
    rows = _flights(spark, data_dir).where(F.col("mile").isNotNull())
    return model.transform(rows).select("flight_id", "duration", "prediction")


# Reference SQL of the least-squares fit of duration on distance.
FLIGHTS_LINEAR_SQL = """
WITH r AS (SELECT mile, duration FROM flights WHERE mile IS NOT NULL AND duration IS NOT NULL),
f AS (SELECT count(*) AS n, regr_slope(duration, mile) AS slope, regr_intercept(duration, mile) AS intercept FROM r)
SELECT f.n, f.slope, f.intercept,
       sqrt(avg((r.duration - (f.intercept + f.slope * r.mile)) ^ 2)) AS rmse
FROM r, f GROUP BY f.n, f.slope, f.intercept
"""

# Reference SQL of the origin index.
INDEX_ORIGINS_SQL = """
SELECT org, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, encode(org)) - 1 AS INTEGER) AS org_idx
FROM flights WHERE org IS NOT NULL GROUP BY org
"""
