"""Flight duration models: least squares on distance, per-origin intercepts and a tuned elastic net."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The tuning grid: intercept or not, penalty strength and the L1 share of the penalty.
FIT_INTERCEPT = [True, False]
REG_PARAMS = [0.001, 0.01, 0.1, 1.0, 10.0]
ELASTIC_NET = [0.0, 0.25, 0.5, 0.75, 1.0]


def distance_pipeline(x: str = "mile", y: str = "duration") -> Pipeline:
    """Ordinary least squares of ``y`` on ``x`` with an intercept (normal equations, one pass)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=[x], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=y, regParam=0.0, solver="normal"),
    ])


def origin_stages(numeric: str = "mile", categorical: str = "org") -> list:
    """Index origins by falling frequency, one-hot them without the least frequent, assemble."""
    return [
        StringIndexer(inputCol=categorical, outputCol="org_idx", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["org_idx"], outputCols=["org_vec"], dropLast=True),
        VectorAssembler(inputCols=[numeric, "org_vec"], outputCol="features"),
    ]


def origin_pipeline(numeric: str = "mile", categorical: str = "org", y: str = "duration") -> Pipeline:
    return Pipeline(stages=origin_stages(numeric, categorical) + [
        LinearRegression(featuresCol="features", labelCol=y, regParam=0.0, solver="normal"),
    ])


def grid() -> list[tuple[bool, float, float]]:
    return [(fi, rp, en) for fi in FIT_INTERCEPT for rp in REG_PARAMS for en in ELASTIC_NET]


def grid_search(features: DataFrame, train: DataFrame, holdout: DataFrame, y: str = "duration",
                parallelism: int = 8) -> list[dict]:
    """Fit every grid setting on ``train`` and measure RMSE on ``holdout``.

    The feature stages are fitted once by the caller; only the last stage is tuned,
    on a cached feature table, with a few fits in flight at a time.
    """
    def one(setting):
        fi, rp, en = setting
        lr = LinearRegression(featuresCol="features", labelCol=y, fitIntercept=fi, regParam=rp,
                              elasticNetParam=en)
        model = lr.fit(train)
        pred = model.transform(holdout)
        err = F.col("prediction") - F.col(y)
        value = pred.agg(F.sqrt(F.avg(err * err))).first()[0]
        return {"fit_intercept": fi, "reg_param": rp, "elastic_net": en, "holdout_rmse": value}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, grid()))


def fitted_linear(model: PipelineModel):
    return model.stages[-1]
