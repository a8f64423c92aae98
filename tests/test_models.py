import hashlib
import math

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.ml import regression
from cardwatch.ml.features import as_array, calendar_encoder, feature_stages
from cardwatch.plans import flights, modelling


def test_calendar_encoder_widths(spark):
    df = spark.createDataFrame([(23, 7), (0, 1)], "hour int, day_of_week int")
    rows = calendar_encoder(spark).transform(df).select(
        as_array("hour_vec").alias("h"), as_array("weekday_vec").alias("w")).collect()
    assert len(rows[0].h) == 23 and len(rows[0].w) == 7
    assert sum(rows[0].h) == 0 and sum(rows[0].w) == 0
    full = rows[1].h + rows[1].w
    assert [i for i, v in enumerate(full) if v] == [0, 24]


def test_min_max_scaling_fitted_on_training_rows(spark):
    names = ["tx_amount", "x_customer_id", "y_customer_id", "mean_amount", "std_amount",
             "mean_nb_tx_per_day", "x_terminal_id", "y_terminal_id"]
    cols = ", ".join(f"{n} double" for n in names)
    train = spark.createDataFrame([(0, 1, 0.0) + (3.0,) * 7, (0, 1, 10.0) + (3.0,) * 7],
                                  f"hour int, day_of_week int, {cols}")
    model = Pipeline(stages=feature_stages(spark, scaled=True)).fit(train)
    test = spark.createDataFrame([(0, 1, 20.0) + (9.0,) * 7], f"hour int, day_of_week int, {cols}")
    scaled = model.transform(test).select(as_array("scaled").alias("s")).first().s
    assert scaled[0] == 2.0 and scaled[1] == 0.5


def test_forest_has_ten_trees_and_beats_chance(spark, sf_mid):
    out = modelling.train_forest(spark, sf_mid)
    first = out.first()
    assert len(first.leaf_ids) == 10
    from cardwatch.evaluation import metrics

    auc = metrics.roc_auc(out.withColumn("model", F.lit("forest"))).first().roc_auc
    assert auc > 0.5


def test_split_is_disjoint_and_stable(spark, sf_small):
    a = modelling.train_valid_split(spark, sf_small)
    b = modelling.train_valid_split(spark, sf_small).repartition(3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where("split = 'valid'").where("u < 0.8").count() == 0


def test_flights_by_origin_does_not_depend_on_dropped_origin(spark, sf_mid):
    out = {r.org: r for r in flights.flights_by_origin(spark, sf_mid).collect()}
    rows = spark.read.parquet(sf_mid + "/flights.parquet").where(
        "org is not null and mile is not null and duration is not null").toPandas()
    import numpy as np

    orgs = sorted(rows.org.unique())
    x = np.column_stack([rows.mile.to_numpy(float)] + [(rows.org == o).to_numpy(float) for o in orgs])
    beta, *_ = np.linalg.lstsq(x, rows.duration.to_numpy(float), rcond=None)
    for i, o in enumerate(orgs):
        assert out[o].slope == pytest.approx(beta[0], rel=1e-6)
        assert out[o].org_intercept == pytest.approx(beta[1 + i], rel=1e-6)


def test_grid_search_has_fifty_settings_and_one_winner(spark, sf_small):
    out = flights.flights_grid_search(spark, sf_small).collect()
    assert len(out) == 50 and sum(r.chosen for r in out) == 1
    best = min(out, key=lambda r: r.holdout_rmse)
    assert best.chosen
    assert len(regression.grid()) == 50


def test_a_period_without_validation_rows_keeps_its_row(spark, sf_small, scratch):
    tx = spark.read.parquet(f"{sf_small}/card_tx.parquet").where("tx_datetime >= '2018-07-15' AND tx_datetime < '2018-07-29'")
    split = modelling.train_valid_split(spark, sf_small).select("tx_id", "split")
    tx.join(split, "tx_id").where("tx_datetime < '2018-07-22' OR split = 'train'").select(tx.columns).write.parquet(f"{scratch}/card_tx.parquet")
    for name in ("customers", "terminals"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    first, second = modelling.retrain_by_period(spark, scratch, start="2018-07-15").orderBy("window_start").collect()
    assert first.n_valid > 0 and first.valid_roc_auc is not None
    assert second.n_train > 0 and (second.n_valid, second.valid_f1, second.valid_pr_auc) == (0, None, None)


def test_compared_models_have_the_interval_of_jointly_drawn_rows(spark, sf_small):
    row = modelling.compare_models(spark, sf_small, replicates=30).first()
    read = lambda kind: spark.read.parquet(config.job_dir(spark, sf_small, f"models/{kind}") + "/validation_scores")
    scored = {r.tx_id: [r.tx_fraud, r.prediction] for r in read("logistic").collect()}
    for r in read("forest").collect():
        scored[r.tx_id].append(r.prediction)
    rows = [scored[i] for i in sorted(scored)]

    def f1(drawn, at):
        hits = sum(r[0] == 1 and r[at] == 1 for r in drawn)
        wrong = sum((r[0] == 1) != (r[at] == 1) for r in drawn)
        return 2 * hits / (2 * hits + wrong) if hits + wrong else 0.0

    differences = []
    for b in range(30):
        draws = (int(hashlib.md5(f"42:pair:paired:{b}:{j}".encode()).hexdigest()[:13], 16) for j in range(len(rows)))
        drawn = [rows[int(len(rows) * ((h + 0.5) / 2**52))] for h in draws]
        differences.append(f1(drawn, 2) - f1(drawn, 1))
    assert [row.diff_low, row.diff_high] == pytest.approx(list(np.percentile(differences, [2.5, 97.5])))
