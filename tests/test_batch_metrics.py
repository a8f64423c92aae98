import pytest
from conftest import assert_rows_close, duck

from cardwatch.plans import evaluation


@pytest.mark.parametrize("job, sql", [
    (evaluation.card_precision_at_k_by_batch, evaluation.CARD_PRECISION_BY_BATCH_SQL),
    (evaluation.daily_review_list, evaluation.REVIEW_LIST_SQL),
    (evaluation.review_productivity_gain, evaluation.PRODUCTIVITY_GAIN_SQL),
])
def test_job_equals_its_reference_sql(spark, sf_mid, job, sql):
    assert_rows_close([tuple(r) for r in job(spark, sf_mid).collect()], duck(sf_mid).execute(sql).fetchall())


def test_one_check_a_day_against_blind_picks(spark, scratch):
    rows = [(1, 11, 0.9, 1), (1, 11, 0.9, 1), (2, 12, 0.5, 0), (3, 13, 0.4, 0), (4, 14, 0.1, 0), (5, 11, 0.9, 0), (6, 15, None, 1)]
    frame = spark.createDataFrame(rows, "tx_id long, customer_id long, probability double, tx_fraud int")
    frame.selectExpr("*", "'m' AS model", "timestamp_ntz'2018-07-01 10:00:00' AS tx_datetime").write.parquet(scratch + "/scored_tx.parquet")
    assert [tuple(r) for r in evaluation.review_productivity_gain(spark, scratch, k=1).collect()] == [("m", 1, 0.25, 4.0)]
    listed = evaluation.daily_review_list(spark, scratch, k=2).orderBy("rank").collect()
    assert [(r.rank, r.customer_id, r.n_tx, r.top_tx_id) for r in listed] == [(1, 11, 2, 1), (2, 12, 1, 2)]
