"""CSV exports of batches, and the frauds that the daily lists catch."""

import pytest
from conftest import assert_rows_close, duck
from pyspark.sql import functions as F

from cardwatch.plans import batches, evaluation
from cardwatch.schemas import CARD_TX


@pytest.mark.parametrize("k, size", [(100, "sf0.001"), (100, "sf0.01"), (3, "sf0.001")])
def test_frauds_caught_equal_their_reference_sql(spark, data_root, k, size):
    folder = f"{data_root}/{size}"
    got = [tuple(r) for r in evaluation.fraud_caught_by_cause(spark, folder, k).collect()]
    assert_rows_close(got, duck(folder).execute(evaluation.CAUGHT_BY_CAUSE_SQL.replace("rank <= 100", f"rank <= {k}")).fetchall())


def test_payments_of_frauds_are_looked_up_once(spark, sf_small):
    plan = evaluation.fraud_caught_by_cause(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "card_tx.parquet" not in plan  # the few rows found are kept


def test_each_batch_is_exported_with_its_own_cards_and_terminals(spark, sf_small, scratch):
    stored = spark.read.parquet(f"{sf_small}/card_tx.parquet")
    back = batches.export_batch_csv(spark, sf_small, out_dir=scratch)
    assert back.schema == CARD_TX and back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()
    name = stored.agg(F.min("batch_name")).first()[0]
    again = batches.export_batch_csv(spark, sf_small, name, scratch)
    own = stored.where(F.col("batch_name") == name)
    assert again.exceptAll(own).isEmpty() and again.count() == own.count()
    for table, key in (("customers", "customer_id"), ("terminals", "terminal_id")):
        known = spark.read.parquet(f"{sf_small}/{table}.parquet").join(own.select(key).distinct(), key, "semi")
        written = spark.read.csv(f"{scratch}/{table}/batch_name={name}", header=True)
        assert written.count() == known.count() > 0
        assert {int(r[0]) for r in written.select(key).collect()} == {r[0] for r in known.select(key).collect()}
        folders = spark.read.csv(f"{scratch}/{table}", header=True).select("batch_name").distinct().count()
        assert folders == stored.select("batch_name").distinct().count()
