"""Physical plans keep the properties that matter at scale."""

import re

from pyspark.sql import functions as F

from cardwatch.plans import batches, geo, labelling, preparation


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join(spark, sf_small):
    plan = _plan(geo.terminals_within_radius(spark, sf_small))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_incident_windows_are_equi_joins(spark, sf_small):
    plan = _plan(labelling.tx_in_incident_windows(spark, sf_small))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_preparation_runs_without_python(spark, sf_small):
    plan = _plan(preparation.prepared_frame(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_batch_filter_reaches_the_scan(spark, sf_small):
    df = preparation.prepared_frame(spark, sf_small, batch="17_06_2018-23_06_2018")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_name), EqualTo(batch_name,17_06_2018-23_06_2018)]" in plan


def test_gapless_ids_avoid_a_single_partition_window(spark, sf_small):
    # the rows are numbered in several partitions, each of which holds one range of the order
    numbered = batches.chronological_ids(spark, sf_small).withColumn("part", F.spark_partition_id())
    ranges = sorted(tuple(r)[1:] for r in numbered.groupBy("part").agg(F.min("seq"), F.max("seq")).collect())
    assert len(ranges) > 1
    assert all(last + 1 == first for (_, last), (first, _) in zip(ranges, ranges[1:]))


def test_top_k_per_day_is_limited_before_the_shuffle(spark, sf_small):
    from cardwatch.plans import evaluation

    assert "WindowGroupLimit" in _plan(evaluation.card_precision_at_k(spark, sf_small))
    assert "WindowGroupLimit" in _plan(labelling.daily_compromise_draw(spark, sf_small))


def test_hot_card_is_joined_apart(spark, sf_mid):
    hot = preparation.payment_hot_keys(spark, sf_mid)["customer_id"]
    assert hot, "the stored payments have a card with a large share of the rows"
    plan = _plan(preparation.prepared_frame(spark, sf_mid))
    assert "Union" in plan and str(hot[0]) in plan


def test_copies_are_removed_where_the_terminals_join(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(preparation.prepared_frame(spark, sf_small).where("customer_id = 4000000005 AND terminal_id = 7000000004"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning(tx_id" not in plan


def test_prepared_payments_carry_no_unused_columns(spark, sf_small):
    plan = _plan(preparation.prepared_frame(spark, sf_small))
    assert "tx_time_seconds" not in plan and "batch_name" not in plan


def test_row_counts_shuffle_payments_by_transaction_only(spark, sf_small):
    plan = _plan(batches.batch_row_counts(spark, sf_small))
    assert "Exchange hashpartitioning(tx_id" in plan and not re.search(r"Exchange hashpartitioning\(batch_name#\d+, tx_id", plan)
