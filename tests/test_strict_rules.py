"""Payloads that must be told apart, batches that leave the input, and row numbers with more columns."""

import shutil

import pytest
from pyspark.sql import functions as F
from cardwatch.operators.ordering import chronological_ids
from cardwatch.plans import preparation
from cardwatch.streaming.sources import stream_source

# made-up message bodies, most of them broken on purpose
BODIES = {
    '{"hour": 13}': None, '{"hour": 13.0}': None, ' {"hour": null} ': None, '{"hour": 13} xyz': "malformed",
    '{"hour": 13} {"hour": 14}': "malformed", '{"hour": 1}, {"hour": 2}': "malformed", "{'hour': 13}": "malformed",
    '{"hour": NaN}': "malformed", '{"hour": "NaN"}': "bad_field", '{"hour": "13"}': "bad_field", '{"hour": 13.5}': "bad_field",
    '{"hour": 3000000000}': "bad_field", '{"hour": 1': "malformed", "[1]": "malformed", "": "malformed",
}


def test_numbers_have_no_gaps_when_rows_carry_more_columns(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("more"), F.lit("x").alias("text")).repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = chronological_ids(rows, ["key"])
        seen = numbered.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
        keys = [r.key for r in numbered.where("seq < 1000").orderBy("seq").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(seen) == (400_000, 0, 399_999)
    assert keys == [r.key for r in rows.orderBy("key").limit(1_000).collect()]


@pytest.fixture()
def copied(sf_small, scratch):
    for name in ("card_tx", "customers", "terminals", "tx_messages"):
        shutil.copy(f"{sf_small}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_batches_that_left_the_input_leave_the_output(spark, copied, scratch):
    out = scratch + "/prepared"
    tx = spark.read.parquet(copied + "/card_tx.parquet")
    batches = sorted(r[0] for r in tx.select("batch_name").distinct().collect())
    count = {r[0]: r[1] for r in tx.select("batch_name", "tx_id").distinct().groupBy("batch_name").count().collect()}
    assert preparation.prepare_batch(spark, copied, out_dir=out).count() == sum(count.values())
    tx.where(F.col("batch_name") != batches[0]).write.parquet(scratch + "/less/card_tx.parquet")
    for name in ("customers", "terminals"):
        shutil.copy(f"{copied}/{name}.parquet", f"{scratch}/less/{name}.parquet")
    assert preparation.prepare_batch(spark, scratch + "/less", batches[0], out).count() == 0
    assert preparation.prepare_batch(spark, scratch + "/less", out_dir=out).count() == sum(count.values()) - count[batches[0]]


def test_checking_a_second_batch_keeps_the_first_result(spark, copied, scratch):
    out = scratch + "/validated"
    batches = sorted(r[0] for r in spark.read.parquet(copied + "/card_tx.parquet").select("batch_name").distinct().collect())[:2]
    for batch in batches:
        preparation.validate_raw_batch(spark, copied, batch, out)
    assert {r[0] for r in spark.read.parquet(out).select("batch_name").distinct().collect()} == set(batches)


def test_streams_read_a_table_of_one_file_or_of_many(spark, copied, scratch):
    rows = spark.read.parquet(copied + "/tx_messages.parquet")
    rows.repartition(4).write.parquet(scratch + "/many/tx_messages.parquet")
    for number, folder in enumerate((copied, scratch + "/many")):
        name = f"read_{number}"
        query = stream_source(spark, folder).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination(120)
        assert spark.table(name).count() == rows.count()


def test_kinds_lose_all_white_space_around_them(spark):
    from cardwatch.operators.labels import normalised_windows

    frame = spark.createDataFrame([("\tTerminal\n",), (" CUSTOMER ",), ("ter minal",), (None,)], "kind string")
    assert sorted(r.kind for r in normalised_windows(frame).collect()) == ["customer", "terminal"]
