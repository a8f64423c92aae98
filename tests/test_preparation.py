import datetime as dt

from pyspark.sql import functions as F

from cardwatch.operators.validation import classify_raw, clean_transactions
from cardwatch.plans import preparation

CARD_TX = ("tx_id bigint, tx_datetime timestamp_ntz, customer_id bigint, terminal_id bigint, tx_amount double, "
           "tx_time_seconds bigint, tx_time_days int, tx_fraud int, batch_name string")


def test_rerun_replaces_only_its_batch(spark, sf_small, scratch):
    names = [r.batch_name for r in spark.read.parquet(sf_small + "/card_tx.parquet")
             .select("batch_name").distinct().orderBy("batch_name").limit(2).collect()]
    a, b = names
    preparation.prepare_batch(spark, sf_small, a, out_dir=scratch)
    preparation.prepare_batch(spark, sf_small, b, out_dir=scratch)
    again = preparation.prepare_batch(spark, sf_small, a, out_dir=scratch)
    stored = spark.read.parquet(scratch)
    expected = spark.read.parquet(sf_small + "/card_tx.parquet").where(F.col("batch_name") == a)
    assert again.count() == expected.select("tx_id").distinct().count()
    assert stored.select("batch_name").distinct().count() == 2
    assert preparation.training_columns(again).columns[:2] == ["tx_amount", "tx_fraud"]


def test_raw_rules_in_order(spark):
    t = dt.datetime(2018, 6, 17, 1, 0, 0)
    batch = "17_06_2018-23_06_2018"
    rows = [
        (1, t, 10, 20, 5.0, 3600, 0, 0, batch),
        (1, t, 10, 20, 5.0, 3600, 0, 0, batch),  # a repeat of the first row
        (2, t, 10, None, 5.0, 3600, 0, 0, batch),
        (3, t, 99, 20, 5.0, 3600, 0, 0, batch),
        (4, t, 10, 98, 5.0, 3600, 0, 0, batch),
        (5, t, 10, 20, -1.0, 3600, 0, 0, batch),
        (6, t, 10, 20, 1.005, 3600, 0, 0, batch),
        (7, t - dt.timedelta(days=1), 10, 20, 5.0, -82800, -1, 0, batch),
        (8, t, 10, 20, 5.0, 3601, 0, 0, batch),
        (9, t, 10, 20, 5.0, 3600, 0, 0, batch),
    ]
    tx = spark.createDataFrame(rows, CARD_TX)
    cust = spark.createDataFrame([(10, 1.0, 1.0, 7.0, 3.5, 1.0)], "customer_id bigint, x_customer_id double, "
                                 "y_customer_id double, mean_amount double, std_amount double, mean_nb_tx_per_day double")
    term = spark.createDataFrame([(20, 1.0, 1.0)], "terminal_id bigint, x_terminal_id double, y_terminal_id double")
    got = sorted(((r.tx_id, r.reason) for r in classify_raw(tx, cust, term).collect()), key=repr)
    assert got == sorted([(1, None), (1, "repeat"), (2, "null_terminal"), (3, "unknown_customer"), (4, "unknown_terminal"),
                   (5, "negative_amount"), (6, "not_cents"), (7, "late"), (8, "offset_mismatch"), (9, None)], key=repr)
    cleaned = {r.tx_id: r.tx_amount for r in clean_transactions(tx, cust).collect()}
    assert cleaned[5] == 7.0 and cleaned[6] == 1.0


def test_midnight_rows_are_dropped_by_cleaning(spark):
    rows = [(1, dt.datetime(2018, 6, 18), 10, 20, 5.0, 86400, 1, 0, "17_06_2018-23_06_2018"),
            (2, dt.datetime(2018, 6, 18, 0, 0, 1), 10, 20, 5.0, 86401, 1, 0, "17_06_2018-23_06_2018")]
    tx = spark.createDataFrame(rows, CARD_TX)
    cust = spark.createDataFrame([(10, 7.0)], "customer_id bigint, mean_amount double")
    assert [r.tx_id for r in clean_transactions(tx, cust).collect()] == [2]


def test_describe_interpolates_quartiles(spark):
    from cardwatch.operators.profile import describe

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = describe(df, ["x"]).first()
    assert (r.n, r.q25, r.q50, r.q75, r.min, r.max) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
