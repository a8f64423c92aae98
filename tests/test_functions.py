import datetime as dt
import hashlib

from pyspark.sql import functions as F

from cardwatch.functions import calendar, money
from cardwatch.functions.hashing import keyed_uniform, numbered_uniforms


def py_u(*parts):
    h = int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:13], 16)
    return (h + 0.5) / 2**52


def test_keyed_uniform_matches_published_value(spark):
    row = spark.range(1).select(keyed_uniform(26, "split", F.lit(7)).alias("u")).first()
    assert row.u == 0.3179786668722354
    assert py_u(26, "split", 7) == 0.3179786668722354


def test_keyed_uniform_of_columns_and_dates(spark):
    df = spark.createDataFrame([(dt.date(2018, 7, 1), 1000000012789)], "d date, id bigint")
    got = df.select(keyed_uniform(0, "hit", F.col("d"), F.col("id")).alias("u")).first().u
    assert got == py_u(0, "hit", "2018-07-01", 1000000012789)


def test_calendar_fields_of_a_sunday_night(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 6, 17, 23, 59, 59),)], "ts timestamp_ntz")
    r = df.select(
        calendar.day_of_week(F.col("ts")).alias("dow"),
        calendar.hour_of_day(F.col("ts")).alias("h"),
        calendar.weekday_monday0(F.col("ts")).alias("wd"),
    ).first()
    assert (r.dow, r.h, r.wd) == (1, 23, 6)


def test_batch_names_and_dates(spark):
    df = spark.createDataFrame([("17_06_2018-23_06_2018",)], "b string")
    r = df.select(
        calendar.batch_first_day(F.col("b")).alias("f"),
        F.date_add(calendar.batch_first_day(F.col("b")), 7).alias("n"),
        calendar.batch_name_of(F.lit(dt.date(2018, 6, 17)), F.lit(dt.date(2018, 6, 23))).alias("name"),
    ).first()
    assert r.f == dt.date(2018, 6, 17)
    assert r.n == dt.date(2018, 6, 24)
    assert r.name == "17_06_2018-23_06_2018"


def test_round_cents_is_rint_of_scaled_value(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (-3.333,)], "x double")
    got = [r.y for r in df.select(money.round_cents(F.col("x")).alias("y")).collect()]
    expected = [round(x * 100) / 100 for x in (1.005, 2.675, 0.125, -3.333)]
    assert got == expected
    assert got[0] == 1.0


def test_draws_of_numbered_texts_match_the_hash():
    for text in ("42:boot:forest:7", "x" * 47, "é" * 40, "y" * 130):
        for first, count in ((0, 120), (10_000, 10_000), (1_230_000, 40)):
            draws = numbered_uniforms(text, first, count)
            assert len(draws) == count
            assert all(draws[i] == py_u(text, first + i) for i in range(0, count, 37))
