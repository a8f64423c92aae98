import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cardwatch.operators import joins, labels, ordering, sampling
from cardwatch.operators.dedupe import resolve_dimension
from cardwatch.functions.hashing import keyed_uniform

TX_SCHEMA = "tx_id bigint, tx_datetime timestamp_ntz, customer_id bigint, terminal_id bigint, tx_amount double"
INC_SCHEMA = "incident_id bigint, kind string, entity_id bigint, start_date date, end_date date"


def test_radius_join_edge_case(spark):
    cust = spark.createDataFrame([(10, 0.0, 0.0), (11, 50.0, 50.0)], "customer_id bigint, x double, y double")
    term = spark.createDataFrame([(0, 3.0, 4.0), (1, 3.0, 3.9), (2, -1.0, 0.0)], "terminal_id bigint, x double, y double")
    pairs = joins.radius_pairs(cust, term, "customer_id", ("x", "y"), "terminal_id", ("x", "y"), 5.0)
    lists = joins.neighbour_lists(cust, pairs, "customer_id", "terminal_id").orderBy("customer_id").collect()
    assert [(r.customer_id, r.available_terminals, r.nb_terminals) for r in lists] == [(10, [1, 2], 2), (11, [], 0)]


def test_radius_join_matches_brute_force(spark):
    rnd = random.Random(5)
    cust = [(i, rnd.uniform(0, 40), rnd.uniform(0, 40)) for i in range(120)]
    cust += [(500, None, 3.0), (7, 1.0, 1.0)]  # a null position and a second position of card 7
    term = [(j, rnd.uniform(-5, 45), rnd.uniform(-5, 45)) for j in range(90)]
    c = spark.createDataFrame(cust, "customer_id bigint, x double, y double")
    t = spark.createDataFrame(term, "terminal_id bigint, x double, y double")
    got = {(r.customer_id, r.terminal_id): r.distance for r in
           joins.radius_pairs(c, t, "customer_id", ("x", "y"), "terminal_id", ("x", "y"), 5.0).collect()}
    expected = {}
    for ci, cx, cy in cust:
        if cx is None or cy is None:
            continue
        for tj, tx, ty in term:
            d = math.sqrt((cx - tx) ** 2 + (cy - ty) ** 2)
            if d < 5:
                key = (ci, tj)
                expected[key] = min(d, expected.get(key, d))
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_resolve_dimension_nulls_conflicting_ids(spark):
    dim = spark.createDataFrame(
        [(1, 1.0, None), (1, 1.0, None), (2, 1.0, 2.0), (2, 1.5, 2.0), (3, None, None)],
        "id bigint, a double, b double",
    )
    got = sorted(tuple(r) for r in resolve_dimension(dim, "id").collect())
    assert got == [(1, 1.0, None), (2, None, None), (3, None, None)]


def test_skew_safe_join_equals_plain_join(spark):
    rows = [(i, 1 if i % 3 else (i % 7) + 2) for i in range(3000)] + [(9000, None)]
    big = spark.createDataFrame(rows, "id bigint, k bigint")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 9)], "k bigint, v string")
    plain = sorted((tuple(r) for r in big.join(small, "k", "left").collect()), key=repr)
    split = joins.skew_safe_join(big, small, "k", "left", hot=[1], small_unique=True)
    assert sorted((tuple(r) for r in split.collect()), key=repr) == plain
    assert joins.hot_keys(big, "k") == [1]


def _ts(day, hour=12):
    return dt.datetime(2018, 6, 17, hour) + dt.timedelta(days=day)


def test_terminal_window_flags(spark):
    # window from day 2 to day 30 of terminal 5; payments on days 1, 2, 29, 30
    tx = spark.createDataFrame(
        [(i, _ts(d), 1, 5, 10.0) for i, d in enumerate([1, 2, 29, 30])] + [(9, _ts(3), 1, None, 1.0)], TX_SCHEMA
    )
    start = (_ts(2)).date()
    inc = spark.createDataFrame(
        [(1, " Terminal", 5, start, start + dt.timedelta(days=28)),
         (2, "terminal", 5, start, start + dt.timedelta(days=28))],
        INC_SCHEMA,
    )
    ids = {r.tx_id for r in labels.terminal_window_ids(tx, inc).collect()}
    assert ids == {1, 2}


def test_customer_window_draws_a_third_of_each_pool(spark):
    s1, s2 = dt.date(2018, 6, 20), dt.date(2018, 6, 25)
    rows = [(i, _ts(3), 1, 1, 10.0) for i in range(2)]  # pool of 2 for s1
    rows += [(100 + i, _ts(8), 2, 1, 10.0) for i in range(7)]  # pool of 7 for s2
    tx = spark.createDataFrame(rows, TX_SCHEMA)
    inc = spark.createDataFrame(
        [(1, "customer", 1, s1, s1 + dt.timedelta(days=14)), (2, "CUSTOMER ", 2, s2, s2 + dt.timedelta(days=14))],
        INC_SCHEMA,
    )
    hits = labels.customer_window_hits(tx, inc).collect()
    assert len([h for h in hits if h.start_date == s1]) == 0
    drawn = sorted(h.tx_id for h in hits if h.start_date == s2)
    assert len(drawn) == 2
    from tests.test_functions import py_u

    expected = sorted(range(100, 107), key=lambda t: (py_u(0, "hit", "2018-06-25", t), t))[:2]
    assert drawn == sorted(expected)


def test_label_fraud_rule_order_and_amount(spark):
    s = dt.date(2018, 6, 20)
    # one payment of 10 at a compromised terminal, drawn on two start days by rule 3
    tx = spark.createDataFrame([(1, _ts(4), 7, 3, 10.0), (2, _ts(40), 8, 4, 220.01), (3, _ts(40), 8, 4, 220.0)],
                               TX_SCHEMA)
    inc = spark.createDataFrame(
        [(1, "terminal", 3, s, s + dt.timedelta(days=28)),
         (2, "customer", 7, s, s + dt.timedelta(days=14)),
         (3, "customer", 7, s + dt.timedelta(days=1), s + dt.timedelta(days=15))],
        INC_SCHEMA,
    )
    # pools of one row draw floor(1/3) = 0; give card 7 two more rows per pool so each draws one
    extra = spark.createDataFrame([(10 + i, _ts(4, 13 + i), 7, 9, 1.0) for i in range(2)], TX_SCHEMA)
    all_tx = tx.unionByName(extra)
    out = {r.tx_id: r for r in labels.label_fraud(all_tx, inc).collect()}
    assert out[2].scenario == 1 and out[3].scenario == 0
    assert out[1].flag_terminal == 1
    drawn_twice = [r for r in out.values() if r.hits == 2]
    for r in drawn_twice:
        assert r.scenario == 3 and r.amount == r.tx_amount * 25
    counts = {r.scenario: r for r in labels.scenario_counts(labels.label_fraud(all_tx, inc)).collect()}
    assert sum(r.final_count for r in counts.values()) == 5


def test_lowest_share_per_group_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(sampling, "DRAW_BUCKETS", 8)
    rows = [(g, i) for g in range(4) for i in range(g * 37 + 5)]
    df = spark.createDataFrame(rows, "g int, id bigint")
    draw = keyed_uniform(3, "t", F.col("g"), F.col("id"))
    got = sorted((r.g, r.id) for r in sampling.lowest_share_per_group(df, ["g"], draw, "id").collect())
    from tests.test_functions import py_u

    expected = []
    for g in range(4):
        ids = [i for gg, i in rows if gg == g]
        ids.sort(key=lambda i: (py_u(3, "t", g, i), i))
        expected += [(g, i) for i in ids[: len(ids) // 3]]
    assert got == sorted(expected)


def test_chronological_ids_are_gapless(spark):
    rnd = random.Random(1)
    rows = [(i, dt.datetime(2018, 6, 17) + dt.timedelta(seconds=rnd.randint(0, 5000))) for i in range(4000)]
    df = spark.createDataFrame(rows, "tx_id bigint, tx_datetime timestamp_ntz").repartition(5)
    got = {r.tx_id: r.seq for r in ordering.chronological_ids(df, ["tx_datetime", "tx_id"], "seq", 7).collect()}
    expected = {t: k for k, (t, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected
