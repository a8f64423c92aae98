import datetime as dt
from cardwatch.schemas import TX_MESSAGES
from cardwatch.streaming import messages as msg

T0 = dt.datetime(2018, 6, 17, 1, 0, 0)


def _messages(spark, rows):
    # payloads made up for the test, in the message-bus schema
    full = [("features", 0, i, T0, k, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(full, TX_MESSAGES)


def test_latest_value_per_key_ignores_tombstones(spark):
    df = _messages(spark, [(b"k", b"a"), (b"k", b"b"), (b"k", None), (None, b"x")])
    got = {r.key: (r.value, r.offset) for r in msg.latest_per_key(df).collect()}
    assert got[b"k"] == (b"b", 1)
    assert got[None] == (b"x", 3)


def test_feature_messages_split_into_good_and_quarantined(spark):
    good = b'{"TRANSACTION_ID": 5, "TX_AMOUNT": 1.5, "TX_FRAUD": 0, "hour": 13.0, "day_of_week": 2, "extra": "\xc3\xa9"}'
    rows = [(b"13", good), (b"1", b'{"hour": 13.5}'), (b"1", b"{bad"), (None, None), (b"1", b'"text"')]
    classified = msg.classify_features(_messages(spark, rows))
    ok = msg.good_features(classified).collect()
    bad = {r.offset: r.reason for r in msg.bad_features(classified).collect()}
    assert [(r.tx_id, r.hour, r.day_of_week, r.tx_amount) for r in ok] == [(5, 13, 2, 1.5)]
    assert bad == {1: "bad_field", 2: "malformed", 3: "null_value", 4: "malformed"}


def test_hour_key_keeps_the_literal(spark):
    rows = [(None, b'{"hour": 13.0}'), (None, b'{"hour": 7}'), (None, b'{"x": 1}'), (None, b"{bad")]
    got = sorted((r.source_offset, r.key) for r in msg.hour_key(_messages(spark, rows)).collect())
    assert got == [(0, b"13.0"), (1, b"7")]


def test_text_view_replaces_invalid_bytes(spark):
    rows = [(b"\xff", b"ok")]
    r = msg.as_text(_messages(spark, rows)).first()
    assert r.key == "�" and r.value == "ok"


def test_published_messages_parse_back(spark):
    schema = ("tx_id bigint, tx_amount double, tx_fraud int, x_customer_id double, y_customer_id double, "
              "mean_amount double, std_amount double, mean_nb_tx_per_day double, x_terminal_id double, "
              "y_terminal_id double, day_of_week int, hour int")
    prepared = spark.createDataFrame([(11, 1.25, 0, None, 2.0, 3.0, 1.5, 0.5, 4.0, 5.0, 3, 13)], schema)
    out = msg.feature_messages(prepared).first()
    assert out.key == b"13" and out.partition == 1
    assert b'"x_customer_id":null' in bytes(out.value)
    back = msg.good_features(msg.classify_features(_messages(spark, [(out.key, bytes(out.value))]))).first()
    assert (back.tx_id, back.hour, back.tx_amount, back.x_customer_id, back.day_of_week) == (11, 13, 1.25, None, 3)
