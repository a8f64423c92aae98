"""Message payloads that are close to JSON, and numbers as their producers wrote them.  All payloads are made up."""

import json
from cardwatch.streaming import messages

GOOD = ['{"hour": 13}', ' {"hour": 1.50}\n', '{"hour": 1e3, "a": [1.0, {"b": 2}]}', '{"hour": "7 \\" 8, 9"}', '{"hour": null}', "{}",
        '\n\t{"hour": 7}', '{"note": "costs 5, or {6}", "hour": -0.10}', '{"a": {"hour": 3}}', '{"hour": {"b": 2}}']
BAD = ['{"hour": 13}] xyz', '{"hour": 13}} xyz', '{"hour": 13} xyz', '{"hour": 13},{"hour": 14}', '[{"hour": 1}]', "{'hour': 1}",
       '{"hour": 1', '{"hour": NaN}', '{"hour": 01}', '{"hour": 13}, "a": 1', "13", "", '"{}"', '{"hour": 1}]}', None]


def test_messages_are_rekeyed_by_the_literal_hour(spark):
    values = [b'{"hour": 13.50}', b'{"hour": 13.0}', b'{"hour": 13}] x', None, b'{"hour": 7}']
    frame = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    assert {r.source_offset: bytes(r.key) for r in messages.hour_key(frame).collect()} == {0: b"13.50", 1: b"13.0", 4: b"7"}


def _topic(spark, folder, payloads_):
    rows = [("clicks", 0, i, None if p is None else p.encode()) for i, p in enumerate(payloads_)]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    frame.selectExpr("topic", "partition", "offset", "timestamp_ntz'2018-07-01 00:00:00' AS timestamp", "CAST(NULL AS binary) AS key", "value").write.parquet(folder + "/tx_messages.parquet")
