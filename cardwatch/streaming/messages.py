"""Transformations of rows in the message-bus schema (topic, partition, offset, timestamp, key, value).

The same functions serve bounded tables and streaming DataFrames, so a stream's
final result equals the batch result over the same messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import payloads
from cardwatch.schemas import FEATURE_PAYLOAD_FIELDS

FEATURE_TOPIC = "features"
PREDICTION_TOPIC = "predictions"
REJECT_TOPIC = "rejects"
CLICK_TOPIC = "clicks"

# Payload field -> column of the prepared table.
FEATURE_COLUMNS = {
    "TRANSACTION_ID": "tx_id",
    "TX_AMOUNT": "tx_amount",
    "TX_FRAUD": "tx_fraud",
    "x_customer_id": "x_customer_id",
    "y_customer_id": "y_customer_id",
    "mean_amount": "mean_amount",
    "std_amount": "std_amount",
    "mean_nb_tx_per_day": "mean_nb_tx_per_day",
    "x_terminal_id": "x_terminal_id",
    "y_terminal_id": "y_terminal_id",
    "day_of_week": "day_of_week",
    "hour": "hour",
}


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def offset_range(messages: DataFrame, topic: str, start: dict | None = None, end: dict | None = None) -> DataFrame:
    """Messages of ``topic`` with ``start[p] <= offset <= end[p]`` per partition p (missing bounds are open)."""
    out = of_topic(messages, topic)
    for bounds, op in ((start or {}, "ge"), (end or {}, "le")):
        for part, off in bounds.items():
            cond = (F.col("offset") >= off) if op == "ge" else (F.col("offset") <= off)
            out = out.where((F.col("partition") != F.lit(part)) | cond)
    return out


def non_null_payloads(messages: DataFrame) -> DataFrame:
    """Messages with a value, the value decoded as UTF-8 text in ``text``."""
    return messages.where(F.col("value").isNotNull()).withColumn("text", payloads.bytes_to_text(F.col("value")))


def classify_features(messages: DataFrame) -> DataFrame:
    """Every feature message with its typed columns and ``reason`` (null for good messages).

    The reason is computed inside the parsed struct, so a filter on it reads one
    field of one expression.
    """
    raw = payloads.bytes_to_text(F.col("value"))
    p = payloads.parse_numeric_payload(raw, FEATURE_PAYLOAD_FIELDS)
    checked = F.transform(F.array(p), lambda s: F.struct(
        F.when(F.col("value").isNull(), "null_value")
        .when(s["malformed"], "malformed")
        .when(s["bad_field"], "bad_field").alias("reason"),
        *[s[field].alias(col) for field, col in FEATURE_COLUMNS.items()],
    ))[0]
    return messages.select(
        "topic", "partition", "offset", "timestamp", "key", "value", raw.alias("raw"), checked.alias("_c"),
    ).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "raw", "_c.*",
    )


PARSED_COLUMNS = ["partition", "offset"] + list(FEATURE_COLUMNS.values())


def good_features(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def bad_features(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw")


def latest_per_key(messages: DataFrame) -> DataFrame:
    """Each key's value at the highest offset, ties by the greatest value bytes; null values ignored.

    ``max_by`` over a struct of (offset, value) is a partial aggregate, so a key with
    millions of messages costs one row per task in the shuffle.
    """
    rows = messages.where(F.col("value").isNotNull())
    best = rows.groupBy("key").agg(F.max(F.struct("offset", "value")).alias("_best"))
    return best.select("key", F.col("_best.value").alias("value"), F.col("_best.offset").alias("offset"))


def hour_key(messages: DataFrame) -> DataFrame:
    """Messages whose JSON payload has a non-null top-level ``hour``, keyed by its literal text."""
    text = payloads.bytes_to_text(F.col("value"))
    parsed = payloads.json_field_literals(messages, text, ["hour"])
    return parsed.withColumn("_hour", F.col("_fields.hour")).where(F.col("_hour").isNotNull()).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        payloads.encode_key(F.col("_hour")).alias("key"), "value",
    )


def as_text(messages: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text; invalid bytes become U+FFFD."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        payloads.bytes_to_text(F.col("key")).alias("key"),
        payloads.bytes_to_text(F.col("value")).alias("value"),
    )


def click_page(messages: DataFrame) -> DataFrame:
    """Click messages with their integer ``page_id`` (null when missing or unreadable)."""
    text = payloads.bytes_to_text(F.col("value"))
    # read as a number, so that the text "5" is no page id
    page = F.from_json(text, "page_id bigint", payloads.JSON_OPTIONS)["page_id"]
    return messages.withColumn("page_id", F.when(payloads.is_one_json_object(text), page))


def feature_messages(prepared: DataFrame) -> DataFrame:
    """Prepared rows as feature-topic messages: hour as ASCII key, JSON value, partition hour mod 4."""
    cols = [(field, F.col(col)) for field, col in FEATURE_COLUMNS.items()]
    return prepared.select(
        "tx_id",
        payloads.encode_key(F.col("hour")).alias("key"),
        payloads.encode_json_value(prepared, cols).alias("value"),
        F.pmod(F.col("hour"), F.lit(4)).cast("int").alias("partition"),
    )
