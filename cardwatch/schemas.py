"""Declared schemas of the input tables and of the prepared table.

Declaring types instead of inferring them saves a pass over the data and makes a
changed upstream file fail loudly instead of silently changing a column's type.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


CARD_TX = _schema(
    ("tx_id", LongType()),
    ("tx_datetime", TimestampNTZType()),
    ("customer_id", LongType()),
    ("terminal_id", LongType()),
    ("tx_amount", DoubleType()),
    ("tx_time_seconds", LongType()),
    ("tx_time_days", IntegerType()),
    ("tx_fraud", IntegerType()),
    ("batch_name", StringType()),
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("x_customer_id", DoubleType()),
    ("y_customer_id", DoubleType()),
    ("mean_amount", DoubleType()),
    ("std_amount", DoubleType()),
    ("mean_nb_tx_per_day", DoubleType()),
)

TERMINALS = _schema(
    ("terminal_id", LongType()),
    ("x_terminal_id", DoubleType()),
    ("y_terminal_id", DoubleType()),
)

INCIDENTS = _schema(
    ("incident_id", LongType()),
    ("kind", StringType()),
    ("entity_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("reported_at", TimestampNTZType()),
)

TX_MESSAGES = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampNTZType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

TERMINAL_PINGS = _schema(
    ("poll_id", LongType()),
    ("terminal_id", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

FLIGHTS = _schema(
    ("flight_id", LongType()),
    ("flight_date", DateType()),
    ("carrier", StringType()),
    ("flight_no", IntegerType()),
    ("org", StringType()),
    ("dest", StringType()),
    ("mile", IntegerType()),
    ("depart_hour", DoubleType()),
    ("duration", IntegerType()),
    ("delay", IntegerType()),
)

SCORED_TX = _schema(
    ("model", StringType()),
    ("run_name", StringType()),
    ("tx_id", LongType()),
    ("customer_id", LongType()),
    ("tx_datetime", TimestampNTZType()),
    ("tx_fraud", IntegerType()),
    ("probability", DoubleType()),
    ("prediction", DoubleType()),
)

TABLES = {
    "card_tx": CARD_TX,
    "customers": CUSTOMERS,
    "terminals": TERMINALS,
    "incidents": INCIDENTS,
    "tx_messages": TX_MESSAGES,
    "terminal_pings": TERMINAL_PINGS,
    "flights": FLIGHTS,
    "scored_tx": SCORED_TX,
}

# The eight numeric model inputs, in the order the feature vector holds them.
NUMERIC_FEATURES = [
    "tx_amount",
    "x_customer_id",
    "y_customer_id",
    "mean_amount",
    "std_amount",
    "mean_nb_tx_per_day",
    "x_terminal_id",
    "y_terminal_id",
]

# The 11 training columns of the prepared table, in the order models and the
# feature topic use them.
PREPARED_FEATURE_COLUMNS = [
    "tx_amount",
    "tx_fraud",
    "x_customer_id",
    "y_customer_id",
    "mean_amount",
    "std_amount",
    "mean_nb_tx_per_day",
    "x_terminal_id",
    "y_terminal_id",
    "day_of_week",
    "hour",
]

# Payload of one prepared payment on the feature topic: field name and type.
FEATURE_PAYLOAD_FIELDS = [
    ("TRANSACTION_ID", "bigint"),
    ("TX_AMOUNT", "double"),
    ("TX_FRAUD", "int"),
    ("x_customer_id", "double"),
    ("y_customer_id", "double"),
    ("mean_amount", "double"),
    ("std_amount", "double"),
    ("mean_nb_tx_per_day", "double"),
    ("x_terminal_id", "double"),
    ("y_terminal_id", "double"),
    ("day_of_week", "int"),
    ("hour", "int"),
]
