"""Row checks and cleaning of raw payments (X3, X5 and the raw-batch rules)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import calendar, money
from cardwatch.operators.dedupe import resolve_dimension
from cardwatch.operators.joins import hot_keys_by_column, skew_safe_join

# Rules a raw payment is checked against, in the order they are applied.
RAW_RULES = [
    "repeat",
    "null_terminal",
    "unknown_customer",
    "unknown_terminal",
    "negative_amount",
    "not_cents",
    "late",
    "offset_mismatch",
]


def rebuilt_time(tx: DataFrame) -> DataFrame:
    """Adds ``batch_start`` (midnight of the batch's first day) and ``rebuilt_ts``."""
    start = calendar.midnight(calendar.batch_first_day(F.col("batch_name")))
    return tx.withColumn("batch_start", start).withColumn(
        "rebuilt_ts", calendar.add_seconds(F.col("batch_start"), F.col("tx_time_seconds"))
    )


def offsets_consistent(tx: DataFrame) -> DataFrame:
    """Adds ``matches``: stored time and day offset agree with the second offset."""
    days = F.floor(F.col("tx_time_seconds") / F.lit(86400)).cast("bigint")
    ok = (F.col("rebuilt_ts") == F.col("tx_datetime")) & (F.col("tx_time_days").cast("bigint") == days)
    return rebuilt_time(tx).withColumn("matches", F.coalesce(ok, F.lit(False)))


def classify_raw(tx: DataFrame, customers: DataFrame, terminals: DataFrame, hot: dict | None = None) -> DataFrame:
    """Each raw row with ``reason``, the first rule it breaks, or null when it passes.

    Repeats are found with a window over the full row: all copies of one row share
    a partition, and the first of n copies passes on while n - 1 are repeats.  The
    dimension lookups are semi-join flags built from the distinct ids only.
    """
    cols = tx.columns
    full_row = Window.partitionBy(*cols).orderBy(F.lit(1))
    flagged = tx.withColumn("_copy", F.row_number().over(full_row))
    cust_ids = customers.select("customer_id").distinct().withColumn("_known_c", F.lit(True))
    term_ids = terminals.select("terminal_id").distinct().withColumn("_known_t", F.lit(True))
    hot = hot if hot is not None else hot_keys_by_column(tx, ["customer_id", "terminal_id"])
    flagged = skew_safe_join(flagged, cust_ids, "customer_id", "left", hot=hot["customer_id"], small_unique=True)
    flagged = skew_safe_join(flagged, term_ids, "terminal_id", "left", hot=hot["terminal_id"], small_unique=True)
    flagged = offsets_consistent(flagged)
    late = F.col("tx_datetime") < calendar.midnight(calendar.batch_first_day(F.col("batch_name")))
    reason = (
        F.when(F.col("_copy") > 1, "repeat")
        .when(F.col("terminal_id").isNull(), "null_terminal")
        .when(F.col("_known_c").isNull(), "unknown_customer")
        .when(F.col("_known_t").isNull(), "unknown_terminal")
        .when(F.col("tx_amount") < 0, "negative_amount")
        .when(~money.is_whole_cents(F.col("tx_amount")), "not_cents")
        .when(late, "late")
        .when(~F.col("matches"), "offset_mismatch")
    )
    return flagged.withColumn("reason", reason).select(*cols, "reason")


def clean_transactions(tx: DataFrame, customers: DataFrame, low: int = 0, high: int = 86400) -> DataFrame:
    """Payments strictly inside ``(low, high)`` seconds of the day, negatives replaced, cents rounded.

    A negative amount becomes the card's declared mean amount (null when the card is
    unknown, has no mean or conflicting rows); then amounts are rounded with
    ``rint(100 x) / 100``.
    """
    sod = calendar.second_of_day(F.col("tx_datetime"))
    means = resolve_dimension(customers.select("customer_id", "mean_amount"), "customer_id")
    kept = tx.where((sod > F.lit(low)) & (sod < F.lit(high)))
    negative = kept.where(F.col("tx_amount") < 0)
    positive = kept.where(~(F.col("tx_amount") < 0))
    fixed = negative.join(means, "customer_id", "left").withColumn("tx_amount", F.col("mean_amount"))
    out = positive.unionByName(fixed.select(*tx.columns))
    return out.withColumn("tx_amount", money.round_cents(F.col("tx_amount"))).select(*tx.columns)
