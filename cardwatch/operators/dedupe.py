"""Removing repeated deliveries and resolving repeated dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, key: str = "tx_id", exact_copies: bool = False) -> DataFrame:
    """One row per key, for tables whose rows equal in ``key`` are exact copies.

    The aggregation is partial on the map side, so a key delivered many times costs
    one row per map task in the shuffle, and rerunning on the output is a no-op.
    With ``exact_copies`` the whole row is the grouping key (a hash aggregation with
    no per-column buffers, faster when text columns are carried); without it the
    first row of each key is kept, which stays one row per key even if copies differ.
    """
    if exact_copies:
        return df.distinct()
    return df.dropDuplicates([key])


def resolve_dimension(dim: DataFrame, key: str) -> DataFrame:
    """One row per key of a dimension table.

    Exactly repeated rows count once; a key whose rows disagree keeps the key with
    null attributes, so its facts are neither duplicated nor given a guessed value.
    The least and greatest row of each key are found in one partially aggregated
    pass: they are equal exactly when every row of the key is the same.
    """
    attrs = [c for c in dim.columns if c != key]
    row = F.struct(*[F.col(c) for c in attrs])
    grouped = dim.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    return grouped.select(
        F.col(key), *[F.when(same, F.col("_lo")[c]).alias(c) for c in attrs]
    )
