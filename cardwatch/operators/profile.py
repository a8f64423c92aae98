"""Table profiles: summaries, column listings, class balance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, col: str, probs: list[float], n: int) -> dict:
    """Quantiles of ``col`` interpolated linearly between the closest ranks, with bounded memory.

    The values are numbered in ascending order across the cluster (range partitions
    plus per-partition offsets), and only the few rows at the needed ranks reach the
    driver; no task holds all values of the column.
    """
    from cardwatch.operators.ordering import chronological_ids

    if n == 0:
        return {p: None for p in probs}
    vals = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    spots = {p: p * (n - 1) for p in probs}
    ranks = sorted({int(math.floor(x)) for x in spots.values()} | {int(math.ceil(x)) for x in spots.values()})
    numbered = chronological_ids(vals, ["_v"], "_r")
    at = {r["_r"]: r["_v"] for r in numbered.where(F.col("_r").isin(ranks)).collect()}
    out = {}
    for p, x in spots.items():
        lo, hi = int(math.floor(x)), int(math.ceil(x))
        out[p] = at[lo] + (x - lo) * (at[hi] - at[lo])
    return out


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    Counts, moments and extremes come from one aggregation pass over all columns;
    the quartiles interpolate between the closest ranks like pandas does, from a
    distributed ranking of each column (see ``exact_quantiles``).
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    counts = wide.select(*[f"{c}__n" for c in cols]).first()
    probs = [0.25, 0.5, 0.75]
    rows = []
    for c in cols:
        q = exact_quantiles(df, c, probs, counts[f"{c}__n"])
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stddev").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.lit(q[0.25]).cast("double").alias("q25"),
                F.lit(q[0.5]).cast("double").alias("q50"),
                F.lit(q[0.75]).cast("double").alias("q75"),
                F.col(f"{c}__max").alias("max"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: declared type name, non-null count and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f.name).alias("non_null"),
            F.col("__rows").alias("row_count"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value and their share, most frequent first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    share = F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select(col, "n", share.alias("share")).orderBy(F.desc("n"))
