"""Keyed sampling: top-n per group, exact share per group, splits and bootstrap draws."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.hashing import RUN, keyed_hash_text, keyed_uniform, numbered_uniforms, split_draw

# Buckets of the draw used to find the selection boundary of large groups.
DRAW_BUCKETS = 4096


def lowest_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list, n: int) -> DataFrame:
    """Rows with the ``n`` smallest ``order_cols`` per group (a fixed, small ``n``).

    A ``row_number() <= n`` filter lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``n`` rows per group whatever the group size.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def lowest_share_per_group(df: DataFrame, group_cols: list[str], draw: Column, tie_col: str,
                           one_in: int = 3) -> DataFrame:
    """Exactly ``floor(count / one_in)`` rows per group: those with the lowest draw, ties by ``tie_col``.

    Groups may be huge (one card can hold a large share of all payments), so rows are
    never ranked in one task per group.  The uniform draw is cut into buckets; the
    bucket counts (small) give, per group, the bucket where the selection ends.  Rows
    of earlier buckets are taken whole, later ones dropped, and only the rows of the
    one boundary bucket per group are ranked exactly.
    """
    d = df.withColumn("_u", draw).withColumn("_b", F.floor(F.col("_u") * F.lit(DRAW_BUCKETS)))
    counts = d.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*group_cols)
    ordered = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(ordered), F.lit(0)))
        .withColumn("_k", F.floor(F.sum("_cnt").over(by_group) / F.lit(one_in)))
        .withColumn("_need", F.col("_k") - F.col("_before"))
        .where(F.col("_need") > 0)
        .select(*group_cols, "_b", "_cnt", "_need")
    )
    marked = d.join(plan, [*group_cols, "_b"], "inner")
    whole = marked.where(F.col("_need") >= F.col("_cnt"))
    edge = marked.where(F.col("_need") < F.col("_cnt"))
    w = Window.partitionBy(*group_cols, "_b").orderBy("_u", tie_col)
    edge = edge.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= F.col("_need")).drop("_rn")
    return whole.unionByName(edge).drop("_u", "_b", "_cnt", "_need")


def train_valid_split(df: DataFrame, key: str = "tx_id", valid_share: float = 0.2, seed: int = 26) -> DataFrame:
    """Adds ``u`` and ``split`` ('train' or 'valid') from a keyed hash of ``key``."""
    u = split_draw(F.col(key), seed)
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") >= F.lit(1.0 - valid_share), "valid").otherwise("train")
    )


def number_rows(df: DataFrame, group_col: str, order_col: str, out: str = "_row") -> DataFrame:
    """Rows numbered from 0 per group in ``order_col`` order, without a one-task window per group.

    Uses the same range-partition-and-offset scheme as the gapless ids, with the
    group as the leading sort key, then subtracts each group's first number.
    """
    from cardwatch.operators.ordering import chronological_ids

    numbered = chronological_ids(df, [group_col, order_col], "_global")
    starts = numbered.groupBy(group_col).agg(F.min("_global").alias("_start"))
    return numbered.join(starts, group_col).withColumn(out, F.col("_global") - F.col("_start")).drop(
        "_global", "_start"
    )


#: Consecutive rows of a group that are gathered into one array.
GATHERED = 1 << 16


def map_bootstrap(df: DataFrame, group_col: str, order_cols: list[str], columns: list[str], replicates: int, seed: int, tag: str,
                  make: Callable[[int, list[pa.Array], Iterator[tuple[int, np.ndarray]]], Iterator[list[pa.Array]]], schema: str) -> DataFrame:
    """Draws with replacement from each group, as many as it has rows, and applies ``make`` to every replicate.

    A group's n rows are numbered from 0 in the order of ``order_cols``; draw j of replicate b picks row
    ``floor(n * u(seed, tag, group, b, j))``.  ``make(replicate, values, picks)`` gets the group's ``columns`` as Arrow
    arrays and an iterator of (first draw, picked numbers); it yields lists of Arrow arrays for the columns of ``schema``,
    which follow the group.  The draws are never shuffled: every task gets the ``columns`` of all rows and makes some
    replicates, so only few and narrow columns should be asked for.  Rows without a group are left out.
    """
    spark = df.sparkSession
    tasks = min(replicates, max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism))
    order = [group_col, *order_cols]
    placed = (
        df.where(F.col(group_col).isNotNull()).repartitionByRange(*order).sortWithinPartitions(*order)
        .select(F.col(group_col).alias("group"), F.monotonically_increasing_id().alias("place"), F.struct(*columns).alias("row"))
    )
    gathered = placed.groupBy("group", F.shiftright("place", GATHERED.bit_length() - 1).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", "row"))).alias("rows"))
    lists = gathered.select(
        "group", keyed_hash_text(seed, tag, F.col("group")).alias("text"), "part",
        *(F.col("rows")["row"][c].alias(f"column{i}") for i, c in enumerate(columns)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[str, list] = {}
        for batch in batches:
            for task, group, text, part, *lists in zip(*batch.columns):
                groups.setdefault(text.as_py(), []).append((part.as_py(), task.as_py(), group, [values.values for values in lists]))
        for text, parts in groups.items():
            parts.sort(key=lambda p: p[0])
            _, task, group, _ = parts[0]
            values = [pa.concat_arrays(column) for column in zip(*(lists for *_, lists in parts))]
            parts.clear()
            n = len(values[0])
            for replicate in range(task, replicates, tasks):
                picks = (
                    (first, np.floor(n * numbered_uniforms(f"{text}:{replicate}", first, min(RUN, n - first))).astype(np.int64))
                    for first in range(0, n, RUN)
                )
                for made in make(replicate, values, picks):
                    yield pa.RecordBatch.from_arrays([pa.repeat(group, len(made[0])), *made], names)

    group_type = df.schema[group_col].dataType.simpleString()
    out = f"`{group_col}` {group_type}, {schema}"
    names = StructType.fromDDL(out).names
    return spark.range(0, tasks, 1, tasks).crossJoin(F.broadcast(lists)).mapInArrow(run, out)
