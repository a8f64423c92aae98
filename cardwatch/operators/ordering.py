"""Global order without a single-task window: gapless ids, sorted output, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import checkpoint_root


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(int(conf), 1)


def chronological_ids(df: DataFrame, order_cols: list[str], id_col: str = "seq",
                      num_partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... without gaps in the order of ``order_cols``.

    The order columns must be a total order (end them with a unique key).  Rows are
    range-partitioned on the order (Spark samples the bounds, so partitions stay
    balanced at any size) and sorted inside each partition.  Each row's position in
    its partition comes from the partition-local counter that Spark keeps in the
    low bits of ``monotonically_increasing_id``.  The numbered rows are checkpointed:
    reading them twice from the plan would sample other bounds the second time.  The only cross-partition data are
    the row counts of the partitions, one row per partition, broadcast back as
    offsets.  No window runs over all rows in one task.
    """
    n = num_partitions or partitions(df)
    ranked = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    )
    checkpoint_root(df.sparkSession)
    ranked = ranked.checkpoint()
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def sort_by_time(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Global ascending sort; Spark range-partitions, so no task holds all rows."""
    return df.orderBy(*[F.col(c).asc() for c in order_cols])


def preview(df: DataFrame, n: int = 10, order_cols: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a repeatable order: a distributed top-n, each task keeps n rows."""
    if order_cols:
        df = df.orderBy(*[F.col(c).asc() for c in order_cols])
    return df.limit(n)
