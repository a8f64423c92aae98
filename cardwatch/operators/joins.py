"""Joins: dimension enrichment with hot-key splitting, radius join and interval join.

One card may make a large share of all payments (a shared corporate card makes about
a tenth of them).  A plain shuffle join sends all rows of such a key to one task.
``skew_safe_join`` finds the few keys above a share of the rows, joins their rows
against a broadcast of the matching dimension rows (whose size is counted before it
is broadcast) and joins everything else with an ordinary shuffle join.  Adaptive
execution stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.dedupe import resolve_dimension

# Hot keys: those holding at least this share of the rows, and never more keys than
# HOT_KEY_LIMIT, so the collected list and every broadcast built from it are bounded.
HOT_KEY_SHARE = 0.05
HOT_KEY_LIMIT = 64
# Largest number of dimension rows of the hot keys that is broadcast; above it the
# hot rows are spread over SALT_BUCKETS salted shuffle partitions instead.
HOT_BROADCAST_ROWS = 1_000_000
SALT_BUCKETS = 32


def hot_keys_by_column(df: DataFrame, keys: list[str], share: float = HOT_KEY_SHARE,
                       limit: int = HOT_KEY_LIMIT) -> dict[str, list]:
    """Hot keys of several key columns of ``df``, counted in one job.

    For each column: a partially aggregated count per key, of which only the
    ``limit`` largest counts and the total reach the driver.  A key is hot when it
    holds at least ``share`` of the rows with a non-null key.
    """
    parts = []
    for key in keys:
        counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        top = counts.orderBy(F.desc("_n"), F.asc(key)).limit(limit).select(
            F.lit(key).alias("_col"), F.col(key).cast("string").alias("_key"), F.col("_n")
        )
        total = counts.agg(F.sum("_n").alias("_n")).select(
            F.lit(key).alias("_col"), F.lit(None).cast("string").alias("_key"), F.col("_n")
        )
        parts += [top, total]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = union.collect()
    out = {}
    for key in keys:
        kind = df.schema[key].dataType
        mine = [r for r in rows if r["_col"] == key]
        n_all = next((r["_n"] for r in mine if r["_key"] is None), None) or 0
        cast = int if kind.typeName() in ("long", "integer", "short", "byte") else str
        out[key] = [cast(r["_key"]) for r in mine if r["_key"] is not None and n_all and r["_n"] >= share * n_all]
    return out


_TABLE_HOT_KEYS: dict = {}


def table_hot_keys(spark, path: str, keys: list[str], reader) -> dict[str, list]:
    """Hot keys of a stored table, counted once per session and table version.

    ``reader()`` returns the table; the result is remembered under the table's
    path and modification time, so jobs of one session that join the same table
    share one statistics pass, and a rewritten table is counted again.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stamp = fs.getFileStatus(hpath).getModificationTime()
    memo = (spark.sparkContext.applicationId, path, stamp, tuple(keys))
    if memo not in _TABLE_HOT_KEYS:
        _TABLE_HOT_KEYS[memo] = hot_keys_by_column(reader().select(*keys), keys)
    return _TABLE_HOT_KEYS[memo]


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, limit: int = HOT_KEY_LIMIT) -> list:
    """Keys holding at least ``share`` of the non-null keyed rows of ``df``."""
    return hot_keys_by_column(df, [key], share, limit)[key]


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    hot: list | None = None,
    stats: DataFrame | None = None,
    small_unique: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys joined separately.

    ``hot`` lists the hot keys when known; otherwise they are counted on ``stats``
    (default ``big``), which may be a cheaper frame with the same key distribution,
    such as the raw table before deduplication.  When ``small`` has one row per key
    (``small_unique``), its hot part holds at most as many rows as there are hot
    keys and is broadcast without counting it first.  With ``distinct`` equal rows of
    ``big`` count once; they are removed where the join needs them, so one shuffle serves both.
    """
    if hot is None:
        hot = hot_keys(stats if stats is not None else big, key)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.repartition(key).distinct() if distinct else rows

    if not hot:
        return placed(big).join(small, key, how)
    is_hot = F.col(key).isin(hot)
    cold = placed(big.where(F.coalesce(~is_hot, F.lit(True)))).join(small, key, how)
    small_hot = small.where(is_hot)
    big_hot = big.where(is_hot).distinct() if distinct else big.where(is_hot)
    if small_unique or small_hot.count() <= HOT_BROADCAST_ROWS:
        warm = big_hot.join(F.broadcast(small_hot), key, how)
    else:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(SALT_BUCKETS))
        salted_big = big_hot.withColumn("_salt", salt)
        salted_small = small_hot.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)).cast("array<bigint>"))
        )
        warm = salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
    return cold.unionByName(warm)


def enrich(tx: DataFrame, customers: DataFrame, terminals: DataFrame, how: str = "left",
           stats: DataFrame | None = None, hot: dict | None = None, distinct: bool = False) -> DataFrame:
    """Payments with their card's and terminal's attributes (J1 with ``how="left"``, J2 with ``"inner"``).

    Dimension rows are resolved to one per id first (exact repeats once, conflicting
    ids nulled) so a join never multiplies payments.  With ``distinct`` equal payments
    count once.  Terminals come first: they add fewer columns to what the second join shuffles.
    """
    cust = resolve_dimension(customers, "customer_id")
    term = resolve_dimension(terminals, "terminal_id")
    if hot is None:
        hot = hot_keys_by_column(stats if stats is not None else tx, ["customer_id", "terminal_id"])
    with_term = skew_safe_join(tx, term, "terminal_id", how, hot=hot["terminal_id"], small_unique=True, distinct=distinct)
    return skew_safe_join(with_term, cust, "customer_id", how, hot=hot["customer_id"], small_unique=True)


def radius_pairs(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    left_xy: tuple[str, str],
    right_id: str,
    right_xy: tuple[str, str],
    r: float = 5.0,
) -> DataFrame:
    """All (left id, right id) pairs at Euclidean distance strictly below ``r``, with the least distance.

    Both sides are bucketed into square cells of side ``r``; only the right side is
    copied to its 3 x 3 neighbourhood, so each qualifying pair meets exactly once in
    an equi-join on the cell and no nested-loop join is planned.  The root is taken
    before comparing, as the rule is stated on distances.  Null positions take no part;
    an id with several distinct positions qualifies through any of them.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    lp = (
        left.select(F.col(left_id).alias("_lid"), F.col(lx).alias("_lx"), F.col(ly).alias("_ly"))
        .where(F.col("_lx").isNotNull() & F.col("_ly").isNotNull())
        .distinct()
        .withColumn("_cx", F.floor(F.col("_lx") / r))
        .withColumn("_cy", F.floor(F.col("_ly") / r))
    )
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    rp = (
        right.select(F.col(right_id).alias("_rid"), F.col(rx).alias("_rx"), F.col(ry).alias("_ry"))
        .where(F.col("_rx").isNotNull() & F.col("_ry").isNotNull())
        .distinct()
        .withColumn("_dx", F.explode(offsets))
        .withColumn("_dy", F.explode(offsets))
        .withColumn("_cx", F.floor(F.col("_rx") / r) + F.col("_dx"))
        .withColumn("_cy", F.floor(F.col("_ry") / r) + F.col("_dy"))
        .drop("_dx", "_dy")
    )
    dist = F.sqrt((F.col("_lx") - F.col("_rx")) ** 2 + (F.col("_ly") - F.col("_ry")) ** 2)
    return (
        lp.join(rp, ["_cx", "_cy"])
        .withColumn("distance", dist)
        .where(F.col("distance") < F.lit(float(r)))
        .groupBy(F.col("_lid").alias(left_id), F.col("_rid").alias(right_id))
        .agg(F.min("distance").alias("distance"))
    )


def neighbour_lists(ids: DataFrame, pairs: DataFrame, id_col: str, other_col: str,
                    list_col: str = "available_terminals", count_col: str = "nb_terminals") -> DataFrame:
    """Ascending list of partners and its length per id; ids without partners get [] and 0."""
    lists = pairs.groupBy(id_col).agg(F.sort_array(F.collect_set(other_col)).alias(list_col))
    empty = F.array().cast(lists.schema[list_col].dataType)
    return (
        ids.select(id_col).distinct()
        .join(lists, id_col, "left")
        .select(
            F.col(id_col),
            F.coalesce(F.col(list_col), empty).alias(list_col),
        )
        .withColumn(count_col, F.size(list_col).cast("int"))
    )


def interval_join(
    facts: DataFrame,
    windows: DataFrame,
    fact_key: str,
    fact_day: Column,
    window_key: str = "entity_id",
    start: str = "start_date",
    end: str = "end_date",
    hot: list | None = None,
) -> DataFrame:
    """Facts matched to the windows of their entity with ``start <= day < end``.

    The entity is an equality key, so Spark plans a hash or sort-merge join and
    applies the range as a join condition.  Payments of the ``hot`` entities (see
    ``hot_keys``) are joined against a broadcast of their windows, counted first.
    """
    w = windows.withColumnRenamed(window_key, "_wkey")
    f = facts.withColumn("_fday", fact_day)
    cond = (F.col("_fday") >= F.col(start)) & (F.col("_fday") < F.col(end))

    def _join(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b, (a[fact_key] == b["_wkey"]) & cond, "inner")

    if not hot:
        out = _join(f, w)
    else:
        is_hot = F.col(fact_key).isin(hot)
        hot_windows = w.where(F.col("_wkey").isin(hot))
        if hot_windows.count() <= HOT_BROADCAST_ROWS:
            cold = _join(f.where(F.coalesce(~is_hot, F.lit(True))), w)
            warm = _join(f.where(is_hot), F.broadcast(hot_windows))
            out = cold.unionByName(warm)
        else:
            out = _join(f, w)
    return out.drop("_fday").withColumnRenamed("_wkey", window_key)
