"""Rule-based fraud labels from compromise windows.

Rule 1 flags large amounts.  Rule 2 flags every payment at a terminal inside one
of its compromise windows.  Rule 3 draws a third of the payments that the cards
of each window start day make inside their windows; drawn payments are flagged and
their amount multiplied by five per draw.  A later rule overrides an earlier one.
Draws are keyed hashes, so labels do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.hashing import keyed_uniform
from cardwatch.operators.joins import interval_join
from cardwatch.operators.sampling import lowest_n_per_group, lowest_share_per_group

HIGH_AMOUNT = 220.0
TERMINAL_WINDOW_DAYS = 28
CUSTOMER_WINDOW_DAYS = 14
AMOUNT_FACTOR = 5.0


def normalised_windows(incidents: DataFrame) -> DataFrame:
    """Incidents with ``kind`` in lower case and without white space around it; unknown kinds dropped."""
    kind = F.lower(F.regexp_replace("kind", r"^\s+|\s+$", ""))
    return incidents.withColumn("kind", kind).where(F.col("kind").isin("terminal", "customer"))


def windows_of(incidents: DataFrame, kind: str) -> DataFrame:
    return normalised_windows(incidents).where(F.col("kind") == kind)


def tx_day(tx: DataFrame):
    return F.to_date(F.col("tx_datetime"))


def _hot(hot: dict | None, key: str) -> list:
    return (hot or {}).get(key, [])


def incident_matches(tx: DataFrame, incidents: DataFrame, hot: dict | None = None) -> DataFrame:
    """One row per (tx_id, incident_id) whose entity and window hold the payment.

    ``hot`` maps a key column to its hot keys (see ``joins.hot_keys_by_column``);
    their payments are matched against a broadcast of their windows.
    """
    out = []
    for kind, key in (("terminal", "terminal_id"), ("customer", "customer_id")):
        w = windows_of(incidents, kind).select("incident_id", "kind", "entity_id", "start_date", "end_date")
        m = interval_join(tx.select("tx_id", key, "tx_datetime"), w, key, tx_day(tx), hot=_hot(hot, key))
        out.append(m.select("tx_id", "incident_id", "kind", "entity_id"))
    return out[0].unionByName(out[1]).dropDuplicates(["tx_id", "incident_id"])


def flag_high_amount(tx: DataFrame, threshold: float = HIGH_AMOUNT) -> DataFrame:
    return tx.withColumn("flag_amount", (F.col("tx_amount") > F.lit(threshold)).cast("int"))


def terminal_window_ids(tx: DataFrame, incidents: DataFrame, hot: dict | None = None) -> DataFrame:
    """Distinct tx_id of payments inside a compromise window of their terminal."""
    w = windows_of(incidents, "terminal").select("entity_id", "start_date", "end_date")
    m = interval_join(tx.select("tx_id", "terminal_id", "tx_datetime"), w, "terminal_id", tx_day(tx),
                      hot=_hot(hot, "terminal_id"))
    return m.select("tx_id").distinct()


def customer_window_hits(tx: DataFrame, incidents: DataFrame, one_in: int = 3, seed: int = 0,
                         hot: dict | None = None) -> DataFrame:
    """The draws of rule 3: (start_date, tx_id) pairs.

    Per window start date, the pool is the distinct payments of the cards with a
    window starting that day, inside their window; ``floor(n / one_in)`` are drawn
    with the lowest ``u(seed, 'hit', start_date, tx_id)``.
    """
    w = windows_of(incidents, "customer").select("entity_id", "start_date", "end_date")
    m = interval_join(tx.select("tx_id", "customer_id", "tx_datetime"), w, "customer_id", tx_day(tx),
                      hot=_hot(hot, "customer_id"))
    pool = m.select("start_date", "tx_id").distinct()
    draw = keyed_uniform(seed, "hit", F.col("start_date"), F.col("tx_id"))
    return lowest_share_per_group(pool, ["start_date"], draw, "tx_id", one_in)


def label_customer_windows(tx: DataFrame, incidents: DataFrame, factor: float = AMOUNT_FACTOR,
                           hot: dict | None = None) -> DataFrame:
    """Per payment: ``hits`` (draws holding it), ``flag_customer`` and the multiplied ``amount``."""
    hits = customer_window_hits(tx, incidents, hot=hot).groupBy("tx_id").agg(F.count(F.lit(1)).cast("int").alias("hits"))
    out = tx.join(hits, "tx_id", "left").withColumn("hits", F.coalesce(F.col("hits"), F.lit(0)))
    return out.withColumn("flag_customer", (F.col("hits") > 0).cast("int")).withColumn(
        "amount", F.col("tx_amount") * F.pow(F.lit(factor), F.col("hits"))
    )


def label_fraud(tx: DataFrame, incidents: DataFrame, threshold: float = HIGH_AMOUNT,
                hot: dict | None = None) -> DataFrame:
    """All three rules on deduplicated payments, with ``scenario`` and ``rule_fraud``.

    The flag tables are keyed by tx_id like the payments, so the joins reuse one
    hash partitioning on tx_id.
    """
    term = terminal_window_ids(tx, incidents, hot).withColumn("flag_terminal", F.lit(1))
    out = label_customer_windows(flag_high_amount(tx, threshold), incidents, hot=hot)
    out = out.join(term, "tx_id", "left").withColumn("flag_terminal", F.coalesce("flag_terminal", F.lit(0)))
    scenario = (
        F.when(F.col("flag_customer") == 1, 3)
        .when(F.col("flag_terminal") == 1, 2)
        .when(F.col("flag_amount") == 1, 1)
        .otherwise(0)
    )
    return out.withColumn("scenario", scenario).withColumn("rule_fraud", (F.col("scenario") > 0).cast("int"))


def scenario_counts(labelled: DataFrame) -> DataFrame:
    """Rows newly flagged by each rule in rule order, and rows per final scenario."""
    a, t, c = F.col("flag_amount") == 1, F.col("flag_terminal") == 1, F.col("flag_customer") == 1
    wide = labelled.agg(
        F.count_if(~a & ~t & ~c).alias("n0"),
        F.count_if(a).alias("n1"),
        F.count_if(t & ~a).alias("n2"),
        F.count_if(c & ~a & ~t).alias("n3"),
        *[F.count_if(F.col("scenario") == s).alias(f"f{s}") for s in range(4)],
    )
    rows = F.array(*[
        F.struct(F.lit(s).alias("scenario"), F.col(f"n{s}").alias("newly_flagged"), F.col(f"f{s}").alias("final_count"))
        for s in range(4)
    ])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def daily_draw(entities: DataFrame, id_col: str, kind: str, per_day: int, length_days: int,
               first_day: str, n_days: int, seed: int = 0) -> DataFrame:
    """``per_day`` entities per start day with the lowest ``u(seed, kind, d, id)``, ties to the smaller id."""
    ids = entities.select(F.col(id_col).alias("entity_id")).where(F.col("entity_id").isNotNull()).distinct()
    days = ids.withColumn("_d", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
    u = keyed_uniform(seed, kind, F.col("_d"), F.col("entity_id"))
    picked = lowest_n_per_group(days.withColumn("_u", u), ["_d"], [F.col("_u"), F.col("entity_id")], per_day)
    start = F.date_add(F.to_date(F.lit(first_day)), F.col("_d"))
    return picked.select(
        F.lit(kind).alias("kind"),
        "entity_id",
        start.alias("start_date"),
        F.date_add(start, length_days).alias("end_date"),
    )
