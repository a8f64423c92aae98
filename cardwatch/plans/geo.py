"""Cards and terminals on the plane: pairs within a radius and per-card terminal lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import joins
from cardwatch.sources.tables import read_table


def terminals_within_radius(spark: SparkSession, data_dir: str, r: float = 5.0) -> DataFrame:
    return joins.radius_pairs(
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "terminals"),
        "customer_id", ("x_customer_id", "y_customer_id"),
        "terminal_id", ("x_terminal_id", "y_terminal_id"),
        r,
    )


def customer_terminal_lists(spark: SparkSession, data_dir: str, r: float = 5.0) -> DataFrame:
    pairs = terminals_within_radius(spark, data_dir, r)
    return joins.neighbour_lists(
        read_table(spark, data_dir, "customers"), pairs, "customer_id", "terminal_id"
    ).select("customer_id", "available_terminals", "nb_terminals")


# Reference SQL of the radius pairs (a brute-force distance over all pairs).
RADIUS_PAIRS_SQL = """
SELECT c.customer_id, t.terminal_id,
       MIN(sqrt((c.x_customer_id - t.x_terminal_id) ^ 2 + (c.y_customer_id - t.y_terminal_id) ^ 2)) AS distance
FROM (SELECT DISTINCT customer_id, x_customer_id, y_customer_id FROM customers
      WHERE x_customer_id IS NOT NULL AND y_customer_id IS NOT NULL) c,
     (SELECT DISTINCT terminal_id, x_terminal_id, y_terminal_id FROM terminals
      WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL) t
WHERE sqrt((c.x_customer_id - t.x_terminal_id) ^ 2 + (c.y_customer_id - t.y_terminal_id) ^ 2) < 5
GROUP BY c.customer_id, t.terminal_id
"""
