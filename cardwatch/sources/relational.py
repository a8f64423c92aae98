"""Typed relational tables: bulk load of payments and parallel import by key ranges (IO6, IO7).

With a JDBC URL the table lives in an external database and Spark's JDBC writer and
partitioned reader move the rows.  Without one, the table is a Spark SQL table in
the session catalog, stored under the job's output folder; the same typed columns
(time as text of at most 50 characters, amount as single precision) apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the relational payment table and their SQL types.
TX_TABLE_COLUMNS = [
    ("tx_id", "BIGINT"),
    ("tx_datetime", "VARCHAR(50)"),
    ("customer_id", "BIGINT"),
    ("terminal_id", "BIGINT"),
    ("tx_amount", "FLOAT"),
    ("tx_time_seconds", "BIGINT"),
    ("tx_time_days", "INT"),
]


def table_rows(tx: DataFrame) -> DataFrame:
    """Payments in the table's types: whole-second time text, single-precision amount."""
    return tx.select(
        "tx_id",
        F.date_format("tx_datetime", "yyyy-MM-dd HH:mm:ss").alias("tx_datetime"),
        "customer_id",
        "terminal_id",
        F.col("tx_amount").cast("float").alias("tx_amount"),
        "tx_time_seconds",
        "tx_time_days",
    )


def load_table(spark: SparkSession, rows: DataFrame, table: str, location: str | None = None,
               jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Create (or replace the rows of) the typed table and return it read back."""
    if jdbc_url:
        types = ", ".join(f"{c} {t}" for c, t in TX_TABLE_COLUMNS if t in ("VARCHAR(50)", "FLOAT"))
        props = dict(properties or {})
        rows.write.option("createTableColumnTypes", types).jdbc(jdbc_url, table, "overwrite", props)
        return spark.read.jdbc(jdbc_url, table, properties=props)
    columns = ", ".join(f"{c} {t}" for c, t in TX_TABLE_COLUMNS)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{where}")
    rows.select(*[c for c, _ in TX_TABLE_COLUMNS]).write.insertInto(table, overwrite=True)
    return spark.table(table)


def import_ranges(spark: SparkSession, table: str, column: str, n: int, out_dir: str,
                  jdbc_url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Copy a table to Parquet files, read as ``n`` parallel ranges of ``column``.

    The ranges split [min, max] of the column evenly; the first range also takes
    values below the split points and the last those above, so every row is read
    exactly once whatever ``n`` is.  Returns the rows read back from the files.
    """
    source = spark.read.jdbc(jdbc_url, table, properties=dict(properties or {})) if jdbc_url else spark.table(table)
    lo, hi = source.agg(F.min(column), F.max(column)).first()
    if lo is None:
        source.limit(0).write.mode("overwrite").parquet(out_dir)
        return spark.read.parquet(out_dir)
    if jdbc_url:
        parts = spark.read.jdbc(jdbc_url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                                numPartitions=n, properties=dict(properties or {}))
    else:
        step = (hi - lo + 1) / n
        cuts = [lo + int(step * i) for i in range(1, n)]
        ranges = []
        for i in range(n):
            cond = F.lit(True)
            if i > 0:
                cond = cond & (F.col(column) >= F.lit(cuts[i - 1]))
            if i < n - 1:
                cond = cond & (F.col(column) < F.lit(cuts[i]))
            ranges.append(source.where(cond))
        parts = ranges[0]
        for r in ranges[1:]:
            parts = parts.unionByName(r)
    parts.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
