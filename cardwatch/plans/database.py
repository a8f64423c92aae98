"""Moving payments into and out of a typed relational table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cardwatch import config
from cardwatch.sources import relational
from cardwatch.sources.tables import read_table


def _table_name(data_dir: str) -> str:
    return "cardwatch_tx_" + hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]


def load_tx_to_database(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                        properties: dict | None = None) -> DataFrame:
    """Bulk-load every payment row into the typed table and read it back."""
    rows = relational.table_rows(read_table(spark, data_dir, "card_tx"))
    location = config.job_dir(spark, data_dir, "relational/tx_table")
    return relational.load_table(spark, rows, _table_name(data_dir), location, jdbc_url, properties)


def import_tx_from_database(spark: SparkSession, data_dir: str, n: int = 4, jdbc_url: str | None = None,
                            properties: dict | None = None) -> DataFrame:
    """Copy the typed payment table to Parquet in ``n`` parallel key ranges of tx_id."""
    table = _table_name(data_dir)
    if jdbc_url is None and not spark.catalog.tableExists(table):
        load_tx_to_database(spark, data_dir)
    out = config.job_dir(spark, data_dir, "relational/imported")
    return relational.import_ranges(spark, table, "tx_id", n, out, jdbc_url, properties)


# Reference SQL of the rows as the typed table holds them.
TX_TABLE_SQL = """
SELECT tx_id, strftime(tx_datetime, '%Y-%m-%d %H:%M:%S') AS tx_datetime, customer_id, terminal_id,
       CAST(tx_amount AS FLOAT) AS tx_amount, tx_time_seconds, tx_time_days
FROM card_tx
"""
