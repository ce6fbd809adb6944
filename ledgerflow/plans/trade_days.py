"""A lasting table of delivered trade lines, kept by landing day.

A run replaces the days it loads and no others, so a day can be loaded again after a correction,
or after a failure, without doubling a line. Trades are erased from it day by day: only days
that hold one are written again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.trades import RAW_TRADE_COLUMNS
from ledgerflow.operators.partitions import erase_from_partitions, replace_partitions
from ledgerflow.session import run_folder

log = logging.getLogger(__name__)

DAY_TABLE_COLUMNS = ["src_file", "line_no", "load_day", *RAW_TRADE_COLUMNS, "run"]


def create_day_table(spark: SparkSession, table: str, path: str | None = None) -> str:
    """Create the table if it does not exist yet, at ``path`` or in the warehouse."""
    fields = ", ".join(f"{c} STRING" for c in RAW_TRADE_COLUMNS)
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (src_file STRING, line_no BIGINT, {fields}, run INT, load_day DATE) "
        f"USING parquet PARTITIONED BY (load_day){location}"
    )
    return table


def load_days(spark: SparkSession, table: str, lines: DataFrame, run: int) -> DataFrame:
    """Load delivered lines into ``table`` by the date they landed, replacing those days. Returns the table."""
    before = spark.table(table).count()
    rows = lines.select("*", F.to_date("landed_at").alias("load_day"), F.lit(run).alias("run"))
    days = replace_partitions(rows, table, run_folder(spark, "load_days"))
    log.info("run %d replaced %d days: %d rows before, %d after", run, len(days), before, spark.table(table).count())
    return spark.table(table).select(DAY_TABLE_COLUMNS)


def erase_trades(spark: SparkSession, table: str, guids: DataFrame) -> DataFrame:
    """Remove the trades named by the ``guid`` column of ``guids`` from ``table``. Returns the table."""
    before = spark.table(table).count()
    days = erase_from_partitions(spark, table, "guid", guids.select(F.col("guid").alias("key")), run_folder(spark, "erase_trades"))
    log.info("erasure rewrote %d days: %d rows before, %d after", len(days), before, spark.table(table).count())
    return spark.table(table).select(DAY_TABLE_COLUMNS)
