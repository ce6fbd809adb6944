"""Generators of large test tables for load, aggregation, bucketing and erasure tests.

Row counts come from an existing table (so generated data grows with it) and
every value is a repeatable hashed draw (:mod:`ledgerflow.functions.draws`).
Generation is ``spark.range`` plus column expressions, so it runs in parallel
with no data passing through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.draws import pick, rounded, uuid4
from ledgerflow.session import read_table, run_folder
from ledgerflow.sinks.files import write_csv
from ledgerflow.sources.files import read_csv_text

# Currencies drawn by round(U * 3): EUR 1/6, DKK 1/3, GBP 1/3, USD 1/6.
GENERATED_CCYS = ["EUR", "DKK", "GBP", "USD"]
TRADE_COLUMNS = ["trade_type", "amount", "ccy", "trade_date", "trader_id", "cpty_id"]
ROWS_PER_PARTITION = 1_000_000
DEFAULT_SEED = 42


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(0, n, 1, max(1, -(-n // ROWS_PER_PARTITION)))


def generated_trades(spark: SparkSession, n: int, seed: int, with_guid: bool = False) -> DataFrame:
    """``n`` raw trades as text; day 0..30 and month 0..12 give some impossible dates."""
    i = F.col("id")
    cols = [
        F.lit("FXSPOT").alias("trade_type"),
        rounded(seed, "amount", i, 1_000_000).cast("string").alias("amount"),
        pick(seed, "ccy", i, GENERATED_CCYS).alias("ccy"),
        F.format_string("%02d-%02d-2021", rounded(seed, "day", i, 30), rounded(seed, "month", i, 12)).alias("trade_date"),
        rounded(seed, "trader", i, 100).cast("string").alias("trader_id"),
        rounded(seed, "cpty", i, 800).cast("string").alias("cpty_id"),
    ]
    if with_guid:
        cols.insert(0, uuid4(seed, i).alias("guid"))
    return _ids(spark, n).select(*cols)


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = run_folder(spark, job)
    write_csv(df, out)
    return read_csv_text(spark, out, df.columns)


def generate_trades(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many generated raw trades as trade_rows has lines, written as header CSV."""
    n = read_table(spark, data_dir, "trade_rows").count()
    return _write_and_read(spark, generated_trades(spark, n, seed), "generate_trades")


def generate_trades_with_id(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated raw trades with a leading version-4 UUID, written as header CSV."""
    n = read_table(spark, data_dir, "trade_rows").count()
    return _write_and_read(spark, generated_trades(spark, n, seed, with_guid=True), "generate_trades_with_id")


def generated_accounts(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` bank accounts with fake personal ids DD-MM-YY-NNNN (not unique by design)."""
    i = F.col("id")
    cpr = F.format_string(
        "%02d-%02d-%02d-%04d",
        rounded(seed, "cpr_day", i, 30), rounded(seed, "cpr_month", i, 12),
        rounded(seed, "cpr_year", i, 80) + F.lit(10), rounded(seed, "cpr_serial", i, 9999),
    )
    return _ids(spark, n).select(
        rounded(seed, "balance", i, 1_000_000).alias("balance"),
        pick(seed, "ccy", i, GENERATED_CCYS).alias("ccy"),
        rounded(seed, "account", i, 10_000).cast("int").alias("bank_account_id"),
        cpr.alias("cpr"),
    )


def generate_accounts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many generated accounts as the accounts table has rows."""
    n = read_table(spark, data_dir, "accounts").count()
    return generated_accounts(spark, n, seed)
