"""The daily trade load: merge delivered lines into a lasting table of trades, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import to_amount, to_day_first_date
from ledgerflow.functions.trades import RAW_TRADE_COLUMNS
from ledgerflow.operators.versions import TRADE_LINE_ORDER, latest_per_key
from ledgerflow.session import read_table, run_folder

FIELDS = RAW_TRADE_COLUMNS[1:]


def create_trades(spark: SparkSession, table: str, path: str) -> str:
    """Create the table of trades, one row for each ``guid``, if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(f'{c} STRING' for c in RAW_TRADE_COLUMNS)}) USING parquet LOCATION '{path}'")
    return table


def merge_days(spark: SparkSession, table: str, lines: DataFrame, out: str) -> DataFrame:
    """Merge delivered lines into ``table`` as if each landing day had been loaded after the other.

    Lines without a valid amount or trade date go to ``out``/rejected. Of a day's other lines of a trade, the
    last one counts: it is inserted, or replaces the row of that trade. Returns the counts per day.

    All days take one pass: a trade's rows of successive days are compared with each other, so a window
    holds one row for each day of a trade. The new table is written beside the old one, which readers see
    until the end; a run that fails changes nothing, and loading the last day again neither.
    """
    checked = lines.withColumns({
        "day": F.to_date("landed_at"),
        "valid": to_amount("amount").isNotNull() & to_day_first_date("trade_date").isNotNull(),
    })
    checked.where(~F.col("valid")).drop("day", "valid").write.parquet(f"{out}/rejected")
    held = spark.table(table)
    base = held.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(to_amount("amount")), F.lit(0)).alias("amount")).first()

    trade = F.struct(*FIELDS)
    loaded = latest_per_key(checked.where("valid"), ["guid", "day"], TRADE_LINE_ORDER)
    states = held.select("guid", F.lit(None).cast("date").alias("day"), trade.alias("new")).unionByName(loaded.select("guid", "day", trade.alias("new")))
    steps = states.withColumn("old", F.lag("new").over(Window.partitionBy("guid").orderBy(F.asc_nulls_first("day")))).where("day IS NOT NULL")
    first, same = F.col("old").isNull(), F.col("old").eqNullSafe(F.col("new"))
    changes = steps.groupBy("day").agg(
        F.count_if(first).alias("inserted"), F.count_if(~first & ~same).alias("updated"), F.count_if(same).alias("unchanged"),
        F.sum(to_amount("new.amount") - F.coalesce(to_amount("old.amount"), F.lit(0))).alias("added"),
    )
    so_far = Window.orderBy("day")  # one row a day
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    report = checked.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("rejected")).join(changes, "day", "left").select(
        F.col("day").alias("load_day"), "lines", "rejected", count("inserted"), count("updated"), count("unchanged"),
        (F.lit(base.rows) + F.sum(count("inserted")).over(so_far)).cast("bigint").alias("table_rows"),
        (F.lit(base.amount) + F.sum(count("added")).over(so_far)).cast("decimal(28,2)").alias("table_amount"),
    )
    report.write.parquet(f"{out}/report")
    last = states.groupBy("guid").agg(F.max(F.struct("day", "new")).alias("last"))
    last.select("guid", *[f"last.new.{c}" for c in FIELDS]).write.parquet(f"{out}/trades")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{out}/trades'")
    spark.catalog.refreshTable(table)
    return spark.read.schema(report.schema).parquet(f"{out}/report")


def load_trade_days(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load all delivered lines into ``table`` (a new one by default), and report each day's counts."""
    out = run_folder(spark, "load_trade_days")
    name = create_trades(spark, table or f"trades_{out.rsplit('/', 1)[-1]}", f"{out}/empty")
    return merge_days(spark, name, read_table(spark, data_dir, "trade_rows"), out)
