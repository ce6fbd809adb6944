"""Streaming jobs over the trade feed.

The feed arrives as files of raw message lines (``feed_id, line, channel,
arrived_at``), read with Structured Streaming. Every query keeps a checkpoint,
so it can stop and resume without losing or repeating a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.feed import parse_feed
from ledgerflow.functions.text import to_day_first_date
from ledgerflow.plans.feed import FEED_COLUMNS, split_feed
from ledgerflow.streaming.batches import ANY_AGE, latest_snapshot, read_batches, write_batch

FEED_SCHEMA = "feed_id bigint, line string, channel string, arrived_at timestamp_ntz"
PARSED_SCHEMA = (
    "feed_id bigint, arrived_at timestamp_ntz, guid string, trade_type string, trade_amount decimal(18,2), "
    "ccy string, trade_date string, trader_id int, cpty_id int"
)
QUARANTINE_SCHEMA = "feed_id bigint, line string"


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed landing folder (Parquet files of raw lines) as a stream, oldest files first.

    ``files_per_batch`` caps a micro-batch; without it each batch takes every
    file that has landed. One task may read a whole file, so its lines are dealt out
    over all tasks before anything parses them; lines that name the same guid stay
    together, in their order.
    """
    guid = F.regexp_extract("line", r'"guid"\s*:\s*"([^"]+)"', 1)
    reader = spark.readStream.schema(FEED_SCHEMA).options(**ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).repartition(spark.sparkContext.defaultParallelism, F.coalesce(F.nullif(guid, F.lit("")), F.col("feed_id").cast("string")))


def parsed_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed stream reduced to lines that are one JSON object, with their declared fields."""
    return parse_feed(read_feed_stream(spark, landing, files_per_batch))


# --- parsed feed into a file table, with quarantine and restart ------------------------------

def start_feed_sink(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Stream parsed messages into ``table`` and unparseable lines into ``quarantine``.

    Each micro-batch is split once and written to per-batch folders in both
    outputs. The query processes what has landed and stops; started again with
    the same checkpoint, it resumes with the files that landed since.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        split = split_feed(batch).persist()
        try:
            write_batch(split.where(F.col("outcome") == "parsed").select(*FEED_COLUMNS), table, batch_id)
            write_batch(split.where(F.col("outcome") == "quarantine").select("feed_id", "line"), quarantine, batch_id)
        finally:
            split.unpersist()

    writer = read_feed_stream(spark, landing).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


# --- running currency totals, each guid counted once --------------------------------------------

TOTALS_SCHEMA = "ccy string, trades bigint, sum_trade_amount decimal(28,2)"
FIRST_LINE = "struct<feed_id: bigint, ccy: string, amount: decimal(18,2)>"
FIRST_LINES_SCHEMA = f"guid string, line {FIRST_LINE}, replaced {FIRST_LINE}"


def earlier_first_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Each guid of ``lines`` whose first line (by feed_id) is new, or comes before the one ``known``.

    ``replaced`` is the line known so far, null for a new guid.
    """
    first = lines.groupBy("guid").agg(F.min(F.struct("feed_id", "ccy", "amount")).alias("line"))
    before = known.groupBy("guid").agg(F.min("line").alias("replaced"))
    return first.join(before, "guid", "left").where(
        F.col("replaced").isNull() | (F.col("line.feed_id") < F.col("replaced.feed_id")))


def start_ccy_totals(spark: SparkSession, landing: str, totals: str, checkpoint: str) -> StreamingQuery:
    """Keep running trade counts and amounts per currency over the feed stream, each guid by its first line.

    Each micro-batch writes the first lines it finds below ``totals``, adds what they change to the
    previous totals snapshot (one row per currency) and writes a new one. It compares its guids with
    those of earlier batches only, so a batch that runs again writes the same.
    """
    lines = parsed_feed_stream(spark, landing).where(F.col("guid").isNotNull()).select(
        "guid", "feed_id", F.upper(F.trim(F.col("ccy"))).alias("ccy"), F.col("trade_amount").alias("amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session, firsts = batch.sparkSession, f"{totals}/first_lines"
        write_batch(earlier_first_lines(batch, read_batches(session, firsts, FIRST_LINES_SCHEMA, before=batch_id)), firsts, batch_id)
        changed = latest_snapshot(session, firsts, FIRST_LINES_SCHEMA, before=batch_id + 1)
        added = changed.select("line.ccy", F.lit(1).alias("trades"), "line.amount")
        removed = changed.where("replaced IS NOT NULL").select("replaced.ccy", F.lit(-1), -F.col("replaced.amount"))
        change = added.union(removed).groupBy("ccy").agg(F.sum("trades").alias("d_trades"), F.sum("amount").alias("d_amount"))
        before = latest_snapshot(session, totals, TOTALS_SCHEMA, before=batch_id)
        merged = before.join(change, before["ccy"].eqNullSafe(change["ccy"]), "full_outer").select(
            F.coalesce(before["ccy"], change["ccy"]).alias("ccy"),
            (F.coalesce(F.col("trades"), F.lit(0)) + F.coalesce(F.col("d_trades"), F.lit(0))).cast("bigint").alias("trades"),
            _add_amounts(F.col("sum_trade_amount"), F.col("d_amount")).alias("sum_trade_amount"),
        )
        write_batch(merged.where(F.col("trades") > 0), totals, batch_id)

    return (lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _add_amounts(total, delta):
    both = F.coalesce(total, F.lit(0)) + F.coalesce(delta, F.lit(0))
    return F.when(total.isNull() & delta.isNull(), F.lit(None)).otherwise(both).cast("decimal(28,2)")


# --- daily windows by trade date -------------------------------------------------------------

DAILY_SCHEMA = "day timestamp_ntz, ccy string, trades bigint, sum_trade_amount decimal(28,2)"


def daily_windows(parsed: DataFrame, lateness: str) -> DataFrame:
    """Per trade day and currency: trades and amount, each day emitted once it closes.

    Event time is the trade date at UTC midnight. The watermark trails the
    latest trade date seen by ``lateness``; a day is final (and emitted) when
    the watermark passes its end, and messages for days already closed are
    dropped. Resent copies of a guid within the allowance count once.
    """
    day = to_day_first_date(F.col("trade_date"), stripped=True)
    event = F.timestamp_seconds(F.unix_date(F.to_date(day)).cast("bigint") * 86400)
    keyed = parsed.where(day.isNotNull()).select(
        "guid", F.upper(F.trim(F.col("ccy"))).alias("ccy"), "trade_amount", event.alias("event_time")
    ).withWatermark("event_time", lateness)
    once = keyed.dropDuplicatesWithinWatermark(["guid"])
    agg = once.groupBy(F.window("event_time", "1 day"), "ccy").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_amount").alias("sum_trade_amount")
    )
    day_start = F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return agg.select(day_start.cast("timestamp_ntz").alias("day"), "ccy", "trades", "sum_trade_amount")


def start_daily_windows(
    spark: SparkSession, landing: str, out: str, checkpoint: str, lateness: str = "30 days",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append closed days to a Parquet file table (the file sink is exactly-once).

    The watermark moves between micro-batches, so batches are kept small
    (``files_per_batch``) for days to close while the feed is consumed.
    """
    parsed = parsed_feed_stream(spark, landing, files_per_batch)
    return (daily_windows(parsed, lateness).writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
