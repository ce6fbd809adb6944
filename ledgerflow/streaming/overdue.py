"""Watch two streams for trades that the feed announced and no delivered file holds in time.

A trade is announced by its first feed message and delivered with its first file line. It is
overdue if the delivery comes later than the announcement plus the time allowed, or never.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.feed import json_string, parse_message
from ledgerflow.streaming.batches import ANY_AGE, latest_snapshot, read_batches, write_batch
from ledgerflow.streaming.feed import read_feed_stream

DELIVERED_SCHEMA = "guid string, landed_at timestamp_ntz"
TRADE_SCHEMA = "guid string, feed_id bigint, announced_at timestamp_ntz, delivered_at timestamp_ntz"
OUTCOME_SCHEMA = f"{TRADE_SCHEMA}, overdue boolean, batch bigint"
SEEN_SCHEMA = "last_message timestamp_ntz, last_line timestamp_ntz"


def trade_times(spark: SparkSession, messages: str, lines: str) -> DataFrame:
    """A stream with one row per guid: its first announcement, first delivery, and the latest of each.

    First times are minima, so neither the order of rows, nor which stream is ahead, nor a
    repeated row changes them. A guid is remembered for good, as its file line may come long
    before or after its message; a store on disk (RocksDB) suits that.
    """
    guid = json_string(parse_message(F.col("line")), "guid")
    announced = read_feed_stream(spark, messages).select(
        guid.alias("guid"), F.struct("arrived_at", "feed_id").alias("message"), F.lit(None).cast("timestamp_ntz").alias("landed_at"))
    delivered = spark.readStream.schema(DELIVERED_SCHEMA).options(**ANY_AGE).parquet(lines).select(
        "guid", F.lit(None).cast("struct<arrived_at: timestamp_ntz, feed_id: bigint>").alias("message"), "landed_at")
    return announced.union(delivered).where(F.col("guid").isNotNull()).groupBy("guid").agg(
        F.min("message").alias("message"), F.min("landed_at").alias("delivered_at"),
        F.max("message.arrived_at").alias("last_message"), F.max("landed_at").alias("last_line"))


def start_overdue_watch(
    spark: SparkSession, messages: str, lines: str, out: str, checkpoint: str, allowed_hours: int,
) -> StreamingQuery:
    """Read what has landed in both folders, and write each trade's outcome once it is known.

    A micro-batch looks at the trades it touched and at those still waiting, which the time allowed
    keeps few. A deadline has passed when both streams have gone beyond it. An overdue trade
    that is delivered after all gets a new outcome, which replaces the one before.
    Started again on the same checkpoint, the query resumes; a batch that runs again replaces its own output.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        changed = changed.persist()
        try:
            before = latest_snapshot(session, f"{out}/seen", SEEN_SCHEMA, before=batch_id)
            seen = before.union(changed.select("last_message", "last_line")).agg(
                F.max("last_message").alias("last_message"), F.max("last_line").alias("last_line"))
            write_batch(seen, f"{out}/seen", batch_id)
            last = latest_snapshot(session, f"{out}/seen", SEEN_SCHEMA, before=batch_id + 1)
            # Null, and so before no deadline, until both streams have shown a row.
            now = last.select(F.when(F.col("last_message") < F.col("last_line"), F.col("last_message"))
                              .when(F.col("last_message").isNotNull(), F.col("last_line")).alias("now"))
            waiting = latest_snapshot(session, f"{out}/waiting", TRADE_SCHEMA, before=batch_id)
            touched = changed.where("message IS NOT NULL").select(
                "guid", F.col("message.feed_id").alias("feed_id"), F.col("message.arrived_at").alias("announced_at"), "delivered_at")
            trades = waiting.join(changed.select("guid"), "guid", "left_anti").union(touched)
            deadline = _deadline(allowed_hours)
            known = F.col("delivered_at").isNotNull() | F.coalesce(deadline < F.lit(now.first()["now"]).cast("timestamp_ntz"), F.lit(False))
            write_batch(trades.where(~known), f"{out}/waiting", batch_id)
            overdue = F.coalesce(F.col("delivered_at") > deadline, F.lit(True))
            write_batch(trades.where(known).withColumns({"overdue": overdue, "batch": F.lit(batch_id).cast("bigint")}),
                        f"{out}/outcomes", batch_id)
        finally:
            changed.unpersist()

    return (trade_times(spark, messages, lines).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _deadline(allowed_hours: int):
    return F.col("announced_at") + F.make_dt_interval(hours=F.lit(allowed_hours))


def overdue_trades(spark: SparkSession, out: str, allowed_hours: int, as_of: str | None = None) -> DataFrame:
    """One row per overdue trade, with its delivery if that came late.

    Trades still waiting count as overdue if their deadline lies before ``as_of``; without it,
    none does. Pass a time after the last deadline once both sources have ended.
    """
    columns = ["feed_id", "announced_at", "delivered_at"]
    latest = read_batches(spark, f"{out}/outcomes", OUTCOME_SCHEMA).groupBy("guid").agg(
        F.max_by(F.struct(*columns, "overdue"), "batch").alias("t"))
    settled = latest.where("t.overdue").select("guid", *[f"t.{c}" for c in columns])
    waiting = latest_snapshot(spark, f"{out}/waiting", TRADE_SCHEMA)
    passed = _deadline(allowed_hours) < F.lit(as_of).cast("timestamp_ntz")
    return settled.union(waiting.where(passed))
