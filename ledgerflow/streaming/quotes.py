"""Streaming: the latest quote per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.times import iso_to_utc
from ledgerflow.plans.quotes import QUOTE_SCHEMA
from ledgerflow.streaming.batches import ANY_AGE, write_batch

LATEST_SCHEMA = "symbol string, quote_time timestamp_ntz, last double, bid double, ask double"


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Per upper-cased symbol, the quote with the latest time (ties: largest last, bid, ask; NULL lowest).

    The maximum of (time, last, bid, ask) is a plain streaming aggregate, so a
    quote arriving late with an older time can never replace a newer one.
    """
    keyed = quotes.select(
        F.upper("symbol").alias("symbol"),
        F.struct(
            iso_to_utc(F.col("datetime")).alias("quote_time"),
            F.col("pricedata.last").alias("last"), F.col("pricedata.bid").alias("bid"),
            F.col("pricedata.ask").alias("ask"),
        ).alias("q"),
    ).where(F.col("q.quote_time").isNotNull())
    best = keyed.groupBy("symbol").agg(F.max("q").alias("q"))
    return best.select("symbol", "q.quote_time", "q.last", "q.bid", "q.ask")


def start_latest_quotes(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the latest-quote table current: after each batch a complete snapshot is written.

    The aggregate's state holds one row per symbol, so each snapshot is bounded
    by the number of symbols, not by the quotes read.
    """
    reader = spark.readStream.schema(QUOTE_SCHEMA).options(**ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    return (latest_quotes(stream).writeStream.outputMode("complete")
            .foreachBatch(lambda df, batch_id: write_batch(df, table, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
