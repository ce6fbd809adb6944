"""Equity quote snapshots: flattening, daily bars and spread statistics.

Snapshots arrive as nested records (a ``pricedata`` struct per quote). Exact
duplicate snapshots are removed with a distinct, which Spark plans as an
aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import iso_to_utc
from ledgerflow.session import read_table

PRICE_FIELDS = ["last", "bid", "ask", "open", "high", "low", "prevclose", "tradevolume"]


def flatten_quotes(quotes: DataFrame) -> DataFrame:
    """Upper-case symbol, exchange, UTC quote time and the main price fields as columns."""
    return quotes.select(
        F.upper("symbol").alias("symbol"),
        "exchange",
        iso_to_utc(F.col("datetime")).alias("quote_time"),
        *[F.col(f"pricedata.{f}").alias(f) for f in PRICE_FIELDS],
    )


def quotes_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot flattened into typed columns with its time as a UTC instant."""
    return flatten_quotes(read_table(spark, data_dir, "quotes"))


_QUOTE_TIME_SQL = r"""CASE WHEN regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
     THEN timezone('UTC', try_strptime(regexp_replace(datetime, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z', '%Y-%m-%dT%H:%M:%S.%f%z'])) END"""

QUOTES_FLATTEN_SQL = f"""
SELECT upper(symbol) AS symbol, exchange, {_QUOTE_TIME_SQL} AS quote_time,
       pricedata."last", pricedata.bid, pricedata.ask, pricedata.open, pricedata.high, pricedata.low,
       pricedata.prevclose, pricedata.tradevolume
FROM quotes
"""


def daily_bars(quotes: DataFrame) -> DataFrame:
    """Daily open, high, low, close of the last price and traded volume per symbol."""
    flat = flatten_quotes(quotes.distinct()).where(F.col("quote_time").isNotNull() & F.col("last").isNotNull())
    day = F.col("quote_time").cast("date").cast("timestamp_ntz")
    return flat.groupBy("symbol", day.alias("day")).agg(
        F.min_by("last", F.struct("quote_time", "last")).alias("open"),
        F.max("last").alias("high"),
        F.min("last").alias("low"),
        F.max_by("last", F.struct("quote_time", "last")).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
        F.sum("tradevolume").alias("volume"),
    )


def quotes_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per symbol over distinct snapshots."""
    return daily_bars(read_table(spark, data_dir, "quotes"))


QUOTES_DAILY_OHLC_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM quotes),
f AS (SELECT upper(symbol) AS symbol, {_QUOTE_TIME_SQL} AS qt, pricedata."last" AS px, pricedata.tradevolume AS tv FROM d)
SELECT symbol, date_trunc('day', qt) AS day,
       arg_min(px, (qt, px)) AS open, max(px) AS high, min(px) AS low, arg_max(px, (qt, px)) AS close,
       count(*) AS quotes, CAST(sum(tv) AS BIGINT) AS volume
FROM f WHERE qt IS NOT NULL AND px IS NOT NULL GROUP BY 1, 2
"""


def price_checks(quotes: DataFrame) -> DataFrame:
    """Per symbol and UTC day, distinct snapshots and how many fail each price check.

    Checks: ``crossed`` (bid above ask), ``last_outside_range`` (last below low or
    above high), ``non_positive_last`` (last at or below zero) and ``no_last``
    (no last price, including snapshots without price data). A check whose inputs
    are missing does not count as failed. Snapshots without a readable time are
    reported under a NULL day. One grouped aggregate, combined map-side.
    """
    flat = flatten_quotes(quotes.distinct())
    day = F.col("quote_time").cast("date").cast("timestamp_ntz")
    last, low, high = F.col("last"), F.col("low"), F.col("high")
    return flat.groupBy("symbol", day.alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("bid") > F.col("ask")).alias("crossed"),
        F.count_if((last < low) | (last > high)).alias("last_outside_range"),
        F.count_if(last <= 0).alias("non_positive_last"),
        F.count_if(last.isNull()).alias("no_last"),
    )


def quote_price_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price sanity counts per symbol over distinct snapshots, to watch feed quality."""
    return price_checks(read_table(spark, data_dir, "quotes"))


QUOTE_PRICE_CHECKS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM quotes),
f AS (SELECT upper(symbol) AS symbol, {_QUOTE_TIME_SQL} AS qt, pricedata."last" AS px, pricedata.bid AS bid,
             pricedata.ask AS ask, pricedata.low AS lo, pricedata.high AS hi FROM d)
SELECT symbol, date_trunc('day', qt) AS day, count(*) AS snapshots,
       count(*) FILTER (WHERE bid > ask) AS crossed,
       count(*) FILTER (WHERE px < lo OR px > hi) AS last_outside_range,
       count(*) FILTER (WHERE px <= 0) AS non_positive_last,
       count(*) FILTER (WHERE px IS NULL) AS no_last
FROM f GROUP BY 1, 2
"""


def spread_stats(quotes: DataFrame) -> DataFrame:
    """Quotes, average and maximum bid-ask spread per symbol and exchange."""
    d = quotes.distinct().where(F.col("pricedata.bid").isNotNull() & F.col("pricedata.ask").isNotNull())
    spread = F.col("pricedata.ask") - F.col("pricedata.bid")
    return d.groupBy(F.upper("symbol").alias("symbol"), "exchange").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg(spread).alias("avg_spread"), F.max(spread).alias("max_spread")
    )


def quote_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid-ask spread statistics per symbol and exchange."""
    return spread_stats(read_table(spark, data_dir, "quotes"))


QUOTE_SPREAD_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM quotes)
SELECT upper(symbol) AS symbol, exchange, count(*) AS quotes,
       avg(pricedata.ask - pricedata.bid) AS avg_spread, max(pricedata.ask - pricedata.bid) AS max_spread
FROM d WHERE pricedata.bid IS NOT NULL AND pricedata.ask IS NOT NULL GROUP BY 1, 2
"""


# Declared schema of a quote snapshot as delivered in JSON files.
PRICEDATA_SCHEMA = (
    "last double, change double, changepercent double, tick bigint, open double, high double, low double, "
    "prevclose double, bid double, ask double, bidsize bigint, asksize bigint, tradevolume bigint, "
    "sharevolume bigint, lasttradedatetime string"
)
QUOTE_SCHEMA = (
    "symbol string, datatype string, entitlement string, delaymin bigint, datetime string, exchange string, "
    f"longname string, shortname string, pricedata struct<{PRICEDATA_SCHEMA}>"
)
TOP_LEVEL_FIELDS = ["symbol", "datatype", "entitlement", "delaymin", "datetime", "exchange", "longname", "shortname"]


def scan_quote_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Quote files holding one top-level JSON array each: one row per element, price fields flattened.

    The schema is declared, so there is no inference pass; each array file is
    read whole by one task (a top-level array cannot be split), so producers
    should write many moderate files.
    """
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(QUOTE_SCHEMA)
    df = spark.read.option("multiLine", "true").schema(schema).json(root)
    price_fields = [f.name for f in schema["pricedata"].dataType.fields]
    return df.select(
        *TOP_LEVEL_FIELDS,
        F.col("pricedata").isNotNull().alias("has_pricedata"),
        *[F.col(f"pricedata.{f}").alias(f"pricedata_{f}") for f in price_fields],
    )


# --- gaps in the quote stream ------------------------------------------------------------

# Gap between consecutive quotes of a symbol, in minutes, above which it is reported.
DEFAULT_GAP_MINUTES = 240


def quote_gaps(spark: SparkSession, data_dir: str, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per symbol and UTC day: consecutive distinct quote times more than ``gap_minutes`` apart.

    Each quote time meets its successor through the skew-safe ordered join
    (:func:`ledgerflow.operators.ordered.next_in_group`), so a symbol holding a
    large share of the quotes is never gathered into one task.
    """
    from ledgerflow.operators.ordered import next_in_group

    flat = flatten_quotes(read_table(spark, data_dir, "quotes")).where(F.col("quote_time").isNotNull())
    times = flat.select(
        "symbol", F.col("quote_time").cast("date").cast("timestamp_ntz").alias("day"), "quote_time"
    ).distinct()
    keyed = times.withColumn("_key", F.struct("symbol", "day"))
    paired = next_in_group(keyed, "_key", ["quote_time"], "quote_time", "next_time")
    gap = F.col("next_time") - F.col("quote_time")
    part = lambda unit: F.extract(F.lit(unit), gap).cast("double")
    minutes = 1440 * part("DAY") + 60 * part("HOUR") + part("MINUTE") + part("SECOND") / 60
    return paired.where(F.col("next_time").isNotNull() & (minutes > gap_minutes)).select(
        "symbol", "day", F.col("quote_time").alias("gap_start"), F.col("next_time").alias("gap_end"),
        minutes.cast("double").alias("gap_minutes"),
    )


QUOTE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT upper(symbol) AS symbol, date_trunc('day', {_QUOTE_TIME_SQL}) AS day,
                  {_QUOTE_TIME_SQL} AS quote_time FROM quotes),
n AS (SELECT *, lead(quote_time) OVER (PARTITION BY symbol, day ORDER BY quote_time) AS next_time
      FROM t WHERE quote_time IS NOT NULL)
SELECT symbol, day, quote_time AS gap_start, next_time AS gap_end,
       CAST(epoch_us(next_time) - epoch_us(quote_time) AS DOUBLE) / 60000000 AS gap_minutes
FROM n WHERE next_time IS NOT NULL AND (epoch_us(next_time) - epoch_us(quote_time)) / 60000000 > 240
"""
