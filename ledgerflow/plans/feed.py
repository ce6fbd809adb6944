"""Jobs over the JSON-lines trade feed.

Each feed line is one raw message. Lines are parsed once into VARIANT values;
unparseable lines (empty, truncated, heartbeats) are quarantined with their
``feed_id`` rather than dropped silently.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.feed import (
    FEED_TRADE_SCHEMA, json_string, parse_feed, parse_message, trade_fields, variant_kind,
)
from ledgerflow.functions.text import to_amount, to_day_first_date
from ledgerflow.operators.versions import latest_per_key, latest_trade_lines
from ledgerflow.session import read_table, run_folder, shared_root

log = logging.getLogger(__name__)

FEED_COLUMNS = ["feed_id", "arrived_at", *FEED_TRADE_SCHEMA.fieldNames()]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_feed")


# --- load -----------------------------------------------------------------------------

def split_feed(feed: DataFrame) -> DataFrame:
    """Every line with its parsed fields and an outcome: 'parsed' or 'quarantine'.

    Quarantined lines keep the raw text; parsed lines drop it.
    """
    v = parse_message(F.col("line"))
    staged = feed.select("feed_id", "arrived_at", "line", v.alias("_v"))
    ok = F.col("_v").isNotNull()
    return staged.select(
        "feed_id", "arrived_at", *trade_fields(F.col("_v")),
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, F.lit("parsed")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def load_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed by its declared fields, writing parsed trades and a quarantine in one pass."""
    out = run_folder(spark, "load_trade_feed")
    split = split_feed(_feed(spark, data_dir))
    split.write.partitionBy("outcome").parquet(out)
    # The declared schema also reads an output in which one outcome, or both, has no rows.
    written = spark.read.schema(split.schema).parquet(out)
    log.info("feed load: %d lines quarantined", written.where("outcome = 'quarantine'").count())
    return written.where("outcome = 'parsed'").select(*FEED_COLUMNS)


_PARSED_FEED_SQL = r"""
SELECT feed_id, arrived_at,
       CASE WHEN json_type(line, '$.guid') = 'VARCHAR' THEN line->>'$.guid' END AS guid,
       CASE WHEN json_type(line, '$.trade_type') = 'VARCHAR' THEN line->>'$.trade_type' END AS trade_type,
       CASE WHEN json_type(line, '$.trade_amount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
             AND regexp_full_match(line->>'$.trade_amount', '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(line->>'$.trade_amount' AS DECIMAL(18,2)) END AS trade_amount,
       CASE WHEN json_type(line, '$.ccy') = 'VARCHAR' THEN line->>'$.ccy' END AS ccy,
       CASE WHEN json_type(line, '$.trade_date') = 'VARCHAR' THEN line->>'$.trade_date' END AS trade_date,
       CASE WHEN json_type(line, '$.trader_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(line->>'$.trader_id' AS INTEGER)
            WHEN json_type(line, '$.trader_id') = 'VARCHAR' AND regexp_full_match(line->>'$.trader_id', '[0-9]+')
            THEN TRY_CAST(line->>'$.trader_id' AS INTEGER) END AS trader_id,
       CASE WHEN json_type(line, '$.cpty_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(line->>'$.cpty_id' AS INTEGER)
            WHEN json_type(line, '$.cpty_id') = 'VARCHAR' AND regexp_full_match(line->>'$.cpty_id', '[0-9]+')
            THEN TRY_CAST(line->>'$.cpty_id' AS INTEGER) END AS cpty_id
FROM trade_feed
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

LOAD_TRADE_FEED_SQL = _PARSED_FEED_SQL


# --- lateness -------------------------------------------------------------------------

def late_messages(feed: DataFrame, min_days: int = 7) -> DataFrame:
    """Messages that arrived more than ``min_days`` whole days after their trade date."""
    parsed = parse_feed(feed)
    day = to_day_first_date(F.col("trade_date"), stripped=True)
    delay = F.datediff(F.to_date("arrived_at"), F.to_date(day))
    return parsed.where(day.isNotNull()).select(
        "feed_id", "guid", "trade_date", "arrived_at", delay.alias("delay_days")
    ).where(F.col("delay_days") > min_days)


def late_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that arrived more than a week after their trade date."""
    return late_messages(_feed(spark, data_dir))


LATE_FEED_MESSAGES_SQL = f"""
WITH p AS ({_PARSED_FEED_SQL}),
d AS (SELECT *, CASE WHEN regexp_full_match(trade_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                     THEN CAST(try_strptime(trade_date, '%d-%m-%Y') AS DATE) END AS day FROM p)
SELECT feed_id, guid, trade_date, arrived_at, CAST(date_diff('day', day, CAST(arrived_at AS DATE)) AS INTEGER) AS delay_days
FROM d WHERE day IS NOT NULL AND date_diff('day', day, CAST(arrived_at AS DATE)) > 7
"""


# --- attribute discovery --------------------------------------------------------------

def item_attributes(feed: DataFrame) -> DataFrame:
    """(attribute, json_type, items) over every key of every object line, nested keys dotted.

    Objects are opened level by level with ``variant_explode``; the loop stops
    when a level holds no more objects. Levels are checkpointed, so each value is
    parsed and opened once, however deep items nest.
    """
    spark = feed.sparkSession
    shared_root(spark)
    level = feed.select("feed_id", parse_message(F.col("line")).alias("v")).where(F.col("v").isNotNull())
    level = level.select("feed_id", F.lit("").alias("prefix"), "v")
    found = []
    while not level.isEmpty():
        exploded = level.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
            "feed_id", F.concat(F.col("prefix"), F.col("key")).alias("attribute"),
            F.schema_of_variant(F.col("value")).alias("_kind"), F.col("value"),
        )
        exploded = exploded.withColumn("json_type", variant_kind(F.col("_kind"))).checkpoint()
        found.append(exploded.select("feed_id", "attribute", "json_type"))
        level = exploded.where(F.col("json_type") == "object").select(
            "feed_id", F.concat(F.col("attribute"), F.lit(".")).alias("prefix"), F.col("value").alias("v")
        )
    everything = spark.createDataFrame([], "feed_id bigint, attribute string, json_type string")
    for f in found:
        everything = everything.unionByName(f)
    return everything.groupBy("attribute", "json_type").agg(F.count(F.lit(1)).alias("items"))


_SPARK_TYPES = {"string": T.StringType(), "number": T.DoubleType(), "boolean": T.BooleanType(),
                "null": T.StringType(), "array": T.StringType()}


def attributes_schema(rows: list[tuple[str, str]]) -> T.StructType:
    """A nested Spark schema for discovered (attribute, json_type) pairs.

    An attribute seen with several types is read as text; arrays are kept as
    their JSON text.
    """
    kinds: dict[str, set[str]] = {}
    for attr, kind in rows:
        kinds.setdefault(attr, set()).add(kind)

    def build(prefix: str) -> T.StructType:
        fields = []
        children = sorted({a[len(prefix):].split(".")[0] for a in kinds if a.startswith(prefix)})
        for name in children:
            path = prefix + name
            ks = kinds.get(path, {"object"}) - {"null"} or {"null"}
            if ks == {"object"}:
                fields.append(T.StructField(name, build(path + ".")))
            elif len(ks) == 1:
                fields.append(T.StructField(name, _SPARK_TYPES[next(iter(ks))]))
            else:
                fields.append(T.StructField(name, T.StringType()))
        return T.StructType(fields)

    return build("")


def discover_item_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute names and JSON types across feed items; the inferred schema is registered.

    The object lines are stored as JSON Lines in the run folder and a catalog
    table with the discovered schema is created over them.
    """
    out = run_folder(spark, "discover_item_attributes")
    feed = _feed(spark, data_dir)
    feed.select("feed_id", "line", parse_message(F.col("line")).alias("_v")).where(
        F.col("_v").isNotNull()
    ).select("feed_id", "line").write.parquet(f"{out}/items_raw")
    items = spark.read.parquet(f"{out}/items_raw")
    attrs = item_attributes(items)
    attrs.write.parquet(f"{out}/attributes")
    attrs = spark.read.parquet(f"{out}/attributes")
    # The attribute list is schema metadata: one row per distinct attribute and type.
    schema = attributes_schema([(r.attribute, r.json_type) for r in attrs.select("attribute", "json_type").collect()])
    items.select("line").write.text(f"{out}/items")
    table = f"feed_items_{out.rsplit('/', 1)[-1]}"
    spark.catalog.createTable(table, path=f"{out}/items", source="json", schema=schema)
    return attrs


# --- feed against files ------------------------------------------------------------------

def reconcile_feed_with_files(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per guid: the feed's and the files' latest amounts and a match status."""
    parsed = parse_feed(feed, keep=("feed_id",)).where(F.col("guid").isNotNull())
    feed_side = latest_per_key(parsed.select("guid", "feed_id", "trade_amount"), "guid", ["feed_id"]).select(
        "guid", F.col("trade_amount").alias("feed_amount")
    ).withColumn("_in_feed", F.lit(True))
    file_side = latest_trade_lines(lines.select("guid", "amount", "landed_at", "src_file", "line_no")).select(
        "guid", to_amount("amount").alias("file_amount")
    ).withColumn("_in_files", F.lit(True))
    both = feed_side.join(file_side, "guid", "full_outer")
    status = (
        F.when(F.col("_in_files").isNull(), "feed_only")
        .when(F.col("_in_feed").isNull(), "files_only")
        .when(F.col("feed_amount") == F.col("file_amount"), "match")
        .otherwise("differs")
    )
    return both.select("guid", "feed_amount", "file_amount", status.alias("status"))


def feed_vs_files_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every guid as feed-only, files-only, matching or differing in amount."""
    return reconcile_feed_with_files(_feed(spark, data_dir), read_table(spark, data_dir, "trade_rows"))


FEED_VS_FILES_RECONCILE_SQL = rf"""
WITH p AS ({_PARSED_FEED_SQL}),
f AS (SELECT guid, trade_amount AS feed_amount FROM p WHERE guid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY guid ORDER BY feed_id DESC) = 1),
l AS (SELECT guid, CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]{{1,2}})?')
                        THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS file_amount
      FROM trade_rows
      QUALIFY row_number() OVER (PARTITION BY guid ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1)
SELECT coalesce(f.guid, l.guid) AS guid, f.feed_amount, l.file_amount,
       CASE WHEN l.guid IS NULL THEN 'feed_only' WHEN f.guid IS NULL THEN 'files_only'
            WHEN f.feed_amount = l.file_amount THEN 'match' ELSE 'differs' END AS status
FROM f FULL OUTER JOIN l ON f.guid = l.guid
"""


# --- latency per channel ---------------------------------------------------------------------

def feed_latency_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and arrival day: messages, parsed and quarantined counts, and trade-to-arrival delay.

    One pass over the feed: each line is parsed once, and the delay (whole days
    from a valid dd-MM-yyyy trade date to the arrival date) is averaged and
    maximised over the parsed messages that carry one. NULL channel is a group.
    """
    feed = _feed(spark, data_dir)
    v = parse_message(F.col("line"))
    staged = feed.select("channel", "arrived_at", v.alias("_v"))
    day = to_day_first_date(json_string(F.col("_v"), "trade_date"), stripped=True)
    delay = F.datediff(F.to_date("arrived_at"), F.to_date(day))
    return staged.groupBy("channel", F.to_date("arrived_at").cast("timestamp_ntz").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_v").alias("parsed"),
        F.sum(F.col("_v").isNull().cast("bigint")).alias("quarantined"),
        F.avg(delay).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )


FEED_LATENCY_BY_CHANNEL_SQL = f"""
WITH p AS ({_PARSED_FEED_SQL}),
d AS (SELECT feed_id, CASE WHEN regexp_full_match(trade_date, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                           THEN CAST(try_strptime(trade_date, '%d-%m-%Y') AS DATE) END AS day FROM p),
j AS (SELECT t.channel, t.arrived_at,
             CASE WHEN coalesce(json_valid(t.line), false) THEN json_type(t.line) = 'OBJECT' ELSE false END AS ok,
             date_diff('day', d.day, CAST(t.arrived_at AS DATE)) AS delay
      FROM trade_feed t LEFT JOIN d USING (feed_id))
SELECT channel, CAST(CAST(arrived_at AS DATE) AS TIMESTAMP) AS arrival_day, count(*) AS messages,
       count(*) FILTER (WHERE ok) AS parsed, count(*) FILTER (WHERE NOT ok) AS quarantined,
       avg(delay) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM j GROUP BY 1, 2
"""


# --- resent copies ----------------------------------------------------------------------------

def feed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and arrival day: parsed messages, originals and resent copies.

    A message is an original when no earlier message (smaller ``feed_id``) has
    exactly the same text, else a resent copy; only lines that parse as a message
    count. Each text's first arrival comes from a grouped ``min_by`` keyed by the
    SHA-256 digest of the line (32 bytes instead of the text; a hot text combines
    map-side), and originals are counted per channel and day from those first
    arrivals, so no join ever meets the raw lines. NULL channel is a group.
    """
    feed = _feed(spark, data_dir).where(parse_message(F.col("line")).isNotNull()).select(
        "feed_id", "channel", F.to_date("arrived_at").cast("timestamp_ntz").alias("arrival_day"),
        F.unhex(F.sha2(F.col("line"), 256)).alias("_digest"),
    )
    groups = ["channel", "arrival_day"]
    messages = feed.groupBy(*groups).agg(F.count(F.lit(1)).alias("messages"))
    first = feed.groupBy("_digest").agg(F.min_by(F.struct(*groups), F.col("feed_id")).alias("_first"))
    originals = first.groupBy(*[F.col(f"_first.{g}").alias(f"_o_{g}") for g in groups]).agg(
        F.count(F.lit(1)).alias("originals")
    )
    same = F.col("channel").eqNullSafe(F.col("_o_channel")) & F.col("arrival_day").eqNullSafe(F.col("_o_arrival_day"))
    joined = messages.join(originals, same, "left")
    return joined.select(
        *groups, "messages", F.coalesce("originals", F.lit(0)).alias("originals"),
        (F.col("messages") - F.coalesce("originals", F.lit(0))).alias("resent"),
    )


FEED_RESENDS_SQL = """
WITH p AS (SELECT feed_id, channel, line, CAST(CAST(arrived_at AS DATE) AS TIMESTAMP) AS arrival_day FROM trade_feed
           WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END),
f AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY feed_id) = 1 AS original FROM p)
SELECT channel, arrival_day, count(*) AS messages, count(*) FILTER (WHERE original) AS originals,
       count(*) FILTER (WHERE NOT original) AS resent
FROM f GROUP BY 1, 2
"""
