"""Cleaning, validation and routing of delivered trade lines.

These jobs prepare lines for the relational trade table: strip and parse fields,
keep the latest version of each trade, check lines against the table definition,
and split good lines from rejects in a single pass over the input.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.times import wall_clock
from ledgerflow.functions.text import strip_spaces, to_amount, to_day_first_date
from ledgerflow.functions.trades import (
    LISTED_CCYS, MAPPED_TRADE_COLUMNS, RAW_TRADE_COLUMNS, map_trades, mapped_trade_columns,
)
from ledgerflow.operators.validation import failed_checks, over_length_columns, too_long
from ledgerflow.operators.versions import TRADE_LINE_ORDER, latest_trade_lines
from ledgerflow.plans.trade_sql import LATEST_TRADE_LINES_SQL, MAPPED_TRADE_ROWS_SQL
from ledgerflow.session import read_table, run_folder

log = logging.getLogger(__name__)

# Column widths of the relational trade table's text columns.
TRADE_TABLE_TEXT_LIMITS = [("trade_type", 30), ("trade_ccy", 3)]

# Run time stamped by the registered jobs, fixed so their output is repeatable;
# production runs pass their own.
DEFAULT_RUN_TIME = dt.datetime(2021, 6, 30, 12, 0, 0)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_rows")


# --- clean in place -----------------------------------------------------------------

def clean_trade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip amount, ccy and trader_id, parse trade_date; other columns untouched."""
    lines = _lines(spark, data_dir)
    return lines.withColumns({
        "amount": strip_spaces("amount"),
        "ccy": strip_spaces("ccy"),
        "trade_date": to_day_first_date("trade_date"),
        "trader_id": strip_spaces("trader_id"),
    })


CLEAN_TRADE_COLUMNS_SQL = r"""
SELECT guid, trade_type, trim(amount, ' ') AS amount, trim(ccy, ' ') AS ccy,
       CASE WHEN regexp_full_match(trim(trade_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(trim(trade_date, ' '), '%d-%m-%Y') AS TIMESTAMP) END AS trade_date,
       trim(trader_id, ' ') AS trader_id, cpty_id, src_file, line_no, landed_at
FROM trade_rows
"""


# --- latest version per trade -------------------------------------------------------

def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per guid: its latest line, mapped, with the number of versions delivered."""
    latest = latest_trade_lines(_lines(spark, data_dir), count_as="versions")
    mapped = [e.alias(n) for n, e in mapped_trade_columns().items()]
    return latest.select("guid", *mapped, "src_file", "line_no", "landed_at", "versions")


DEDUPE_TRADES_SQL = f"""
WITH trade_rows AS ({LATEST_TRADE_LINES_SQL}),
m AS (SELECT x.*, l.versions FROM ({MAPPED_TRADE_ROWS_SQL}) x JOIN trade_rows l USING (src_file, line_no))
SELECT guid, trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id,
       src_file, line_no, landed_at, versions FROM m
"""


# --- corrections ----------------------------------------------------------------------

def trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades delivered with more than one amount: the first and the latest amount and the change.

    Amounts are compared as delivered text with spaces stripped; a NULL amount is a
    value of its own. Lines without a guid are not trades and are left out. First
    and latest follow delivery order (landing time, file, line). Everything is one
    grouped aggregate per guid, combined map-side, so a guid delivered a great many
    times costs one partial row per input partition. ``amount_change`` is the
    latest parsed amount minus the first, NULL where either does not parse.
    """
    amount = strip_spaces("amount")
    delivery = F.struct(*[F.col(c) for c in TRADE_LINE_ORDER])
    line = F.struct(amount.alias("amount"), F.col("landed_at"))
    per_guid = _lines(spark, data_dir).where(F.col("guid").isNotNull()).groupBy("guid").agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.count_distinct(amount) + F.max(F.when(amount.isNull(), 1).otherwise(0))).alias("amount_versions"),
        F.min_by(line, delivery).alias("_first"),
        F.max_by(line, delivery).alias("_latest"),
    )
    return per_guid.where(F.col("amount_versions") >= 2).select(
        "guid", "deliveries", "amount_versions",
        F.col("_first.amount").alias("first_amount"), F.col("_latest.amount").alias("latest_amount"),
        (to_amount("_latest.amount", stripped=True) - to_amount("_first.amount", stripped=True)).alias("amount_change"),
        F.col("_first.landed_at").alias("first_landed_at"), F.col("_latest.landed_at").alias("latest_landed_at"),
    )


TRADE_CORRECTIONS_SQL = r"""
WITH l AS (SELECT guid, trim(amount, ' ') AS a, landed_at, src_file, line_no FROM trade_rows WHERE guid IS NOT NULL),
g AS (SELECT guid, count(*) AS deliveries,
             count(DISTINCT a) + max(CASE WHEN a IS NULL THEN 1 ELSE 0 END) AS amount_versions
      FROM l GROUP BY guid),
f AS (SELECT guid, a AS first_amount, landed_at AS first_landed_at FROM l
      QUALIFY row_number() OVER (PARTITION BY guid ORDER BY landed_at, src_file, line_no) = 1),
t AS (SELECT guid, a AS latest_amount, landed_at AS latest_landed_at FROM l
      QUALIFY row_number() OVER (PARTITION BY guid ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1),
p AS (SELECT g.*, first_amount, latest_amount, first_landed_at, latest_landed_at,
             CASE WHEN regexp_full_match(latest_amount, '-?[0-9]+(\.[0-9]{1,2})?')
                  THEN TRY_CAST(latest_amount AS DECIMAL(18,2)) END AS la,
             CASE WHEN regexp_full_match(first_amount, '-?[0-9]+(\.[0-9]{1,2})?')
                  THEN TRY_CAST(first_amount AS DECIMAL(18,2)) END AS fa
      FROM g JOIN f USING (guid) JOIN t USING (guid))
SELECT guid, deliveries, amount_versions, first_amount, latest_amount, la - fa AS amount_change,
       first_landed_at, latest_landed_at
FROM p WHERE amount_versions >= 2
"""


# --- quarantine -----------------------------------------------------------------------

def quarantine_checks():
    """Checks of a mapped trade line, in reporting order."""
    return [
        ("amount", F.col("trade_amount").isNull()),
        ("date", F.col("trade_date").isNull()),
        ("trader", F.col("trader_id").isNull()),
        ("ccy", ~F.coalesce(F.col("trade_ccy").isin(*LISTED_CCYS), F.lit(False))),
        ("type", F.col("trade_type").isNull() | too_long("trade_type", 30)),
    ]


def quarantine_bad_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split mapped lines into a clean table and a quarantine listing every failed check.

    Both outputs are written in one pass: the frame is partitioned by outcome, so
    ``outcome=clean`` is the clean trade table and ``outcome=quarantine`` holds
    the failing lines with their reasons.
    """
    out = run_folder(spark, "quarantine_bad_trades")
    mapped = map_trades(_lines(spark, data_dir), keep=("src_file", "line_no", "guid"))
    tagged = mapped.withColumn("reasons", failed_checks(quarantine_checks())).withColumn(
        "outcome", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    tagged.write.partitionBy("outcome").parquet(out)
    # The declared schema also reads an output in which one outcome, or both, has no rows.
    written = spark.read.schema(tagged.schema).parquet(out)
    return written.where("outcome = 'quarantine'").select("src_file", "line_no", "guid", "reasons")


QUARANTINE_BAD_TRADES_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
r AS (SELECT src_file, line_no, guid,
             list_filter([CASE WHEN trade_amount IS NULL THEN 'amount' END,
                          CASE WHEN trade_date IS NULL THEN 'date' END,
                          CASE WHEN trader_id IS NULL THEN 'trader' END,
                          CASE WHEN trade_ccy IS NULL OR trade_ccy NOT IN ('DKK','USD','SEK','EUR','GBP') THEN 'ccy' END,
                          CASE WHEN trade_type IS NULL OR length(trade_type) > 30 THEN 'type' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM m)
SELECT * FROM r WHERE len(reasons) > 0
"""


# --- per-file quality -----------------------------------------------------------------

def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, repeated lines and counts of each kind of defect.

    Lines are first reduced to distinct (src_file, line_no) with their number of
    copies, then to files, so no count needs a distinct aggregate over raw lines.
    A line is redelivered when its guid was already delivered by an earlier file.
    """
    lines = _lines(spark, data_dir)
    raw = lines.withColumns({"raw_amount": F.col("amount"), "raw_date": F.col("trade_date")})
    per_line = map_trades(raw, keep=("src_file", "line_no", "guid", "landed_at", "raw_amount", "raw_date"))
    flags = per_line.groupBy("src_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("guid").alias("guid"),
        F.first("landed_at").alias("landed_at"),
        F.first((F.col("raw_amount").isNotNull() & F.col("trade_amount").isNull()).cast("int")).alias("bad_amount"),
        F.first((F.col("raw_date").isNotNull() & F.col("trade_date").isNull()).cast("int")).alias("bad_date"),
        F.first((~F.coalesce(F.col("trade_ccy").isin(*LISTED_CCYS), F.lit(False))).cast("int")).alias("bad_ccy"),
        F.first(F.col("counterparty_id").isNull().cast("int")).alias("no_cpty"),
    )
    first_seen = lines.groupBy("guid").agg(F.min("landed_at").alias("first_landed"))
    flags = flags.join(first_seen, "guid", "left").withColumn(
        "redelivered", (F.col("first_landed") < F.col("landed_at")).cast("int")
    )
    c = F.col("copies")
    return flags.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum(c).alias("lines"),
        F.sum(c - 1).alias("dup_lines"),
        F.sum(c * F.col("bad_amount")).cast("bigint").alias("bad_amount"),
        F.sum(c * F.col("bad_date")).cast("bigint").alias("bad_date"),
        F.sum(c * F.col("bad_ccy")).cast("bigint").alias("bad_ccy"),
        F.sum(c * F.col("no_cpty")).cast("bigint").alias("no_cpty"),
        F.sum(c * F.col("redelivered")).cast("bigint").alias("redelivered"),
    )


FILE_QUALITY_REPORT_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
f AS (SELECT guid, min(landed_at) AS first_landed FROM trade_rows GROUP BY guid)
SELECT src_file, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) - count(DISTINCT line_no) AS dup_lines,
       CAST(sum(CASE WHEN amount IS NOT NULL AND trade_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_amount,
       CAST(sum(CASE WHEN raw_trade_date IS NOT NULL AND trade_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_date,
       CAST(sum(CASE WHEN trade_ccy IS NULL OR trade_ccy NOT IN ('DKK','USD','SEK','EUR','GBP') THEN 1 ELSE 0 END) AS BIGINT) AS bad_ccy,
       CAST(sum(CASE WHEN counterparty_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_cpty,
       CAST(sum(CASE WHEN f.first_landed < m.landed_at THEN 1 ELSE 0 END) AS BIGINT) AS redelivered
FROM m JOIN f USING (guid)
GROUP BY src_file
"""


# --- fit to the table definition ------------------------------------------------------

def conform_trades_to_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each mapped line loadable ('ok') or rejected with the over-long columns.

    Loadable rows and rejects are written to separate folders in one pass.
    """
    out = run_folder(spark, "conform_trades_to_ddl")
    mapped = map_trades(_lines(spark, data_dir), keep=("src_file", "line_no"))
    reason = over_length_columns(TRADE_TABLE_TEXT_LIMITS)
    tagged = mapped.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("reject"))
    )
    tagged.write.partitionBy("status").parquet(out)
    cols = ["src_file", "line_no", *MAPPED_TRADE_COLUMNS, "status", "reason"]
    return spark.read.parquet(out).select(*cols)


CONFORM_TRADES_TO_DDL_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
r AS (SELECT *, nullif(array_to_string(list_filter(
          [CASE WHEN length(trade_type) > 30 THEN 'trade_type' END,
           CASE WHEN length(trade_ccy) > 3 THEN 'trade_ccy' END], lambda x: x IS NOT NULL), ','), '') AS reason
      FROM m)
SELECT src_file, line_no, trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'reject' END AS status, reason
FROM r
"""


# --- list partitions ------------------------------------------------------------------

def write_list_partitions(df: DataFrame, column: str, values: list[str], path: str, strict: bool = False) -> None:
    """Write ``df`` into one ``part=<value>`` folder per listed value of ``column``.

    Rows whose value is not listed (exactly, case and padding included) have no
    partition: they land in the null partition, the reject output, or with
    ``strict`` the write is refused before anything is written.
    """
    routed = df.withColumn("part", F.when(F.col(column).isin(*values), F.col(column)))
    if strict:
        unlisted = routed.where(F.col("part").isNull()).select(column).limit(5).collect()
        if unlisted:
            raise ValueError(f"values with no list partition, e.g. {[r[0] for r in unlisted]}")
    # Adaptive execution splits a value that holds much of the table over several writers.
    routed.hint("rebalance", "part").write.partitionBy("part").parquet(path)


def list_partition_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route mapped lines to list partitions DKK, USD, SEK, EUR and GBP; others are rejected.

    One write: each listed currency gets its ``part=<ccy>`` folder, and rows of
    unlisted currencies land in the null partition, which is the reject output.
    """
    out = run_folder(spark, "list_partition_routing")
    mapped = map_trades(_lines(spark, data_dir), keep=("src_file", "line_no"))
    write_list_partitions(mapped, "trade_ccy", LISTED_CCYS, out)
    return spark.read.parquet(out).select("src_file", "line_no", *MAPPED_TRADE_COLUMNS, "part")


LIST_PARTITION_ROUTING_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT src_file, line_no, trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id,
       CASE WHEN trade_ccy IN ('DKK','USD','SEK','EUR','GBP') THEN trade_ccy END AS part
FROM m
"""


# --- load time stamp ------------------------------------------------------------------

def stamp_lines(lines: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Mapped lines with ``loaded_at`` = ``run_time``, a literal fixed once on the driver."""
    return map_trades(lines).withColumn("loaded_at", wall_clock(run_time))


def stamp_load_time(spark: SparkSession, data_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Every mapped line stamped with one run time, however the work is split."""
    return stamp_lines(_lines(spark, data_dir), run_time)


STAMP_LOAD_TIME_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id,
       TIMESTAMP '2021-06-30 12:00:00' AS loaded_at
FROM m
"""


# --- repeatable sample ----------------------------------------------------------------

def sample_by_content(df: DataFrame, fraction: float, seed: int, columns: list[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its values.

    The decision depends only on the row and the seed, never on partitioning or
    task order, so reruns keep the same rows and identical rows stay together.
    """
    cols = columns or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    u = (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(float(2 ** 63))
    return df.where(u < fraction)


def sampled_trades(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20210101) -> DataFrame:
    """A repeatable one-percent sample of trade lines, all columns unchanged."""
    lines = _lines(spark, data_dir)
    return sample_by_content(lines, fraction, seed)


# --- preview ----------------------------------------------------------------------------

def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines in delivery order, as compact JSON records.

    ``orderBy().limit()`` plans as a top-k: each partition keeps its first ``n``
    and only those are merged, so the whole table is never sorted.
    """
    lines = _lines(spark, data_dir)
    first = lines.orderBy("landed_at", "src_file", "line_no").limit(n)
    w = Window.orderBy("landed_at", "src_file", "line_no")
    record = F.to_json(F.struct(*[F.col(c) for c in RAW_TRADE_COLUMNS]))
    return first.select(F.row_number().over(w).cast("int").alias("pos"), record.alias("record"))


# --- partition spread -------------------------------------------------------------------

def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round robin over ``partitions`` and count the rows of each partition."""
    spread = df.repartition(partitions)
    counts = spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    ids = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(counts, "partition_id", "left").select(
        "partition_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def repartition_report(spark: SparkSession, data_dir: str, partitions: int = 6) -> DataFrame:
    """Lines per partition after spreading the trade lines over ``partitions`` partitions."""
    lines = _lines(spark, data_dir)
    before = lines.rdd.getNumPartitions()
    after = lines.repartition(partitions).rdd.getNumPartitions()
    log.info("trade lines: %d partitions before the spread, %d after", before, after)
    return partition_sizes(lines, partitions)
