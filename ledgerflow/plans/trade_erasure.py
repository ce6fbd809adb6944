"""Erase every trace of a list of trades from the delivered lines, the feed and the trade table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_spaces
from ledgerflow.operators.aggregate import counted
from ledgerflow.session import read_table, run_folder

log = logging.getLogger(__name__)

GUID = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
TRADER_TO_ERASE = "13"


def guids_of_trader(lines: DataFrame, trader: str) -> DataFrame:
    """The distinct trade ids (``guid``, only well-formed ones) that name a trader in delivered lines."""
    named = lines.where((strip_spaces("trader_id") == trader) & F.col("guid").rlike(f"^{GUID}\\z"))
    return named.select("guid").distinct()


def messages_naming(feed: DataFrame, guids: DataFrame) -> DataFrame:
    """``feed_id`` of the messages that contain one of ``guids`` anywhere in their text.

    A look-ahead finds every place where a guid could start, also inside a longer run of
    digits, so the text need not be valid JSON and each message is compared with its own
    few candidates by an ordinary join.
    """
    found = F.regexp_extract_all("line", F.lit(f"(?=({GUID}))"), F.lit(1))
    return feed.select("feed_id", F.explode(found).alias("guid")).join(guids, "guid", "left_semi").select("feed_id").distinct()


def erase_trades(lines: DataFrame, feed: DataFrame, ledger: DataFrame, guids: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write copies of the three tables without the trades ``guids``, below ``out``.

    Lines and trade table rows go if their ``guid`` is listed, messages if they contain one.
    Rows without a guid stay, all columns are kept, and the sources are left as they are.
    Returns the copies by name: ``files``, ``feed`` and ``ledger``.
    """
    spark = lines.sparkSession
    guids.select("guid").distinct().write.parquet(f"{out}/erased_guids")
    guids = spark.read.schema("guid string").parquet(f"{out}/erased_guids")
    copies = {}
    for name, table, erased, key in (
        ("files", lines, guids, "guid"), ("feed", feed, messages_naming(feed, guids), "feed_id"), ("ledger", ledger, guids, "guid"),
    ):
        source, before = counted(table, f"{name}_before")
        kept, after = counted(source.join(erased, key, "left_anti").select(table.columns), f"{name}_after")
        kept.write.parquet(f"{out}/{name}")
        log.info("%s: %d rows before, %d after", name, before.get["rows"], after.get["rows"])
        copies[name] = spark.read.schema(table.schema).parquet(f"{out}/{name}")
    return copies


def erase_trades_by_guid(spark: SparkSession, data_dir: str, trader: str = TRADER_TO_ERASE) -> DataFrame:
    """Erase all trades that any delivered line books on ``trader``. Returns the keys of the rows that stay."""
    lines, feed, ledger = (read_table(spark, data_dir, name) for name in ("trade_rows", "trade_feed", "trade_ledger"))
    copies = erase_trades(lines, feed, ledger, guids_of_trader(lines, trader), run_folder(spark, "erase_trades_by_guid"))
    none = F.lit(None).cast("string")
    keys = {"files": (F.col("src_file"), "line_no"), "feed": (none, "feed_id"), "ledger": (none, "trade_id")}
    parts = [copies[name].select(F.lit(name).alias("store"), src.alias("src_file"), F.col(row).alias("row_id")) for name, (src, row) in keys.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ERASE_TRADES_BY_GUID_SQL = f"""
WITH erased AS (
  SELECT DISTINCT guid FROM trade_rows
  WHERE trim(trader_id, ' ') = '{TRADER_TO_ERASE}' AND regexp_full_match(guid, '{GUID}')),
named AS (SELECT DISTINCT feed_id FROM trade_feed JOIN erased ON contains(line, guid))
SELECT 'files' AS store, src_file, line_no AS row_id FROM trade_rows WHERE guid IS NULL OR guid NOT IN (FROM erased)
UNION ALL SELECT 'feed', NULL, feed_id FROM trade_feed WHERE feed_id NOT IN (FROM named)
UNION ALL SELECT 'ledger', NULL, trade_id FROM trade_ledger WHERE guid IS NULL OR guid NOT IN (FROM erased)
"""
