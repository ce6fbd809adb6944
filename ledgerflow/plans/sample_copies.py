"""A small copy of all trade tables in which every reference still resolves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.feed import json_int, json_string, parse_message
from ledgerflow.functions.text import to_int
from ledgerflow.session import read_table, run_folder

# What identifies a row of each table.
ROW_IDS = {"trade_rows": "line_no", "trade_ledger": "trade_id", "trade_feed": "feed_id", "counterparties": "cpty_id", "cpty_updates": "change_id"}


def one_in_sixteen(guid: Column) -> Column:
    """True for about one trade in 16, the same ones in every table and every run."""
    return F.md5(guid.cast("binary")).startswith("0")


def copy_trades(tables: dict[str, DataFrame], out: str, chosen: Callable[[Column], Column] = one_in_sixteen) -> dict[str, DataFrame]:
    """Write, below ``out``, the rows of the trades that ``chosen`` picks by guid, and all they refer to.

    ``tables`` holds the tables of :data:`ROW_IDS` by name. A chosen trade is complete in each of them; the
    counterparties it names come along with all of their changes. Columns and sources stay as they are.
    """
    spark = tables["trade_rows"].sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    copy = {name: written(tables[name].where(chosen(F.col("guid"))), name) for name in ("trade_rows", "trade_ledger")}
    # Behind explode, each line is parsed once.
    message = F.explode(F.array(parse_message(F.col("line")))).alias("_v")
    feed = tables["trade_feed"].select("*", message).where(chosen(json_string(F.col("_v"), "guid")))
    copy["trade_feed"] = written(feed.drop("_v"), "trade_feed")
    sent = copy["trade_feed"].select(message)
    named = (
        copy["trade_ledger"].select(F.col("counterparty_id").cast("bigint").alias("cpty_id"))
        .union(copy["trade_rows"].select(to_int("cpty_id", type_="bigint")))
        .union(sent.select(F.coalesce(to_int(json_string(F.col("_v"), "cpty_id"), type_="bigint"), json_int(F.col("_v"), "cpty_id", "bigint"))))
    )
    ids = written(named.distinct(), "named_counterparties")
    for name in ("counterparties", "cpty_updates"):
        copy[name] = written(tables[name].join(ids, "cpty_id", "left_semi").select(tables[name].columns), name)
    return copy


def extract_test_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy about one trade in 16, and list the rows of the copy."""
    copy = copy_trades({name: read_table(spark, data_dir, name) for name in ROW_IDS}, run_folder(spark, "extract_test_copy"))
    rows = None
    for name, row_id in ROW_IDS.items():
        src_file = F.col("src_file") if name == "trade_rows" else F.lit(None).cast("string")
        part = copy[name].select(F.lit(name).alias("store"), src_file.alias("src_file"), F.col(row_id).alias("row_id"))
        rows = part if rows is None else rows.unionByName(part)
    return rows


EXTRACT_TEST_COPY_SQL = r"""
WITH r AS (SELECT * FROM trade_rows WHERE md5(guid)[1] = '0'),
l AS (SELECT * FROM trade_ledger WHERE md5(guid)[1] = '0'),
o AS (SELECT * FROM trade_feed WHERE json_valid(line) AND line LIKE '{%'),
f AS (SELECT * FROM o WHERE json_type(line, '$.guid') = 'VARCHAR' AND md5(line->>'$.guid')[1] = '0'),
ids AS (
  SELECT counterparty_id AS id FROM l
  UNION SELECT TRY_CAST(trim(cpty_id, ' ') AS BIGINT) FROM r WHERE regexp_full_match(trim(cpty_id, ' '), '[0-9]+')
  UNION SELECT TRY_CAST(trim(line->>'$.cpty_id', ' ') AS BIGINT) FROM f
        WHERE json_type(line, '$.cpty_id') IN ('BIGINT', 'UBIGINT')
           OR json_type(line, '$.cpty_id') = 'VARCHAR' AND regexp_full_match(trim(line->>'$.cpty_id', ' '), '[0-9]+'))
SELECT 'trade_rows' AS store, src_file, line_no AS row_id FROM r
UNION ALL SELECT 'trade_ledger', NULL, trade_id FROM l
UNION ALL SELECT 'trade_feed', NULL, feed_id FROM f
UNION ALL SELECT 'counterparties', NULL, cpty_id FROM counterparties WHERE cpty_id IN (SELECT id FROM ids WHERE id IS NOT NULL)
UNION ALL SELECT 'cpty_updates', NULL, change_id FROM cpty_updates WHERE cpty_id IN (SELECT id FROM ids WHERE id IS NOT NULL)
"""
