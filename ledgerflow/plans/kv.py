"""Loading cleaned trades into the key-value trade store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.draws import key_uuid
from ledgerflow.functions.trades import map_trades
from ledgerflow.session import read_table, run_folder
from ledgerflow.sinks.kv import FolderItemStore, read_items, write_items

KV_ITEM_SCHEMA = (
    "trade_id string, trade_type string, trade_amount decimal(18,2), trade_ccy string, "
    "trade_date timestamp_ntz, trader_id int"
)


def keyed_items(lines: DataFrame, repeatable: bool = False) -> DataFrame:
    """Cleaned lines (counterparty not mapped) under a new random version-4 UUID each.

    With ``repeatable`` the key is derived from the line's file and line number
    instead, so loading the same delivery again replaces its items (exact copies
    of a line then share one item).
    """
    mapped = map_trades(lines, keep=("src_file", "line_no"))
    key = key_uuid(F.col("src_file"), F.col("line_no")) if repeatable else F.expr("uuid()")
    return mapped.select(key.alias("trade_id"), *[c for c in mapped.columns
                                                  if c not in ("src_file", "line_no", "counterparty_id")])


# Write capacity of the key-value trade table (items per second) and the share a load may use.
DEFAULT_CAPACITY_PER_SECOND = 100_000.0
DEFAULT_WRITE_SHARE = 1.0


def trades_to_kv_items(
    spark: SparkSession, data_dir: str, capacity_per_second: float | None = DEFAULT_CAPACITY_PER_SECOND,
    write_share: float = DEFAULT_WRITE_SHARE,
) -> DataFrame:
    """Write every cleaned line as an item keyed by a fresh UUID, six writers in parallel.

    Keys are drawn once and stored with the items before the store is written,
    so a retried writer task sends the same keys again and replaces its items.
    Returns the items as stored.
    """
    out = run_folder(spark, "trades_to_kv_items")
    keyed_items(read_table(spark, data_dir, "trade_rows")).write.parquet(f"{out}/keyed")
    items = spark.read.parquet(f"{out}/keyed")
    store_root = f"{out}/store"
    write_items(items, "trade_id", lambda: FolderItemStore(store_root), writers=6,
                capacity_per_second=capacity_per_second, write_share=write_share)
    return read_items(spark, store_root, KV_ITEM_SCHEMA, "trade_id")
