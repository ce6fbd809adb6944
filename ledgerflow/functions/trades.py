"""The trade mapping shared by every job that loads delivered trade lines.

A delivered line carries seven text fields (``guid, trade_type, amount, ccy,
trade_date, trader_id, cpty_id``), most of them padded with a leading space. The
mapping strips spaces (U+0020 only) and types each field; the result uses the
column names of the relational trade table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_spaces, to_amount, to_day_first_date, to_int

# Columns of a delivered trade line, in file order.
RAW_TRADE_COLUMNS = ["guid", "trade_type", "amount", "ccy", "trade_date", "trader_id", "cpty_id"]
# Columns of the relational trade table that the mapping fills, in table order.
MAPPED_TRADE_COLUMNS = [
    "trade_type", "trade_amount", "trade_ccy", "trade_date", "trader_id", "counterparty_id",
]
# Currencies the trade table accepts (its list partitions).
LISTED_CCYS = ["DKK", "USD", "SEK", "EUR", "GBP"]
# Currencies the reports break out into columns.
MAIN_CCYS = ["EUR", "DKK", "GBP", "USD"]


def mapped_trade_columns() -> dict[str, Column]:
    """Expressions of the six mapped columns over a frame of delivered lines."""
    return {
        "trade_type": F.col("trade_type"),
        "trade_amount": to_amount("amount"),
        "trade_ccy": strip_spaces("ccy"),
        "trade_date": to_day_first_date("trade_date"),
        "trader_id": to_int("trader_id"),
        "counterparty_id": to_int("cpty_id"),
    }


def map_trades(lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Map delivered lines to the trade table's columns, keeping ``keep`` in front."""
    exprs = mapped_trade_columns()
    return lines.select(*[F.col(k) for k in keep], *[e.alias(n) for n, e in exprs.items()])


def export_trade_columns() -> dict[str, Column]:
    """Light mapping used by file exports: only numbers are typed, text stays as delivered."""
    return {
        "trade_type": F.col("trade_type"),
        "amount": to_amount("amount"),
        "ccy": F.col("ccy"),
        "trade_date": F.col("trade_date"),
        "trader_id": to_int("trader_id"),
        "cpty_id": to_int("cpty_id"),
    }


def map_for_export(lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Apply the export mapping, keeping ``keep`` columns in front."""
    exprs = export_trade_columns()
    return lines.select(*[F.col(k) for k in keep], *[e.alias(n) for n, e in exprs.items()])
