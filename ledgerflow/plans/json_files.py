"""Load trades delivered as JSON Lines files, nested fields included."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.feed import json_amount, json_int, json_string, json_strings
from ledgerflow.session import hadoop_fs
from ledgerflow.sources.files import read_json_lines

log = logging.getLogger(__name__)

JSON_TRADE_SCHEMA = (
    "src_file string, guid string, trade_type string, trade_amount decimal(18,2), ccy string, trade_date string, "
    "trader_id int, cpty_id int, desk string, book string, tags array<string>, comment string"
)
# A decimal whose value has at most two decimals, however many zeros follow them.
EXACT_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2}0*|\.0+)?\z"


def json_trade_fields(message: Column) -> list[Column]:
    """The declared fields of a message. A missing field, or a value of another kind, is NULL."""
    text = lambda name: json_string(message, name).alias(name.removeprefix("meta."))
    return [
        text("guid"), text("trade_type"), json_amount(message, "trade_amount", EXACT_AMOUNT).alias("trade_amount"),
        text("ccy"), text("trade_date"), json_int(message, "trader_id").alias("trader_id"),
        json_int(message, "cpty_id").alias("cpty_id"), text("meta.desk"), text("meta.book"),
        json_strings(message, "meta.tags").alias("tags"), text("comment"),
    ]


def load_json_trades(spark: SparkSession, root: str, table: str, out: str) -> DataFrame:
    """Add the trades of all JSON Lines files below ``root`` to catalog table ``table``.

    The files are read once. Lines that are one JSON object become rows of the table, under a
    partition ``load`` of their own: its files are complete before the table shows them, and
    nothing is written twice. Other lines that are not blank go to ``<out>/outcome=unreadable``
    with ``src_file`` and ``line``. ``out`` must be new. Returns the rows added.
    """
    messages = read_json_lines(spark, root)
    readable = F.col("message").isNotNull()
    split = messages.where(readable | F.col("line").rlike(r"\S")).select(
        "src_file", *json_trade_fields(F.col("message")), F.when(~readable, F.col("line")).alias("line"),
        F.when(readable, "loaded").otherwise("unreadable").alias("outcome"),
    )
    split.write.partitionBy("outcome").parquet(out)
    log.info("%d lines set aside", spark.read.schema(split.schema).parquet(out).where("outcome = 'unreadable'").count())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({JSON_TRADE_SCHEMA}, load string) USING parquet PARTITIONED BY (load)")
    load, loaded = out.rsplit("/", 1)[-1], f"{out}/outcome=loaded"
    fs, path = hadoop_fs(spark, loaded)
    fs.mkdirs(path)  # missing if no line was readable
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (load = '{load}') LOCATION '{loaded}'")
    return spark.table(table).where(F.col("load") == load).drop("load")
