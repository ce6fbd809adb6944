"""Exact deduplication with a separate path for texts that have very many copies.

A digest held by a third of all rows would send a third of all rows to one task. So
frequent digests are found first, with Spark's frequent-item sketch (the counter scheme
of Misra and Gries), and their true counts and winners are verified by an ordinary
aggregate. There are at most ``1 / support`` of them, so they are broadcast and their
rows are resolved where they lie. All other digests are shuffled; none of their groups
holds more than ``support`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. A text that is all ASCII takes the much faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def frequent_digests(digests: DataFrame, support: float) -> DataFrame:
    """At most ``1 / support`` values of ``digest``, with all that more than this share of the rows have."""
    # As text: the sketch tells binary values apart even where they are equal.
    names = digests.select(F.hex("digest").alias("name")).stat.freqItems(["name"], support)
    return names.select(F.explode("name_freqItems").alias("name")).select(F.unhex("name").alias("digest"))


def exact_duplicates(docs: DataFrame, support: float = 0.001) -> DataFrame:
    """For every row: which document of its group of equal texts stays.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are equal when
    identical after lower-casing A-Z; NULL counts as empty. The largest ``doc_id`` stays.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. Rows
    that repeat a ``doc_id`` with the same text are the same document and get the same
    verdict. A NULL ``doc_id`` stays only where its group has no other id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = stored(docs.select("doc_id", F.unhex(F.sha2(lower_ascii(text), 256)).alias("digest")), "digests")
    suspects = frequent_digests(digests, support)
    # At most 1 / support rows by construction of the sketch.
    counted = digests.join(F.broadcast(suspects), "digest", "left_semi")
    winners = stored(
        counted.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "frequent-digests",
    )
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = digests.join(F.broadcast(winners), "digest", "left_anti").withColumns({
        "keep_id": F.max("doc_id").over(group), "group_size": F.count(F.lit(1)).over(group),
    })
    return frequent.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over all of ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
