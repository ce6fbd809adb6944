"""Quality rules for documents: repetition, length, and how much text is the site's own.

All rules are array expressions over one document, so texts are never exploded or
shuffled. Each stage of arrays is a column of its own: an expression inside a lambda
would be computed again for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.lines import common_lines, kept_lines, lines_of, with_common_lines
from ledgerflow.llm.tables import WHITE, window_hashes, words_of
from ledgerflow.session import read_table

SYMBOLS = r"[^#*$%&|<>]+"


def window_order(windows: Column) -> Column:
    """Windows sorted by hash, each packed with its start: NULL if no window repeats.

    The start takes as many low bits as the number of windows needs, the hash the rest, so
    one sort of plain numbers makes equal windows neighbours.
    """
    packed = F.transform(windows, lambda h, i: F.call_function("shiftleft", h, start_bits(windows)).bitwiseOR(i.cast("bigint")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(packed))


def start_bits(windows: Column) -> Column:
    return F.char_length(F.bin(F.size(windows)))


def repeated_starts(order: Column, bits: Column) -> Column:
    """Sorted starts of the windows that occur at least twice."""
    window = lambda packed: F.call_function("shiftright", packed, bits)
    same = lambda w, k: F.coalesce(window(F.get(order, k)) == window(w), F.lit(False))
    repeated = F.filter(order, lambda w, k: same(w, k - 1) | same(w, k + 1))
    start = lambda w: w - F.call_function("shiftleft", window(w), bits)
    return F.coalesce(F.sort_array(F.transform(repeated, start)), F.array().cast("array<bigint>"))


def covered_words(starts: Column) -> Column:
    """Words covered by the windows at ``starts``: three each, less the overlap with the next one."""
    reach = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))).cast("int"))
    return F.aggregate(reach, F.lit(0), lambda total, n: total + n)


def quality_rules(docs: DataFrame, share: float = 0.05, min_texts: int = 10, min_left: float = 0.3) -> DataFrame:
    """Rule figures and the verdict ``kept`` for every row of ``docs``.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, n_left, kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words lie in 3-word
    windows that the text repeats. ``n_left`` counts the words outside lines that at least
    ``share`` of the distinct texts of the source, and at least ``min_texts``, contain, near
    copies counting as one. A
    document is depleted, and not kept, if less than ``min_left`` of its words are left.
    A NULL text counts as empty: no words, not kept.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    joined = with_common_lines(docs, common_lines(docs, share, min_texts))
    split = joined.select(
        F.col("doc.doc_id").alias("doc_id"),
        F.char_length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        words_of(text).alias("words"),
        F.filter(lines_of(text), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("lines"),
        F.when(F.col("common").isNotNull(), kept_lines(text, F.col("common"))).alias("left"),
        (F.size(lines_of(text))).alias("n_lines"),
    )
    # Words are counted again only where lines went.
    n_left = F.when(F.col("left").isNull() | (F.size("left") == F.col("n_lines")), F.size("words")).otherwise(
        F.size(words_of(F.array_join("left", "\n")))
    )
    counted = split.select(
        "doc_id", "n_symbols", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        n_left.cast("bigint").alias("n_left"), F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    windows = counted.withColumn("windows", window_hashes(F.col("hashes"))).drop("hashes")
    order = windows.withColumns({"order": window_order(F.col("windows")), "bits": start_bits(F.col("windows"))}).drop("windows")
    starts = order.withColumn("starts", repeated_starts(F.col("order"), F.col("bits"))).drop("order", "bits")
    figures = starts.withColumn("n_repeat_words", covered_words(F.col("starts")).cast("bigint"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return figures.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_left",
        (~F.col("base_failed") & (F.col("n_left") >= min_left * F.col("n_words"))).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all of ``documents``."""
    return quality_rules(read_table(spark, data_dir, "documents"))
