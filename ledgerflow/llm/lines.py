"""Find and remove lines that many documents of one site share.

Each distinct text is reduced to the set of hashes of its lines before any shuffle. Copies
and near copies of a text count once, so an article that was crawled a thousand times, or
went through many small edits, does not look like a template. Line counts combine map-side
per site and line. What leaves the count is small: a site has at most (mean lines per text / share) lines above a share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.near_copies import line_words, near_copies, sketch
from ledgerflow.llm.tables import WHITE, window_hashes, words_of
from ledgerflow.session import read_table, stored


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def line_key(line: Column) -> Column:
    """Hash of a line without case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE))))


def common_lines(docs: DataFrame, share: float, min_texts: int) -> DataFrame:
    """One row per site with any common line: ``site`` and the hashes ``common``.

    A line is common when at least ``share`` of the site's distinct texts and at least
    ``min_texts`` of them contain it. Near copies count as one text, with the lines of them all.
    ``docs`` needs ``source`` (the site; NULL is a site of
    its own) and ``text``. Blank lines are never common.
    """
    keys = F.array_distinct(F.transform(lines_of(F.col("text")), line_key))
    hashed = docs.where(F.col("text").isNotNull()).select(
        F.col("source").alias("site"), F.xxhash64("source", "text", F.char_length("text")).alias("id"), keys.alias("keys"),
        F.transform(lines_of(F.lower("text")), lambda line: F.transform(words_of(line), lambda word: F.xxhash64(word))).alias("lines"),
    )
    words = hashed.withColumns({"hashes": F.flatten("lines"), "line_words": line_words(F.col("lines"))}).drop("lines")
    texts = words.withColumn("sketch", sketch(window_hashes(F.col("hashes")))).drop("hashes").dropDuplicates(["site", "id"])
    texts = stored(texts, "line-keys")
    groups = texts.join(near_copies(texts), F.col("id") == F.col("node"), "left")
    alone, grouped = groups.where(F.col("label").isNull()), groups.where(F.col("label").isNotNull())
    heads = alone.select("site").unionAll(grouped.select("site", "label").distinct().select("site"))
    totals = heads.groupBy("site").agg(F.count(F.lit(1)).alias("texts"))
    once = grouped.select("site", "label", F.explode("keys").alias("key")).distinct()
    lines = alone.select("site", F.explode("keys").alias("key")).unionAll(once.select("site", "key"))
    counts = lines.groupBy("site", "key").agg(F.count(F.lit(1)).alias("n"))
    often = counts.where((F.col("n") >= min_texts) & (F.col("key") != line_key(F.lit("")))).join(totals.withColumnRenamed("site", "s"), F.col("site").eqNullSafe(F.col("s")))
    over = often.where(F.col("n") >= share * F.col("texts"))
    return stored(over.groupBy("site").agg(F.collect_list("key").alias("common")), "common-lines")


def with_common_lines(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Each document as the struct ``doc`` beside its site's ``common`` hashes (NULL: none)."""
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(common, F.col("doc.source").eqNullSafe(F.col("site")), "left")


def kept_lines(text: Column, common: Column) -> Column:
    """The lines of ``text``, in order, that are not common."""
    return F.filter(lines_of(text), lambda line: ~F.array_contains(common, line_key(line)))


def drop_site_lines(docs: DataFrame, share: float = 0.05, min_texts: int = 5) -> DataFrame:
    """Remove lines that at least ``share`` of a site's distinct texts contain (near copies are one text).

    Returns the columns of ``docs`` with the cleaned ``text``, plus ``lines_dropped`` (which
    replaces an input column of that name). Every row stays: a text of nothing but common
    lines becomes empty, a NULL text stays NULL. A line on fewer than ``min_texts`` distinct
    texts of its site always stays, so small sites keep their content.
    """
    text = F.col("doc.text")
    joined = with_common_lines(docs, common_lines(docs, share, min_texts))
    left = joined.withColumn("left", F.when(F.col("common").isNotNull(), kept_lines(text, F.col("common"))))
    clean = F.when(F.col("left").isNull(), text).otherwise(F.array_join("left", "\n"))
    columns = [clean.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_dropped"]
    dropped = F.when(F.col("left").isNotNull(), F.size(lines_of(text)) - F.size("left")).otherwise(0)
    return left.select(*columns, dropped.cast("bigint").alias("lines_dropped"))


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` without the lines their source repeats."""
    return drop_site_lines(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text", "lines_dropped")
