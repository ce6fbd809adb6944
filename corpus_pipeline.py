"""Prepare a document corpus for training: from raw documents to piece ids.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import language, lines, mixing, near_dedup, pieces
from ledgerflow.llm.tables import WHITE
from ledgerflow.session import read_table, stored

# Below this, a text resembles none of the languages learned. Of texts in a language left out of
# training 95 % score less, and of those in a known language fewer than 1 in 1000.
LEAST_LANGUAGE_SCORE = 0.45


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; texts in none of the known languages go."""
    find = language.language_of(language.train(docs, F.lit(True)))
    found = docs.withColumn("found", find("text"))
    sure = (F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).withColumn("lang", F.col("found.lang_pred")).drop("found")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that a source repeats across its documents; texts left without a word go."""
    cleaned = lines.drop_site_lines(docs).drop("lines_dropped").where(F.col("text").rlike(f"[^{WHITE}]"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    kept = stored(near_dedup.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("id")), "kept-documents")
    # The list of ids grows with the documents, so the join is a shuffle at every size.
    return docs.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its share of the words."""
    taken = mixing.mix_sources(docs).where("epochs > 0").groupBy(F.col("doc_id").alias("id")).agg(F.max("epochs").alias("epochs"))
    mixed = docs.join(stored(taken, "mixed-documents").hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")))
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts as piece ids."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
