"""How the sources of a language differ: from each other, and in their typical terms.

Every source of a language gives each of the language's common terms a smoothed share, in
billionths. Two sources are as far apart as the sum of the differences of their shares. A
source's typical terms are those whose share lies furthest above the language's own.

**Typical terms.** A term can only be among the best ``k`` of its source if fewer than ``k``
others beat it in all three of: more occurrences in the source, fewer in the language, earlier
in UTF-8 order. The terms that pass are the k-skyband. It is computed on every partition,
then again on what the partitions kept, and only that is ranked exactly.

**Pairs.** Terms are dealt into blocks, and each block compares the shares of all sources as one
matrix. The work grows with terms times pairs of sources, the output with the pairs alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.batches import use_small_batches
from ledgerflow.session import read_table, stored

# Letters A-Z in lower case, and a space for every other ASCII character; the rest belongs to terms.
PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
HELD_TERMS = 300_000
BLOCK_CELLS = 1 << 20
SMOOTHING = 5
PAIR, TERM = "pair", "term"


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term, by ``lang`` and ``source``.

    Each task adds up what it reads and passes its sums on whenever it holds ``HELD_TERMS`` terms.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for key, text in zip(keys, batch.column(2)):
                found = Counter(text.as_py().translate(PLAIN).split())
                n, documents = held.setdefault(key, (Counter(), Counter()))
                size -= len(n)
                n.update(found)
                documents.update(found.keys())
                size += len(n)
                if size > HELD_TERMS:
                    yield from sums(held)
                    held, size = {}, 0
        yield from sums(held)

    def sums(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), [documents[t] for t in n]]
            kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "source", "term", "n", "docs"])

    use_small_batches(docs.sparkSession)
    partial = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term binary, n bigint, docs bigint"
    )
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one. Exact for any counts."""
    above = f"CAST(1000000000 AS DECIMAL(20, 0)) * CAST({n} + {SMOOTHING} AS DECIMAL(18, 0))"
    return F.expr(f"1 + ({above}) DIV CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(38, 0))")


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """The rows of one source that fewer than ``k`` others dominate.

    Rows are taken in an order in which every row comes after those that dominate it, and are
    compared with the rows kept so far: whoever has ``k`` dominators has ``k`` among these.
    """
    rows = rows.sort_by([("n", "descending"), ("lang_n", "ascending"), ("term", "ascending")])
    name = pc.rank(rows["term"], sort_keys="ascending", tiebreaker="min").to_numpy()
    figures = np.stack([-rows["n"].to_numpy(), rows["lang_n"].to_numpy(), name.astype(np.int64)])
    kept = np.arange(min(k, len(name)))
    for start in range(k, len(name), 256):
        block = np.arange(start, min(start + 256, len(name)))
        before = figures[:, np.concatenate([kept, block])]
        beaten = np.ones((len(block), before.shape[1]), bool)
        for mine, theirs in zip(figures[:, block], before):
            beaten &= theirs[None, :] <= mine[:, None]
        # Every row of the block meets itself once.
        kept = np.concatenate([kept, block[beaten.sum(axis=1) - 1 < k]])
    return rows.take(pa.array(kept))


def skybands(terms: DataFrame, k: int) -> DataFrame:
    """The k-skyband of every source within each partition; memory holds one skyband and one batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if open_rows is not None:
                rows = pa.concat_tables([open_rows, rows])
            same = pc.and_(pc.equal(rows["lang"][1:], rows["lang"][:-1]), pc.equal(rows["source"][1:], rows["source"][:-1]))
            ends = [*(np.flatnonzero(~np.asarray(same)) + 1).tolist(), len(rows)]
            starts = [0, *ends[:-1]]
            for start, end in zip(starts[:-1], ends[:-1]):
                yield from skyband(rows.slice(start, end - start), k).to_batches()
            open_rows = skyband(rows.slice(starts[-1]), k)
        if open_rows is not None:
            yield from open_rows.to_batches()

    return terms.sortWithinPartitions("lang", "source").mapInArrow(run, terms.schema)


def pair_distances(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both orders.

    ``terms`` holds the share ``p`` of the terms a source has, ``sources`` its share ``none`` of
    those it lacks, and the number of ``blocks`` of its language.
    """
    dealt = terms.join(sources.select("lang", "blocks").distinct(), "lang").select(
        "lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"), "source", "term", "p")
    lacking = sources.select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), "source", F.lit(None).cast("binary").alias("term"), F.col("none").alias("p"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lacks = rows["term"].isna()
        names = rows.loc[lacks, ["source", "p"]].sort_values("source")
        held = rows[~lacks]
        column, terms = pd.factorize(held["term"])
        shares = np.repeat(names["p"].to_numpy(np.int64)[:, None], len(terms), axis=1)
        order = pd.Index(names["source"])
        shares[order.get_indexer(held["source"]), column] = held["p"]
        apart = [np.abs(shares[i + 1 :] - shares[i]).sum(axis=1) for i in range(len(order))]
        first, second = np.triu_indices(len(order), 1)
        return pd.DataFrame({
            "lang": key[0], "source": order.to_numpy()[first], "item": order.to_numpy()[second],
            "value": np.concatenate([np.zeros(0, np.int64), *apart]),
        })

    parts = dealt.unionByName(lacking).groupBy("lang", "block").applyInPandas(run, "lang string, source string, item string, value bigint")
    once = stored(parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-distances")
    return once.unionByName(once.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms typical of each source.

    Reads ``text``, ``lang`` and ``source`` (NULL counts as an empty string); other columns are
    ignored, and rows that repeat a document count again. Terms are runs of letters A-Z, taken
    in lower case, and of non-ASCII characters. A language's common terms are those in at least
    ``min_docs`` of its documents.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` ranks all other sources of
    the language by distance, part ``term`` the ``top`` terms by how far their share in the source
    lies above their share in the language, where it does. Ties are ranked by ``item``. A
    language without common terms has only pairs, at distance 0; its only source has no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = stored(term_counts(docs), "source-terms")
    common = stored(
        counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"),
        "common-terms",
    )
    held = stored(counted.drop("docs").join(common, ["lang", "term"]), "held-terms")

    languages = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    cells = F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang"))
    none = F.when(F.col("terms") > 0, share("0L", "total", "terms")).otherwise(0)
    sources = stored(sources.withColumns({"none": none, "blocks": F.ceil(F.greatest(cells, F.lit(1)) / BLOCK_CELLS)}), "source-totals")

    shares = held.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_n", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"))
    pairs = pair_distances(shares, sources.select("lang", "source", "none", "blocks")).withColumn("part", F.lit(PAIR))

    above = shares.where("p > q").select("lang", "source", "term", "n", "lang_n", (F.col("p") - F.col("q")).alias("value"))
    best = skybands(skybands(above, top).repartition("lang", "source"), top)
    terms = best.select("lang", "source", F.lit(TERM).alias("part"), F.col("term").cast("string").alias("item"), "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == PAIR) | (F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all ``documents``."""
    return source_divergence(read_table(spark, data_dir, "documents"))
