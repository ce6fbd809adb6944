"""Mix text sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole epochs of a source come first; what is left
of the budget is filled with a sample of its documents. The sample follows Efraimidis
and Spirakis: each document draws an exponential key divided by its quality weight,
and documents are taken in key order until their words fill the budget.

No source is ever sorted as a whole. Keys are counted in bins of equal ratio, each of
which holds a fraction of a percent of a source's documents. Bins before the one in
which the budget runs out are taken whole, and only that bin's rows are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import words_of
from ledgerflow.session import read_table, stored

BINS_PER_OCTAVE = 128


def letter_share(text: Column) -> Column:
    """Quality weight from 0.05 to 1: the share of letters and white space in the text."""
    kept = F.char_length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(kept / F.nullif(F.char_length(text), F.lit(0)), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target``: the words that each source contributes.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources take the
    ``weights`` in code point order, repeating, NULL last, and share the total size by
    weight, at most ``max_epochs`` times their own size. With sources ordered by the
    level at which they reach that limit, the level that spends the total is the
    largest one obtained by counting the first k sources as full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    limit = max_epochs * F.col("source_size").cast("double")
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    left = F.sum(F.col("source_size").cast("double")).over(everywhere) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(limit, F.max("level").over(everywhere) * F.col("weight"))
    return level.withColumn("target", target).drop("level", "weight")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 17,
    quality: Column | None = None,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row
    per input row: ``doc_id, source, size, source_size, target, epochs, taken``.
    ``epochs`` is how often the document is read and ``taken`` = ``epochs * size``.

    ``quality`` is a positive weight per document; by default :func:`letter_share`. The
    last document sampled is taken if at least half of it fits, so a source misses its
    target by half a document at most. NULL and empty texts have size 0 and take nothing
    from the budget. NULL is a source of its own. Draws depend only on the seed, the id
    and the text: reruns agree, and repeated rows draw the same key.
    """
    weight = letter_share(F.col("text")) if quality is None else quality
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    key = -F.log((draw + 0.5) / F.lit(float(1 << 53))) / weight
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.size(words_of(F.col("text"))), F.lit(0)).cast("bigint").alias("size"),
        key.alias("key"),
    )
    rows = stored(sized.withColumn("bin", F.floor(F.log2("key") * BINS_PER_OCTAVE)), "mix-keys")

    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = source_targets(sizes, weights, max_epochs).withColumn("whole", whole.cast("bigint")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    upto = Window.partitionBy("s").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    reached = bins.withColumnRenamed("source", "s").withColumn("end", F.sum("words").over(upto))
    last_bin = (
        reached.join(budget, F.col("s").eqNullSafe(F.col("source")))
        .where(F.col("end") >= F.col("rest")).groupBy("s")
        .agg(F.min("bin").alias("last_bin"), F.min_by(F.col("end") - F.col("words"), "bin").alias("start"))
    )
    plan = stored(
        budget.join(last_bin, F.col("source").eqNullSafe(F.col("s")), "left").select(
            F.col("source").alias("s"), "source_size", "target", "whole", "last_bin",
            (F.col("rest") - F.col("start")).alias("room"),
        ),
        "mix-plan",
    )
    planned = rows.join(plan, F.col("source").eqNullSafe(F.col("s")))
    inside = F.coalesce(F.col("bin") == F.col("last_bin"), F.lit(False))
    before = Window.partitionBy("s").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("size").over(before), F.lit(0))
    ordered = planned.where(inside).withColumn("picked", used + F.col("size") / 2 <= F.col("room"))
    plain = planned.where(~inside).withColumn("picked", F.coalesce(F.col("bin") < F.col("last_bin"), F.lit(False)))
    epochs = F.col("whole") + F.col("picked").cast("bigint")
    return plain.unionByName(ordered).select(
        "doc_id", "source", "size", "source_size", "target",
        epochs.alias("epochs"), (epochs * F.col("size")).alias("taken"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all of ``documents`` with weights 1, 2, 3 repeating."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "epochs"
    )
