"""Group the near copies of a text, by array expressions over small sketches.

A text's sketch is the least hashes among those of its 3-word windows, so two sketches show
what share of their windows two texts have in common. Texts that agree on some part of the
sketch are compared with the first of them, never all with all, and links are followed on.

Pages with little text below one template also have most windows in common. What tells them
from edits of one article are the lines that only one of the two texts has: edited lines still
resemble each other, unrelated ones do not. So each line leaves a sample of its word hashes, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.graph import connected_components
from ledgerflow.session import stored

KEPT_HASHES = 64
PARTS, HASHES_PER_PART = 8, 3
LEAST_SHARED = 0.7  # about one word changed in 20
KEPT_WORDS = 64  # numbers kept for a text
LEAST_ALIKE = 0.35  # of the words in lines that only one text has
FEW_LINES = 0.05  # so few lines may differ in any way, a date or a counter for instance
HOT_SHARE = 0.001
LOW = 1 << 32


def sketch(windows: Column) -> Column:
    """The least distinct hashes of ``windows``, sorted."""
    return F.slice(F.sort_array(F.array_distinct(windows)), 1, KEPT_HASHES)


def shared_windows(a: Column, b: Column) -> Column:
    """Estimated share of all windows of two texts that both have; exact for short texts."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT_HASHES)
    return F.size(F.array_intersect(least, F.array_intersect(a, b))) / F.size(least)


def line_words(lines: Column) -> Column:
    """Half of the word hashes of every line, each above the hash of its line in one number.

    ``lines`` holds an array of word hashes for each line. A line that two texts share gives the
    same numbers in both. They are sorted, and long texts keep the least ones, which come from all lines.
    """
    sample = F.transform(lines, lambda words: F.struct(
        F.hash(words).cast("bigint").bitwiseAND(F.lit(LOW - 1)).alias("line"), F.filter(words, lambda w: w.bitwiseAND(F.lit(1)) == 0).alias("words")))
    numbers = F.flatten(F.transform(sample, lambda s: F.transform(s["words"], lambda w: s["line"] + w.bitwiseAND(F.lit(LOW // 2 - 1)) * F.lit(LOW))))
    return F.slice(F.sort_array(F.array_distinct(numbers)), 1, KEPT_WORDS)


def edited(a: Column, b: Column) -> Column:
    """Whether the lines that only one of two texts has are few, or resemble those of the other text."""
    # Of long texts, only the range of words that both have kept can be compared.
    end = lambda x: F.when(F.size(x) == KEPT_WORDS, F.element_at(x, -1)).otherwise(F.lit((1 << 63) - 1))
    a, b = F.filter(a, lambda n: n <= F.least(end(a), end(b))), F.filter(b, lambda n: n <= F.least(end(a), end(b)))
    only = F.array_union(F.array_except(a, b), F.array_except(b, a))
    words = lambda one, other: F.array_distinct(F.transform(F.array_except(one, other), lambda x: F.shiftright(x, 32)))
    both, any_of = F.array_intersect(words(a, b), words(b, a)), F.array_union(words(a, b), words(b, a))
    return (F.size(only) <= FEW_LINES * F.size(F.array_union(a, b))) | (F.size(both) >= LEAST_ALIKE * F.size(any_of))


def near_copies(texts: DataFrame) -> DataFrame:
    """Label texts of one site that are near copies of each other.

    ``texts`` has one row per text: ``id``, ``site``, ``sketch`` and ``line_words``. Returns ``node,
    label``: the id of each text that has a near copy, and the smallest id of its group.
    """
    part = lambda j: F.slice(F.filter("sketch", lambda h: F.pmod(h, F.lit(PARTS)) == j), 1, HASHES_PER_PART)
    parts = texts.select("id", "site", F.posexplode(F.array(*[part(j) for j in range(PARTS)])).alias("part", "hashes"))
    keys = stored(parts.where(F.size("hashes") > 0).select("id", F.xxhash64("site", "part", "hashes").alias("key")), "sketch-parts")
    first = stored(keys.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-texts")
    pairs = stored(keys.join(first, "key").where(F.col("id") != F.col("first")).select("id", "first").distinct(), "text-pairs")
    figures = texts.select("id", "sketch", "line_words")
    counts = pairs.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    firsts = stored(
        figures.join(counts, F.col("id") == F.col("first")).select("first", "n", F.col("sketch").alias("sketch1"), F.col("line_words").alias("words1")),
        "first-sketches",
    )
    # A text that very many others were paired with meets them where they are. There are at most 1 / HOT_SHARE such texts.
    least = max(1.0, pairs.count() * HOT_SHARE)
    hot, rare = firsts.where(F.col("n") >= least), firsts.where(F.col("n") < least)
    compared = pairs.join(figures, "id")
    near = lambda rows: rows.where((shared_windows(F.col("sketch"), F.col("sketch1")) >= LEAST_SHARED) & edited(F.col("line_words"), F.col("words1"))).select(
        F.col("first").alias("src"), F.col("id").alias("dst"))
    links = near(compared.join(F.broadcast(hot), "first")).unionByName(
        near(compared.join(F.broadcast(hot.select("first")), "first", "left_anti").join(rare, "first")))
    return stored(connected_components(None, links), "near-copies")
