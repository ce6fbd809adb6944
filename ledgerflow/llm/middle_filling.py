"""Turn texts into fill-in-the-middle examples, and back.

A text is cut at two drawn places between its units (a run of the letters A-Z, or any other
single character). The model sees the outer parts first and learns to write the middle:

====== ==========================================
form   output
====== ==========================================
psm    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
plain  the text as it is
====== ==========================================

Each Arrow batch goes through one chain of ``pyarrow.compute`` calls over all of its units;
no Python object is made for a text or a unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import use_small_batches
from ledgerflow.session import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The bytes of one unit in UTF-8. 0xFF occurs in no UTF-8 text, so it can mark where units end.
UNIT = rb"([A-Za-z]+|[\x00-\x7f]|[\xc0-\xfe][\x80-\xbf]*)"
END = b"\xff"
BYTES = 1 << 22  # text handled at a time, unless one text alone is longer

SCHEMA = "doc_id bigint, n bigint, form string, output binary, prefix_chars bigint, middle_chars bigint"


def draws(doc_id: Column, seed: int) -> Column:
    """Four repeatable numbers from 0 to 2**32 - 1 for a document. NULL counts as an empty id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    digest = F.sha2(key.cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)])


def units_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All units of all texts in one array, the row each belongs to, and its place in that row."""
    lists = pc.split_pattern(pc.replace_substring_regex(texts, pattern=UNIT, replacement=rb"\1" + END), pattern=END)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(units), 0)  # after its last unit, each text has an empty rest
    units, parents = units.filter(real), parents.filter(real).to_numpy()
    starts = np.searchsorted(parents, np.arange(len(texts)))
    return units, parents, np.arange(len(parents)) - starts[parents]


def joined(units: pa.Array, parents: np.ndarray, role: np.ndarray, rows: int) -> pa.Array:
    """The units with this role, put together again row by row."""
    offsets = np.searchsorted(parents[role], np.arange(rows + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), units.filter(pa.array(role))), b"")


def rearranged(doc_id: pa.Array, texts: pa.Array, draw: np.ndarray, plain_percent: int, spm_percent: int) -> pa.RecordBatch:
    rows = len(texts)
    units, parents, place = units_of(texts)
    count = np.bincount(parents, minlength=rows)
    cuts = np.sort(draw[:, :2] % (count[:, None] + 1), axis=1)
    first, second = cuts[parents, 0], cuts[parents, 1]
    prefix = joined(units, parents, place < first, rows)
    middle = joined(units, parents, (place >= first) & (place < second), rows)
    suffix = joined(units, parents, place >= second, rows)

    marked = pc.match_substring_regex(texts, pattern=b"<[PSM]>").to_numpy(zero_copy_only=False)
    plain = (count == 0) | marked | (draw[:, 2] % 100 >= 100 - plain_percent)
    form = np.where(plain, "plain", np.where(draw[:, 3] % 100 < spm_percent, "spm", "psm"))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b"")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b"")
    output = pc.if_else(pa.array(plain), texts, pc.if_else(pa.array(form == "spm"), spm, psm))
    chars = lambda part: pc.if_else(pa.array(plain), None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [doc_id, pa.array(count, pa.int64()), pa.array(form.tolist(), pa.string()), output, chars(prefix), chars(middle)],
        names=["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"],
    )


def blocks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``BYTES`` of text, so that their units fit in memory."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One training example for every row of ``docs``.

    Reads ``doc_id`` and the whole ``text``; other columns are ignored. Returns ``doc_id, n,
    form, output, prefix_chars, middle_chars``: the number of units, the form (see the module),
    the example, and the lengths of its parts in code points (NULL for plain). About
    ``plain_percent`` of the texts stay plain, and ``spm_percent`` of the others put the suffix
    first. A NULL text counts as empty; an empty text and one that holds a marker stay plain.
    Everything drawn depends on ``seed`` and ``doc_id`` alone, so rows that repeat an id and a
    text give the same example, and reruns agree.
    """
    use_small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, 1):
                draw = pc.list_flatten(part.column(2)).to_numpy().reshape(-1, 4)
                yield rearranged(part.column(0), part.column(1), draw, plain_percent, spm_percent)

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    examples = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), draws(F.col("doc_id"), seed).alias("draws"))
    return examples.mapInArrow(run, SCHEMA).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    parts = F.split(output, "<[PSM]>")  # the part before the first marker is empty
    part = lambda k: F.get(parts, F.lit(k))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle examples of all ``documents``, as digests of the example and of the text restored from it."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"),
        sha(restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )
