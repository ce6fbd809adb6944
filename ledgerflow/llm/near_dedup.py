"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of hashed 5-word shingles and, from those, 128 minima. The
   minima give 25 band keys of 5; of each minimum, 2 bits are kept in a packed signature.
   Texts with the same set are one class from here on.
2. Classes that share a band key are compared by counting equal bits, corrected for chance
   agreement. Only components of likely links leave the task, never all pairs. Together they
   form groups that hold every true link: two texts at the threshold share no band with a
   chance of 1 in 2 million at 85 %, and 1 in 20,000 at 80 %.
3. The texts of each group are brought together once and compared exactly. Again only
   components are returned, and put together they are the result.

A band or group that is too large for one task is cut into blocks, and every pair of blocks
is one unit of work: any number of members is compared in full, in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import id_list, map_batches
from ledgerflow.operators.graph import connected_components
from ledgerflow.session import read_table, stored

BANDS, ROWS_PER_BAND, KEPT_BITS = 25, 5, 2
MINIMA = BANDS * ROWS_PER_BAND
SLACK = 0.17  # five standard deviations of the estimate from 125 minima of 2 bits
BLOCK = 2048  # members of a band compared in one task
BLOCK_SHINGLES = 1 << 22  # shingles of a group compared in one task

FILTER_BITS, PAGE_BITS = 1 << 25, 1 << 15

_random = np.random.default_rng(20)
BYTE = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
FACTORS = _random.integers(1, 1 << 32, MINIMA, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(1, 1 << 32, MINIMA, np.uint32)
PLACE = np.uint64(0x9E3779B97F4A7C15)
WORD_PLACES = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(5)], np.uint64)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles, with A-Z lower-cased.

    Words are split at ASCII white space. A text of fewer words is one shingle; a text
    without words has none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    gap = SPACES[data]
    inside = np.flatnonzero(~gap)
    if not len(inside):
        return np.zeros(0, np.uint64)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    place = np.arange(len(inside)) - np.repeat(first, np.diff(first, append=len(inside)))
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(int(place.max()), PLACE)]))
    words = mix(np.add.reduceat(BYTE[data[inside]] * powers[place], first))
    n = max(1, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(width, len(words))):
        total += words[k : k + n] * WORD_PLACES[k]
    return np.unique(mix(total))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 4096):
        low = np.minimum(low, (short[i : i + 4096] * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1))
    return low


def signature(low: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band keys, and the packed low bits of the mixed minima: all first bits, then all second ones."""
    mixed = mix(low.astype(np.uint64) + np.arange(1, MINIMA + 1, dtype=np.uint64) * PLACE)
    keys = np.zeros(BANDS, np.uint64)
    for k in range(ROWS_PER_BAND):
        keys = mix(keys * PLACE + mixed[k::ROWS_PER_BAND])
    bits = [np.packbits((mixed >> np.uint64(b)).astype(np.uint8) & 1) for b in range(KEPT_BITS)]
    return keys.view(np.int64), np.concatenate(bits).tobytes()


def similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, corrected for minima that agree by chance."""
    half = one.shape[-1] // KEPT_BITS
    differ = one ^ many
    unequal = differ[..., :half]
    for b in range(1, KEPT_BITS):
        unequal = unequal | differ[..., b * half : (b + 1) * half]
    agree = 1 - np.bitwise_count(unequal).sum(axis=-1) / MINIMA
    chance = 0.5**KEPT_BITS
    return (agree - chance) / (1 - chance)


def components(count: int, linked) -> list[list[int]]:
    """The components of more than one member among members 0 to ``count`` - 1.

    ``linked(i, others)`` tells which of ``others`` are linked with ``i``. Each member is
    compared with those not reached yet, so a group of copies is done after one look each.
    """
    out, left = [], np.arange(count)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        for i in reached:
            if not len(left):
                break
            hit = linked(i, left)
            reached += left[hit].tolist()
            left = left[~hit]
        if len(reached) > 1:
            out.append(reached)
    return out


def spread(df: DataFrame, group: str, weight, limit: int) -> DataFrame:
    """Add ``part`` so that rows with equal (``group``, ``part``) fit into one task.

    A group with more weight than ``limit`` is cut into blocks by ``class``; each row gets
    one ``part`` for every pair of blocks that its own is in. Groups of one row are left out.
    """
    sizes = df.groupBy(group).agg(F.sum(weight).alias("w"), F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = sizes.select(F.col(group).alias("g"), F.ceil(F.col("w") / limit).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    joined = df.join(blocks, F.col(group) == F.col("g"))
    return joined.withColumn("part", F.explode(pairs)).drop("g", "blocks")


def probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``, and a few others.

    Ids are hashed into a bitmap of fixed size (4 MB), which is broadcast, so that the texts
    of most documents without a partner are never shuffled.
    """
    bit = lambda name: F.pmod(F.xxhash64(name), F.lit(FILTER_BITS))
    page = lambda name: (bit(name) / PAGE_BITS).cast("int")
    pages = ids.groupBy(page("id").alias("page")).agg(F.bitmap_construct_agg(bit("id") % PAGE_BITS).alias("bits"))
    place = bit("doc_id") % PAGE_BITS
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    joined = docs.join(F.broadcast(pages), page("doc_id") == F.col("page"))
    return joined.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(docs.columns)


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first two columns, as one table per pair of values."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        cuts = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if held and (a[start], b[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            last = (a[start], b[start])
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def linked_in_groups(df: DataFrame, find) -> DataFrame:
    """Components that ``find`` sees in each group of rows with equal first two columns.

    Each is returned as edges from its smallest ``class`` (``src``) to the others (``dst``).
    """

    def run(batches):
        src, dst = [], []
        for table in groups_of(batches):
            if table.num_rows > 1:
                ids = table.column(2).to_numpy()
                for rows in find(table):
                    found = np.sort(ids[rows])
                    src += [found[0]] * (len(found) - 1)
                    dst += found[1:].tolist()
            if len(src) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])
                src, dst = [], []
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    keys = df.columns[:2]
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets overlap by ``percent`` or more of their union.

    Reads ``doc_id`` and ``text``, whole however long; other columns are ignored. Returns
    ``doc_id, n_shingles, component_id, kept``, one row per input row. ``component_id`` is the
    smallest ``doc_id`` that links lead to, and that document is ``kept``. Texts without words
    (and NULL) link with nothing. Rows that repeat a ``doc_id`` count as one document; rows
    without one are compared like others, but are kept only if no document of their component
    has an id.
    """

    def sign(columns):
        sets = [shingles(text) for text in columns["text"]]
        signed = [signature(minima(s)) if len(s) else (np.zeros(0, np.int64), b"") for s in sets]
        return {
            "doc_id": columns["doc_id"], "n_shingles": [len(s) for s in sets],
            "class": [int(mix(s * PLACE).sum().view(np.int64)) if len(s) else None for s in sets],
            "bits": [bits for _, bits in signed], "keys": id_list([keys for keys, _ in signed], pa.int64()),
        }

    schema = "doc_id bigint, n_shingles bigint, class bigint, bits binary, keys array<bigint>"
    signed = stored(map_batches(docs.select("doc_id", "text"), sign, schema), "signatures")
    members = signed.where(F.col("class").isNotNull())
    classes = members.groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.first("bits").alias("bits"), F.first("keys").alias("keys")
    )
    banded = stored(classes.select("class", "bits", F.posexplode("keys").alias("band", "key")).select("key", "class", "bits"), "bands")

    def likely(table):
        bits = np.frombuffer(b"".join(table.column(3).to_pylist()), np.uint8).reshape(table.num_rows, -1)
        return components(len(bits), lambda i, others: similarity(bits[i], bits[others]) >= percent / 100 - SLACK)

    candidates = linked_in_groups(spread(banded, "key", F.lit(1), BLOCK).select("key", "part", "class", "bits"), likely)
    groups = connected_components(None, candidates)

    grouped = stored(groups.select(F.col("node").alias("c"), F.col("label").alias("group")), "likely-groups")
    # One text of each class: that of its first document, found again by its id.
    chosen = stored(
        members.select("doc_id", "class", "n_shingles").join(grouped, F.col("class") == F.col("c"))
        .groupBy("class", "group", "n_shingles").agg(F.min("doc_id").alias("id")),
        "likely-members",
    )
    parts = spread(chosen, "group", F.col("n_shingles"), BLOCK_SHINGLES)
    texts = probably_in(docs.select("doc_id", "text"), chosen.select("id")).join(parts, F.col("doc_id").eqNullSafe(F.col("id")))

    def exact(table):
        found = {}
        for i, (name, text) in enumerate(zip(table.column(2).to_pylist(), table.column(3).to_pylist())):
            s = shingles(text)
            if int(mix(s * PLACE).sum().view(np.int64)) == name:  # else another text under a repeated id
                found.setdefault(name, (i, s))
        rows, sets = [i for i, _ in found.values()], [s for _, s in found.values()]
        sizes = np.array([len(s) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        mark = np.zeros(flat.max() + 1, bool)

        def linked(i, others):
            size = sizes[others]
            near = np.flatnonzero((100 * size >= percent * sizes[i]) & (100 * sizes[i] >= percent * size))
            hit = np.zeros(len(others), bool)
            if len(near):
                mine = flat[starts[i] : starts[i] + sizes[i]]
                mark[mine] = True
                ends = np.cumsum(size[near])
                at = np.arange(ends[-1]) + np.repeat(starts[others[near]] - ends + size[near], size[near])
                both = np.add.reduceat(mark[flat[at]].astype(np.int64), ends - size[near])
                mark[mine] = False
                hit[near] = 100 * both >= percent * (sizes[i] + size[near] - both)
            return hit

        return [[rows[i] for i in found] for found in components(len(sets), linked)]

    links = stored(linked_in_groups(texts.select("group", "part", "class", "text"), exact), "near-links")
    labels = connected_components(None, links)
    ids = members.groupBy("class").agg(F.min("doc_id").alias("first_id"))
    labelled = ids.join(labels, F.col("class") == F.col("node"), "left").withColumn("label", F.coalesce("label", "class"))
    lowest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = stored(labelled.join(lowest, "label").select(F.col("class").alias("c"), "component_id"), "near-components")
    own = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(named, F.col("class") == F.col("c"), "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates over all of ``documents``, linked from 85 % overlap."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
