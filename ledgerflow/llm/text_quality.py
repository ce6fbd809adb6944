"""A quality score for texts, learned from labelled ones.

**Word vectors** come from random indexing: every word has a fixed sparse random vector, and a
word's meaning is the sum of the random vectors of its neighbours, over all texts. Each task adds
up its own texts and passes on one small table, so the corpus is read once and never gathered.

**A text** is the mean of its words' vectors, beside the mean product of neighbouring vectors,
which shows texts that repeat themselves. **A two-layer network** turns that into a probability,
whose temperature is then set on labelled texts kept out of its training.

Words are runs of letters, of digits or of other signs, in upper and lower case as written, and
share ``1 << BITS`` vectors by hash. So the model has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import map_batches, use_small_batches
from ledgerflow.session import read_table

BITS, SIZE, SIGNS = 14, 32, 4
BLOCK = 1 << 19  # characters handled at a time; a longer text is read in several blocks
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
# 0: between words, 1: letter (and all beyond ASCII), 2: digit, 3: any other sign.
KIND = np.array([0 if c <= 32 or c == 127 else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(128)] + [1], np.uint8)


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For every word: the ``SIGNS`` places where its random vector is not zero, and the values there."""
    draw = np.random.default_rng(0)
    places = draw.random((1 << BITS, SIZE)).argsort(axis=1)[:, :SIGNS]
    return places, np.tile([1, -1], SIGNS // 2)


def blocks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of all texts as vector numbers, each with the row of its text, some texts at a time."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text or ""), BLOCK):
            part = text[start : start + BLOCK]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= BLOCK:
                yield words(parts, rows)
                rows, parts, size = [], [], 0
    if parts:
        yield words(parts, rows)


def words(parts: list[str], rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer(" ".join([*parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = KIND[np.minimum(chars, 128)]
    first = np.flatnonzero((kind != 0) & (kind != np.concatenate([[0], kind[:-1]])))
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.zeros(len(chars), np.int64)
    begin[first] = first
    inside = np.arange(len(chars)) - np.maximum.accumulate(begin)
    mixed = np.where(kind != 0, (chars.astype(np.uint64) + np.uint64(1)) * POWERS[inside & 63], np.uint64(0))
    hashed = np.add.reduceat(mixed, first)
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    starts = np.cumsum([0, *[len(p) + 1 for p in parts[:-1]]])
    return (hashed >> np.uint64(64 - BITS)).astype(np.int64), np.array(rows)[np.searchsorted(starts, first, side="right") - 1]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One vector of length 1 for every word number, from the neighbours it has in all of ``docs``."""
    names = [f"v{k}" for k in range(SIZE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors()
        total = np.zeros((1 << BITS) * SIZE, np.int64)
        for batch in batches:
            for word, row in blocks(batch.column(0).to_pylist()):
                near = np.flatnonzero(row[1:] == row[:-1])
                for one, other in ((near, near + 1), (near + 1, near)):
                    for k in range(SIGNS):
                        cells = word[one] * SIZE + places[word[other], k]
                        total += signs[k] * np.bincount(cells, minlength=len(total))
        table = total.reshape(-1, SIZE)
        used = np.flatnonzero(table.any(axis=1))
        columns = [pa.array(used), *[pa.array(table[used, k]) for k in range(SIZE)]]
        yield pa.RecordBatch.from_arrays(columns, names=["word", *names])

    use_small_batches(docs.sparkSession)
    sums = docs.select("text").mapInArrow(run, "word bigint, " + ", ".join(f"{n} bigint" for n in names))
    # At most 1 << BITS rows.
    found = sums.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((1 << BITS, SIZE), np.float32)
    vectors[found["word"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pooled(vectors: np.ndarray, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and mean product of neighbours for each text, and its number of words."""
    sums, count = np.zeros((len(texts), 2 * SIZE)), np.zeros(len(texts))
    for word, row in blocks(texts):
        if len(word):
            found = vectors[word]
            beside = found.copy()
            beside[1:] *= found[:-1]
            first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            beside[first] = 0
            sums[row[first], :SIZE] += np.add.reduceat(found, first)
            sums[row[first], SIZE:] += np.add.reduceat(beside, first)
            count += np.bincount(row, minlength=len(texts))
    return (sums / np.maximum(count, 1)[:, None]).astype(np.float32), count


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden, bias, out, last = self.layers
        return np.tanh((features - self.centre) / self.spread @ hidden + bias) @ out + last

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1; 0 for a text without a word.

        Rounded, as the last digits of a matrix product depend on the texts beside it.
        """
        features, count = pooled(self.vectors, texts)
        return np.where(count > 0, sigmoid(self.logits(features) / self.temperature), 0.0).round(6)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, hidden: int = 16, steps: int = 600, decay: float = 1e-3) -> QualityModel:
    """Fit the network on four fifths of the rows (Adam, whole sample per step), the temperature on the rest."""
    draw = np.random.default_rng(0)
    apart = draw.permutation(len(labels)) % 5 == 0
    x, y = features[~apart], labels[~apart].astype(float)
    if not len(y) or y.min() == y.max():
        # Nothing to tell apart: the share of label 1, or one half without labels.
        rate = (labels.sum() + 1) / (len(labels) + 2)
        flat = (np.zeros((2 * SIZE, 1)), np.zeros(1), np.zeros(1), float(np.log(rate / (1 - rate))))
        return QualityModel(vectors, np.zeros(2 * SIZE), np.ones(2 * SIZE), flat)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - centre) / spread
    weights = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ weights[0] + weights[1])
        error = (sigmoid(inner @ weights[2] + weights[3]) - y) / len(y)
        back = error[:, None] * weights[2] * (1 - inner**2)
        slopes = [x.T @ back + decay * weights[0], back.sum(axis=0), inner.T @ error + decay * weights[2], error.sum(keepdims=True)]
        for w, m, s, slope in zip(weights, mean, square, slopes):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope**2 - s)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, centre, spread, (weights[0], weights[1], weights[2], float(weights[3][0])))
    if not apart.any():
        return model
    logits, truth = model.logits(features[apart]), labels[apart]
    loss = lambda t: -np.log(np.where(truth == 1, sigmoid(logits / t), sigmoid(-logits / t)) + 1e-12).mean()
    return QualityModel(vectors, centre, spread, model.layers, float(min(np.geomspace(0.25, 8, 60), key=loss)))


def train(docs: DataFrame, labels: DataFrame, usable: Column, max_labels: int = 10_000) -> QualityModel:
    """Word vectors from all of ``docs``, and a network from the ``usable`` rows of ``labels``.

    ``labels`` needs ``doc_id`` and ``quality`` (0 or 1; others are left out). If more than
    ``max_labels`` are usable, those with the least hashes of their ids are taken. Only the
    pooled vectors of their texts (256 bytes each) reach the driver.
    """
    vectors = word_vectors(docs)
    labelled = labels.where(usable & F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
    sample = labelled.orderBy(F.xxhash64("id"), "id", "label").limit(max_labels)

    def features(columns):
        rows, count = pooled(vectors, columns["text"])
        return {"id": columns["doc_id"], "label": columns["label"], "features": [r.tobytes() if n else None for r, n in zip(rows, count)]}

    # The sample is bounded by max_labels.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id")).select("doc_id", "label", "text")
    rows = map_batches(texts, features, "id bigint, label int, features binary").where("features IS NOT NULL").orderBy("id", "label", "features").collect()
    matrix = np.frombuffer(b"".join(bytes(r["features"]) for r in rows), np.float32).reshape(-1, 2 * SIZE)
    return fit(vectors, matrix, np.array([r["label"] for r in rows], int))


def text_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) for every row of ``docs``.

    Whole texts are read, however long; columns besides ``doc_id`` and ``text`` are ignored. A
    text without a word (NULL, empty or blank) scores 0. Equal texts score alike.
    """

    def score(columns):
        scores = model.scores(columns["text"])
        return {"doc_id": columns["doc_id"], "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))}

    return map_batches(docs.select("doc_id", "text"), score, "doc_id bigint, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """A fixed third of the ids, on which accuracy can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels``; labels of the held-out third are never read."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    return text_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
