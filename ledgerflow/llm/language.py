"""Language identification with a string kernel.

Two texts are as similar as the sets of 1- to 3-letter sequences they contain: the kernel
is the number of shared sequences over the geometric mean of both set sizes. Kernel ridge
regression, one language against the rest, is fitted in the space that a few landmark
texts span (the Nystroem method).

Texts are read in windows, each scored by itself, and a text gets the mean of its windows'
scores. So the language of most of a text wins, and a quoted line does not.

The kernel is a product of normalised presence vectors, so the landmarks' part of a score
does not depend on the text scored. It is multiplied out once after fitting, and a batch of
texts is scored by one product of its presence matrix with a (sequences x languages) matrix.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import ROWS, map_batches
from ledgerflow.session import read_table

BITS = 14
WINDOW = 2000
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def presence(window: str) -> np.ndarray:
    """Which hashed sequences of 1 to 3 characters the lower-cased window contains, as 0 and 1.

    ASCII characters other than letters count as spaces.
    """
    seen = np.zeros(1 << BITS, np.uint8)
    chars = np.frombuffer(window.lower().encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    chars[(chars < 97) | ((chars > 122) & (chars < 128))] = 32
    mixed = chars * np.uint32(0x9E3779B1)
    for n in (1, 2, 3):
        if len(mixed) >= n:
            hashed = mixed[: len(mixed) - n + 1].copy()
            for k in range(1, n):
                hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B) + mixed[k : len(mixed) - n + 1 + k]
            hashed = (hashed ^ (hashed >> np.uint32(13))) * np.uint32(0xC2B2AE35)
            seen[hashed >> np.uint32(32 - BITS)] = 1
    return seen


def windows(text: str) -> list[str]:
    """The whole text in windows of equal size, at most ``WINDOW`` characters each."""
    count = -(-len(text) // WINDOW)
    size = -(-len(text) // max(1, count))
    return [text[i : i + size] for i in range(0, len(text), size)] if count else []


def normalised(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """One score from 0 to 1 per row and language."""
        return np.clip((normalised(rows) @ self.weights + self.bias + 1) / 2, 0, 1)


def fit(rows: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on presence vectors, given as packed bits.

    Some vectors at a time are unpacked, so a language takes about 3 MB, not 100.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32))
    chosen = np.random.default_rng(0).permutation(len(rows))[:landmarks]
    spots = normalised(np.unpackbits(rows[chosen], axis=1))
    values, vectors = np.linalg.eigh((spots @ spots.T).astype(np.float64))
    solid = values > 1e-6 * values[-1]
    whiten = vectors[:, solid] / np.sqrt(values[solid])
    # Languages count alike, however many samples each has.
    sizes = Counter(labels)
    centre, bias = np.zeros(whiten.shape[1]), np.zeros(len(languages))
    inner, outer = np.zeros((len(centre), len(centre))), np.zeros((len(centre), len(bias)))
    for start in range(0, len(rows), 512):
        names = labels[start : start + 512]
        mapped = (normalised(np.unpackbits(rows[start : start + 512], axis=1)) @ spots.T) @ whiten
        wanted = np.where(np.array(names)[:, None] == np.array(languages), 1.0, -1.0)
        share = np.array([1 / (sizes[name] * len(languages)) for name in names])[:, None]
        centre += (mapped * share).sum(axis=0)
        bias += (wanted * share).sum(axis=0)
        inner += mapped.T @ (mapped * share)
        outer += mapped.T @ (wanted * share)
    inner += ridge / len(rows) * np.eye(len(centre)) - np.outer(centre, centre)
    solved = np.linalg.solve(inner, outer - np.outer(centre, bias))
    return LanguageModel(languages, (spots.T @ (whiten @ solved)).astype(np.float32), (bias - centre @ solved).astype(np.float32))


def train(docs: DataFrame, usable: Column, per_language: int = 400) -> LanguageModel:
    """Fit on a sample of the rows that are ``usable`` and have a ``lang`` and a text with letters.

    The sample holds about ``per_language`` texts of each language (all, where there are
    fewer), drawn by hash, with up to four windows each; only the windows' presence vectors
    (2 KB each) reach the driver.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit(np.zeros((0, (1 << BITS) // 8), np.uint8), [])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64(F.lit(5), "doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")

    def vectors(columns):
        parts = [(lang, windows(text)) for lang, text in zip(columns["lang"], columns["text"]) if text]
        rows = [(lang, presence(w)) for lang, all_of in parts for w in all_of[:: -(-len(all_of) // 4)] if has_letter(w)]
        return {"lang": [lang for lang, _ in rows], "bits": [np.packbits(row).tobytes() for _, row in rows]}

    rows = map_batches(sample, vectors, "lang string, bits binary").orderBy("lang", "bits").collect()
    packed = np.frombuffer(b"".join(bytes(r["bits"]) for r in rows), np.uint8).reshape(len(rows), -1)
    return fit(packed, [r["lang"] for r in rows])


def language_of(model: LanguageModel):
    """A column function: the language of a text as a struct of ``lang_pred`` and ``score`` (0 to 1).

    ``und`` with score 0 for a NULL text, a text without letters, or a model that was fitted
    on nothing. Whole texts are read, however long.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        labels, best = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        for start in range(0, len(texts), ROWS):
            for i, label, score in predictions(model, texts.iloc[start : start + ROWS].tolist()):
                labels[start + i], best[start + i] = label, score
        return pd.DataFrame({"lang_pred": labels, "score": best})

    return predict


def predictions(model: LanguageModel, texts: list[str | None]):
    """Position, language and score of each text that has one."""
    parts = [(i, w) for i, t in enumerate(texts) if t and model.languages for w in windows(t) if has_letter(w)]
    totals, sizes = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
    for start in range(0, len(parts), 256):
        owners = np.array([i for i, _ in parts[start : start + 256]])
        weights = np.array([len(w) for _, w in parts[start : start + 256]], float)
        scores = model.scores(np.stack([presence(w) for _, w in parts[start : start + 256]]))
        np.add.at(totals, owners, scores * weights[:, None])
        np.add.at(sizes, owners, weights)
    for i in np.flatnonzero(sizes):
        yield int(i), model.languages[int(totals[i].argmax())], float(totals[i].max() / sizes[i])


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, on which accuracy can be measured."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all of ``documents``; the model never sees the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    language = language_of(train(docs, ~held_out(F.col("doc_id"))))
    return docs.select("doc_id", language("text").alias("found")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score"
    )
