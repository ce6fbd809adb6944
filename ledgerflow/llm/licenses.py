"""Find licence texts by a positional index of their words.

The index lists, for every word of the mandatory phrases of a licence passage, the places where
it stands, and how rare the word is among the passages. A text is looked up by the words
of the index that it holds, rarest first: where two of them stand as far apart as in a passage,
that passage could begin. It counts if all of its mandatory phrases stand at their places, word
for word. No true place is lost on the way, and what is found in a text depends on that text alone.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.batches import map_batches
from ledgerflow.llm.license_texts import PASSAGES, PHRASES
from ledgerflow.session import read_table

# Words of a passage looked up before its phrases are compared.
LOOKED_UP = 2

KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
TABLE = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).lower().encode() in {bytes([k]) for k in KEPT} else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(TABLE).split()


@dataclass
class Notice:
    """A passage of a licence; ``phrases`` are those it must hold, with their places in ``words``."""

    label: str
    words: list[bytes]
    phrases: list[tuple[int, list[bytes]]]
    named: bool = False


def notices() -> list[Notice]:
    """All passages; each licence name is one of its own that must stand in full."""
    out = [Notice(label, words_of(name), [(0, words_of(name))], named=True) for name, label in PHRASES.items()]
    for label, passages in PASSAGES.items():
        for passage in passages:
            words, phrases = [], []
            for k, part in enumerate(passage.replace("]", "[").split("[")):
                if k % 2:
                    phrases.append((len(words), words_of(part)))
                words += words_of(part)
            out.append(Notice(label, words, phrases))
    return out


class Index:
    """Places of mandatory words in licence passages, and the rarity of each word among them."""

    def __init__(self, known: list[Notice]):
        self.known = known
        #: word -> passage -> places of the word in the mandatory phrases of that passage
        self.postings: dict[bytes, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for n, notice in enumerate(known):
            for i, phrase in notice.phrases:
                for k, word in enumerate(phrase):
                    self.postings[word][n].add(i + k)
        self.needed = Counter(n for places in self.postings.values() for n in places)
        holding = Counter(word for notice in known for word in set(notice.words))
        self.idf = {word: math.log(len(known) / holding[word]) for word in self.postings}

    def candidates(self, words: list[bytes]) -> dict[int, set[int]]:
        """Where each passage could begin, by the rarest of its words that the text holds."""
        held = sorted(self.postings.keys() & set(words), key=lambda word: (-self.idf[word], word))
        complete = Counter(n for word in held for n in self.postings[word])
        left = {n: LOOKED_UP for n, count in complete.items() if count == self.needed[n]}
        starts: dict[int, set[int]] = {}
        for word in held:
            asked = [n for n in self.postings[word] if left.get(n)]
            at = places(words, word) if asked else []
            for n in asked:
                found = {i - k for i in at for k in self.postings[word][n]}
                starts[n] = starts[n] & found if n in starts else found
                left[n] = left[n] - 1 if starts[n] else 0
        return starts


def places(words: list[bytes], word: bytes) -> list[int]:
    out, at = [], -1
    for _ in range(words.count(word)):
        at = words.index(word, at + 1)
        out.append(at)
    return out


KNOWN = notices()
INDEX = Index(KNOWN)


def find_notices(words: list[bytes]) -> list[tuple[int, int, float]]:
    """``(passage, first word, share of its words that stand in place)`` for every confirmed passage.

    Of several passages that begin at one word, the one that fits best stays; licence names always do.
    """
    out, best = [], {}
    for n, starts in INDEX.candidates(words).items():
        notice = KNOWN[n]
        for start in starts:
            if all(start + i >= 0 and words[start + i : start + i + len(p)] == p for i, p in notice.phrases):
                fit = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(notice.words)) / len(notice.words)
                if notice.named:
                    out.append((n, start, fit))
                else:
                    best[start] = max(best.get(start, (0, 0)), (fit, -n))
    out += [(-n, start, fit) for start, (fit, n) in best.items()]
    return sorted(out, key=lambda x: (x[1], x[0]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence names and passages in every row of ``docs``.

    Reads ``doc_id`` and ``text``, whole however long; other columns are ignored. Returns
    ``doc_id, n_words, found``: an array of ``label``, ``start`` (in words from 0; passages cut off
    before their first word start below 0), ``named`` (a licence name by itself) and ``score``,
    the share of the passage that stands in place. NULL and empty texts have no words.
    """
    def scan(columns):
        split = [words_of(text) for text in columns["text"]]
        found = [
            [{"label": KNOWN[n].label, "start": start, "named": KNOWN[n].named, "score": fit} for n, start, fit in find_notices(words)]
            for words in split
        ]
        return {"doc_id": columns["doc_id"], "n_words": [len(words) for words in split], "found": found}

    schema = "doc_id bigint, n_words bigint, found array<struct<label:string,start:bigint,named:boolean,score:double>>"
    return map_batches(docs.select("doc_id", "text"), scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in all of ``documents``."""
    named = F.filter("found", lambda x: x["named"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"),
        F.array_min(F.transform(named, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda x: x["start"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )
