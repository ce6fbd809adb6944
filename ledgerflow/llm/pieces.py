"""Encode texts with a SentencePiece BPE vocabulary, and decode them again.

BPE merges the best pair of neighbours again and again. Its result can also be found from
left to right: every prefix of a word has exactly one encoding, so it is enough to know the
last piece of each. A piece may follow another if merging would have left the border between
them alone. That is a Viterbi pass with one surviving path per position.

The distinct words of a batch are grouped by length and advance together, one position at
a time, as numpy columns. Substring hashes are looked up in the sorted keys of the pieces,
and the best admissible piece of each row is stored as its backpointer.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.batches import id_list, map_batches
from ledgerflow.session import read_table

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
SEEN_SHIFT = np.uint64(44)
CHARACTER = -1  # merge rank of what is never merged from parts
NEVER = np.int64(1 << 40)
CACHED_WORDS = 1 << 17
CELLS = 1 << 17  # characters of all words that advance together; bounds the arrays of one step
CUT = "\ud800"  # a lone surrogate, which no text holds
MISSING = np.iinfo(np.int64).min


class PieceTable:
    """Pieces, their merge ranks and byte pieces, read from a SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("a BPE model with byte fallback is needed")
        plain = model.SentencePiece.NORMAL
        self._set([(i, p.piece, -p.score) for i, p in enumerate(model.pieces) if p.type == plain],
                  {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == model.SentencePiece.BYTE})

    def _set(self, pieces: list[tuple[int, str, float]], byte_ids: dict[int, int]) -> None:
        self.byte_ids = byte_ids
        self.text = {i: piece.replace(SPACE, " ").encode() for i, piece, _ in pieces} | {i: bytes([b]) for b, i in byte_ids.items()}
        self.spaces = {len(piece): i for i, piece, _ in pieces if not piece.strip(SPACE)}
        # Runs of spaces are cut by themselves, after all other merges.
        pieces = [p for p in pieces if len(p[1]) == 1 or p[1].strip(SPACE)]
        self.ids = np.array([p[0] for p in pieces], np.int64)
        self.length = np.array([len(p[1]) for p in pieces], np.int64)
        self.rank = np.where(self.length == 1, CHARACTER, np.array([p[2] for p in pieces]).astype(np.int64))
        self.powers = np.cumprod(np.array([1] + [BASE] * int(self.length.max()), np.uint64))
        self.key = np.array([int(prefix_keys(codes([p[1]], len(p[1])))[0, -1]) for p in pieces], np.uint64)
        self.order = np.argsort(self.key)
        self.sorted_keys = self.key[self.order]
        self.seen = np.zeros(1 << 20, bool)  # by the first 20 bits: spares most searches
        self.seen[self.key >> SEEN_SHIFT] = True
        self.left = np.full(len(pieces), -1, np.int64)
        self.right = self.left.copy()
        self.lengths = [int(n) for n in np.unique(self.length)]
        self._split()

    def _split(self) -> None:
        """The two parts from which merging makes each piece; pieces that it never makes are dropped."""
        text = self.text
        made = self.length == 1
        index = {text[int(i)].decode().replace(" ", SPACE): k for k, i in enumerate(self.ids)}
        names = list(index)  # in the order of the pieces
        for size in self.lengths[1:]:
            whole = np.flatnonzero(self.length == size)
            for cut in range(1, size):
                a = np.array([index.get(names[k][:cut], -1) for k in whole])
                b = np.array([index.get(names[k][cut:], -1) for k in whole])
                fit = np.flatnonzero((a >= 0) & (b >= 0) & made[a] & made[b] & (self.left[whole] < 0))
                good = fit[self.apart(a[fit], b[fit], self.rank[whole[fit]])]
                self.left[whole[good]], self.right[whole[good]] = a[good], b[good]
            made[whole] = self.left[whole] >= 0
        self.made = made

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the pieces with these keys, -1 where there is none."""
        out = np.full(len(keys), -1, np.int64)
        maybe = np.flatnonzero(self.seen[keys >> SEEN_SHIFT])
        keys = keys[maybe]
        at = np.minimum(np.searchsorted(self.sorted_keys, keys), len(self.sorted_keys) - 1)
        out[maybe] = np.where(self.sorted_keys[at] == keys, self.order[at], -1)
        return out

    def apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves the border between two neighbouring pieces alone.

        Undoes the merges of both pieces, the latest first. Each time, the pieces that then
        met at the border must not have had a better merge than the one undone. ``before``
        limits the first look to merges better than that rank.
        """
        a, b = left.copy(), right.copy()
        limit = np.full(len(a), NEVER) if before is None else before.copy()
        good, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            pair = self.find(self.key[x] * self.powers[self.length[y]] + self.key[y])
            bad = (pair >= 0) & (self.rank[pair] < limit[live])
            good[live[bad]] = False
            from_left = self.rank[x] > self.rank[y]
            undone = np.where(from_left, self.rank[x], self.rank[y])
            a[live] = np.where(from_left, self.right[x], x)
            b[live] = np.where(from_left, y, self.left[y])
            # Of two equal merges the left one comes first.
            limit[live] = np.where(from_left, undone, undone + 1)
            live = live[~bad & (undone != CHARACTER)]
        return good


def codes(words: list[str], size: int) -> np.ndarray:
    """Code points of the words, one row each, filled up with zeros to ``size``."""
    return np.frombuffer("".join(w.ljust(size, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), size)


def prefix_keys(chars: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row, from the empty one on."""
    keys = np.zeros((chars.shape[0], chars.shape[1] + 1), np.uint64)
    for i in range(chars.shape[1]):
        keys[:, i + 1] = keys[:, i] * BASE + (chars[:, i].astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return keys


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class PieceCodec:
    """Encoder and decoder over a :class:`PieceTable`; keeps the encodings of recent words."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.unit = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        texts = [table.text.get(i, b"") for i in range(max(table.text) + 1)]
        self.size = np.array([len(t) for t in texts])
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.pairs = np.full(1 << 20, -1, np.int64)  # each a pair of pieces and, in the last bit, the answer
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.at, self.count = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def units(self, text: str) -> list[str]:
        """The text in parts that no piece crosses: line breaks, and words with the spaces before them."""
        if "  " in text or " " in (text[0], text[-1]) or SPACE in text or " \n" in text:
            return self.unit.findall(SPACE + text.replace(" ", SPACE))
        return (SPACE + text.replace(" ", CUT + SPACE).replace("\n", f"{CUT}\n{CUT}")).split(CUT)

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of each text; none for an empty text, None for None."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        units = [self.units(t) if t else [] for t in texts]
        new = list(set(chain.from_iterable(units)).difference(self.known, ("",)))
        self._learn(new)
        self.known[""] = -1
        out = []
        for text, parts in zip(texts, units):
            words = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
            words = words[words >= 0]
            out.append(None if text is None else self.flat[runs(self.at[words], self.count[words])])
        return out

    def _learn(self, units: list[str]) -> None:
        """Add the encodings of new units."""
        groups: dict[int, list[str]] = {}
        spaced = []
        for unit in units:
            if unit.startswith(SPACE * 2) or unit == SPACE:
                spaced.append(unit)
            else:
                size = len(unit) if len(unit) <= 32 else 1 << (len(unit) - 1).bit_length()
                groups.setdefault(size, []).append(unit)
        for size, words in groups.items():
            step = max(1, CELLS // size)
            for i in range(0, len(words), step):
                self._add(words[i : i + step], *self._viterbi(words[i : i + step], size))
        for unit in spaced:
            word = unit.lstrip(SPACE)
            ids = self._viterbi([SPACE + word], len(word) + 1)[0].tolist()
            # The last space belongs to the word if a piece holds both.
            alone = ids[0] == self.table.spaces[1]
            ids = [*self._spaces(len(unit) - len(word) - (not alone)), *ids[alone:]]
            self._add([unit], np.array(ids, np.int32), np.array([len(ids)]))

    def _add(self, words: list[str], flat: np.ndarray, count: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.at), len(self.at) + len(words))))
        self.at = np.concatenate([self.at, len(self.flat) + np.cumsum(count) - count])
        self.count = np.concatenate([self.count, count])
        self.flat = np.concatenate([self.flat, flat.astype(np.int32)])

    def _spaces(self, run: int) -> list[int]:
        """A run of spaces in the longest pieces there are, from the left."""
        out = []
        for size in sorted(self.table.spaces, reverse=True):
            out += [self.table.spaces[size]] * (run // size)
            run %= size
        return out

    def _viterbi(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        table, chars = self.table, codes(words, size)
        keys = prefix_keys(chars)
        last = np.full((len(words), size + 1), -1, np.int64)  # piece that ends here; -1: bytes of one character
        step = np.ones((len(words), size + 1), np.int64)
        lengths = np.array(table.lengths)
        for end in range(1, size + 1):
            fits = lengths[lengths <= end]
            piece = table.find((keys[:, end, None] - keys[:, end - fits] * table.powers[fits]).ravel())
            at = np.flatnonzero(piece >= 0)
            piece, rows, length = piece[at], at // len(fits), fits[at % len(fits)]
            before = last[rows, end - length]
            joined = table.made[piece]
            inner = np.flatnonzero(joined & (before >= 0))
            joined[inner] = self._apart(before[inner], piece[inner])
            last[rows[joined], end], step[rows[joined], end] = piece[joined], length[joined]
        return self._trace(chars, np.array([len(w) for w in words]), last, step)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`PieceTable.apart`, which recent pairs need not ask again."""
        pair = (left << 20) | right
        slot = (pair * 0x9E3779B1 >> 12) & (len(self.pairs) - 1)
        new = np.flatnonzero(self.pairs[slot] >> 1 != pair)
        good = (self.pairs[slot] & 1).astype(bool)
        good[new] = self.table.apart(left[new], right[new])
        self.pairs[slot[new]] = (pair[new] << 1) | good[new]
        return good

    def _trace(self, chars: np.ndarray, end: np.ndarray, last: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the backpointers of all words at once, from their ends."""
        columns, rows = [], np.arange(len(end))
        while end.any():
            piece = last[rows, end]
            # A character without a piece is noted as its negative code point, less one.
            ids = np.where(piece >= 0, self.table.ids[piece], -1 - chars[rows, end - 1].astype(np.int64))
            columns.append(np.where(end > 0, ids, MISSING))
            end = np.where(end > 0, end - step[rows, end], 0)
        table = np.stack(columns[::-1], axis=1)
        used = table != MISSING
        flat, count = table[used], used.sum(axis=1)
        if (flat < 0).any():
            rare = [chr(-1 - c).encode() for c in flat[flat < 0].tolist()]
            width = np.ones(len(flat), np.int64)
            width[flat < 0] = [len(b) for b in rare]
            count = np.add.reduceat(width, np.cumsum(count) - count)
            flat = np.repeat(flat, width)
            flat[flat < 0] = [self.table.byte_ids[b] for b in b"".join(rare)]
        return flat, count

    def decode(self, rows: list[np.ndarray | None]) -> list[str | None]:
        """Texts of the ids. The space that encoding puts before a text is taken off again."""
        text = lambda ids: self.bytes[runs(self.start[ids], self.size[ids])].tobytes().decode("utf-8", "replace")
        return [None if ids is None else text(ids)[1:] for ids in rows]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Every text as piece ids, and the text that they decode to.

    Reads ``doc_id`` and ``text``, whole however long; other columns are ignored. Returns
    ``doc_id, n_pieces, piece_ids, decoded``. An empty text has no pieces; NULL gives NULL. A
    text decodes to itself, but for the character U+2581, which the format uses for spaces.
    ``model_file`` is read where the session runs; tasks get its table.
    """
    table = PieceTable(model_file)
    codecs = []  # one for each task, so that its words stay known

    def encode(columns):
        if not codecs:
            codecs.append(PieceCodec(table))
        ids = codecs[0].encode(columns["text"])
        return {
            "doc_id": columns["doc_id"], "n_pieces": [None if x is None else len(x) for x in ids],
            "piece_ids": id_list(ids, pa.int32()), "decoded": codecs[0].decode(ids),
        }

    schema = "doc_id bigint, n_pieces bigint, piece_ids array<int>, decoded string"
    return map_batches(docs.select("doc_id", "text"), encode, schema, rows=200)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` as pieces of the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, data_dir, "documents"), model_file)
