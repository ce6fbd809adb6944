import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ledgerflow.llm.divergence import skyband, source_divergence
from tests.llm.rows import documents, odd_rows, with_clashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, min_docs, top):
    """All shares of all terms, in plain integers. Rows are (text, lang, source)."""
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    out = []
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in found_in[lang].items() if n >= min_docs]
        sources = sorted(s for at, s in counts if at == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        q, p = shares(whole), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out += [(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])]
    return sorted(out)


def check(df, min_docs, top):
    rows = [tuple(r) for r in df.select("text", "lang", "source").collect()]
    got = source_divergence(df, min_docs, top).collect()
    assert sorted(map(tuple, got)) == by_hand(rows, min_docs, top)
    return got


def test_odd_rows(spark):
    df = documents(spark, odd_rows() + [(50, "Einzig", "a", None), (51, "allein", "z", "de"), (52, "", "y", "de")])
    for rows in (df, with_clashes(df)):
        check(rows, 1, 3)
        check(rows, 2, 50)


def test_many_terms_of_equal_counts(spark):
    draw = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyzéß" for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(i, " ".join(draw.choice(words, 60)), f"s{draw.integers(4)}", "en" if i % 3 else "de") for i in range(300)]
    assert check(documents(spark, rows), 5, 10)


def test_skyband_holds_the_best_terms_of_every_ranking():
    draw = np.random.default_rng(1)
    n, lang_n = draw.integers(1, 40, 900), draw.integers(40, 90, 900)
    names = [f"t{i:04}".encode() for i in draw.permutation(900)]
    rows = pa.table({"n": n, "lang_n": lang_n, "term": names})
    kept = set(skyband(rows, 7)["term"].to_pylist())
    beaten = [sum(n[j] >= n[i] and lang_n[j] <= lang_n[i] and names[j] < names[i] for j in range(900)) for i in range(900)]
    assert kept == {name for name, by in zip(names, beaten) if by < 7}


def test_supplied_documents(spark, sf01):
    assert check(spark.read.parquet(f"{sf01}/documents.parquet"), 30, 50)


def test_empty_table(spark):
    assert source_divergence(documents(spark, [])).collect() == []
