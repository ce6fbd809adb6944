import random
import re
from collections import Counter, defaultdict

from ledgerflow.llm import near_dedup
from ledgerflow.llm.near_dedup import near_duplicates
from tests.llm.rows import documents, odd_rows, with_clashes


def by_hand(rows, percent):
    """Components over all pairs that share a shingle."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label, holders = {i: i for i in sets}, defaultdict(list)
    for i, shingles in sorted(sets.items()):
        for j, both in Counter(j for s in shingles for j in holders[s]).items():
            if 100 * both >= percent * (len(shingles) + len(sets[j]) - both) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
        for s in shingles:
            holders[s].append(i)
    return sorted((i, len(sets[i]), label[i], label[i] == i) for i in sets)


def result(df, percent):
    return sorted(map(tuple, near_duplicates(df, percent).select("doc_id", "n_shingles", "component_id", "kept").collect()))


def copies(count, seed=2):
    """A text and copies of it with some words changed, made up for the test."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    return [(i, " ".join(w if rng.random() > 0.006 * (i % 4) else "changed" for w in base), "a") for i in range(count)]


def test_supplied_documents(spark, sf01):
    df = spark.read.parquet(f"{sf01}/documents.parquet")
    assert result(df, 85) == by_hand([tuple(r) for r in df.select("doc_id", "text").collect()], 85)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)
    rows = copies(90)
    assert result(documents(spark, rows), 80) == by_hand([r[:2] for r in rows], 80)


def test_odd_rows(spark):
    rows = [r for r in odd_rows() if r[0] is not None]
    want = by_hand([r[:2] for r in rows], 80)
    assert sorted(set(result(with_clashes(documents(spark, rows)), 80))) == want
    assert near_duplicates(documents(spark, odd_rows())).count() == len(odd_rows())
    assert near_duplicates(documents(spark, [])).collect() == []
