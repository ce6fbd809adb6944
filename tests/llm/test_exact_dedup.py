import hashlib
from collections import defaultdict

from ledgerflow.llm.exact_dedup import exact_duplicates, frequent_digests
from tests.llm.rows import documents, odd_rows, with_clashes


def by_hand(rows):
    groups = defaultdict(list)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").translate(lower).encode()).hexdigest()].append(doc_id)
    out = []
    for digest, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(out, key=str)


def test_odd_rows(spark):
    df = documents(spark, odd_rows())
    want = by_hand([(r[0], r[1]) for r in odd_rows()])
    assert sorted(map(tuple, exact_duplicates(df).collect()), key=str) == want
    assert sorted(map(tuple, exact_duplicates(with_clashes(df)).collect()), key=str) == want


def test_frequent_and_rare_texts_agree(spark):
    rows = [(i, "Copied Text" if i % 3 == 0 else f"text {i // 2}", "a") for i in range(3000)]
    got = exact_duplicates(documents(spark, rows), support=0.01).collect()
    assert sorted(map(tuple, got), key=str) == by_hand([(r[0], r[1]) for r in rows])


def test_frequent_digests_are_found_by_value(spark):
    # Twice as frequent as asked for, among texts that occur once.
    digests = spark.range(50_000).selectExpr("unhex(sha2(string(if(id % 500 = 0, -1, id)), 256)) AS digest").repartition(7)
    found = frequent_digests(digests, 0.001).collect()
    assert spark.sql("SELECT unhex(sha2('-1', 256))").first()[0] in [r.digest for r in found] and len(found) <= 1000
    assert len({bytes(r.digest) for r in found}) == len(found)


def test_supplied_documents(spark, sf01):
    df = spark.read.parquet(f"{sf01}/documents.parquet")
    want = by_hand([tuple(r) for r in df.select("doc_id", "text").collect()])
    assert sorted(map(tuple, exact_duplicates(df).collect()), key=str) == want


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
