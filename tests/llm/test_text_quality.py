import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import text_quality
from tests.llm.rows import documents, odd_rows, with_clashes

LABELS = "doc_id bigint, quality int"


def corpus(spark, n=300):
    """Made-up texts: plain sentences (label 1), the same with signs after each word or one word repeated (label 0)."""
    draw = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(n):
        words = draw.choice(["the", "cat", "sat", "on", "a", "mat", "and", "ran", "home", f"x{i}"], 40)
        text = [" ".join(words) + ".", " ".join(f"{w}$$$" for w in words), " ".join([words[0]] * 40)][i % 3]
        rows.append((i, text, "a"))
        labels.append((i, int(i % 3 == 0)))
    return documents(spark, rows), spark.createDataFrame(labels, LABELS)


def test_learns_what_the_labels_mark(spark):
    docs, labels = corpus(spark)
    model = text_quality.train(docs, labels, F.col("doc_id") < 200)
    got = {r.doc_id: r for r in text_quality.text_quality(docs, model).collect()}
    assert all(got[i].predicted == (i % 3 == 0) for i in range(200, 300))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())


def test_reruns_agree_and_columns_do_not_matter(spark):
    docs, labels = corpus(spark, 60)
    scores = lambda d: sorted(map(tuple, text_quality.text_quality(d, text_quality.train(d, labels, F.lit(True))).collect()))
    assert scores(docs) == scores(with_clashes(docs).withColumn("label", F.lit("x")).repartition(5))


def test_odd_rows_and_labels(spark):
    docs = documents(spark, odd_rows())
    labels = spark.createDataFrame([(1, 1), (4, 1), (4, 0), (7, None), (None, 1), (5, 3), (99, 0), (6, 0)], LABELS)
    got = text_quality.text_quality(docs, text_quality.train(docs, labels, F.lit(True))).collect()
    assert len(got) == len(odd_rows())
    assert {r.score for r in got if r.doc_id in (1, 2, 3)} == {0.0}
    assert all(r.score > 0 for r in got if r.doc_id in (4, 5, 7, 8, 10))


def test_words_are_counted_over_the_whole_text():
    text = "one, two " * 100_000
    word, row = (np.concatenate(part) for part in zip(*text_quality.blocks(["a b", None, text])))
    # A block may end inside a word, which then counts as two.
    assert 300_000 <= (row == 2).sum() <= 300_002 and (row == 0).sum() == 2 and (row == 1).sum() == 0


def test_word_vectors_against_a_plain_count(spark):
    texts = ["a b c", "b a", "solo", None, "", "c c c c"]
    places, signs = text_quality.random_vectors()
    number = lambda w: int(text_quality.words([w], [0])[0][0])
    want = np.zeros((1 << text_quality.BITS, text_quality.SIZE))
    for text in texts:
        found = (text or "").split()
        for one, other in [*zip(found, found[1:]), *zip(found[1:], found)]:
            want[number(one), places[number(other)]] += signs
    want /= np.maximum(np.linalg.norm(want, axis=1, keepdims=True), 1)
    got = text_quality.word_vectors(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    assert np.allclose(got, want, atol=1e-6)


def test_held_out_accuracy(spark, sf01):
    got = text_quality.document_text_quality(spark, sf01).where("held_out")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = got.join(labels, "doc_id").select("score", "quality").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([a > b for a in good for b in bad]) >= 0.95
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) >= 0.95


def test_without_labels_or_documents(spark):
    docs, labels = documents(spark, [(1, "some text", "a")]), spark.createDataFrame([], LABELS)
    model = text_quality.train(docs, labels, F.lit(True))
    assert [r.score for r in text_quality.text_quality(docs, model).collect()] == [0.5]
    assert text_quality.text_quality(documents(spark, []), model).collect() == []
    assert text_quality.train(documents(spark, []), labels, F.lit(True)).temperature == 1.0
