from collections import defaultdict

import pytest

from ledgerflow.llm.mixing import mix_sources, mixed_documents
from tests.llm.rows import documents, odd_rows, with_clashes


def targets_by_hand(sizes, weights=(1, 2, 3), most=3):
    """Share the total by weight; fix sources above their limit and share again until none is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        level = (total - sum(full.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s] + 1e-9]
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= {s: most * sizes[s] for s in over}


def check_mix(rows):
    sizes, taken, targets, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken == r.epochs * r.size and r.taken <= 3 * r.size
    for s, want in targets_by_hand(sizes).items():
        assert targets[s] == pytest.approx(want)
        assert abs(taken[s] - want) <= largest[s] / 2 + 1e-6


def test_sources_meet_their_targets(spark, sf01):
    rows = mix_sources(spark.read.parquet(f"{sf01}/documents.parquet")).collect()
    assert len(rows) == 1000
    check_mix(rows)


def test_small_sources_stop_at_three_epochs(spark):
    rows = [(i, "w " * (1 + i % 7), "big") for i in range(300)] + [(1000 + i, "x y", f"small{i}") for i in range(5)]
    check_mix(mix_sources(documents(spark, rows)).collect())


def test_whole_epochs_come_before_samples(spark):
    rows = [(i, "one two three", "b") for i in range(10)] + [(100 + i, "w " * 10, "a") for i in range(12)]
    epochs = [r.epochs for r in mix_sources(documents(spark, rows)).collect() if r.source == "b"]
    assert max(epochs) - min(epochs) <= 1


def test_odd_rows_and_clashing_columns(spark):
    plain = mix_sources(documents(spark, odd_rows())).collect()
    extra = mix_sources(with_clashes(documents(spark, odd_rows()))).collect()
    assert len(plain) == len(odd_rows())
    assert sorted(map(str, plain)) == sorted(map(str, extra))
    check_mix(plain)


def test_better_documents_are_taken_more_often(spark):
    good = [(i, "plain words only here", "a") for i in range(400)]
    poor = [(1000 + i, "## %% && **", "a") for i in range(400)]
    other = [(5000 + i, "w " * 8, "b") for i in range(400)]
    rows = mix_sources(documents(spark, good + poor + other)).where("source = 'a'").collect()
    share = lambda keep: sum(r.epochs > 0 for r in rows if keep(r.doc_id)) / 400
    assert share(lambda i: i < 1000) > 2 * share(lambda i: i >= 1000)


def test_empty_table(spark):
    assert mix_sources(documents(spark, [])).collect() == []


def test_reruns_agree(spark, sf001):
    runs = [sorted(map(tuple, mixed_documents(spark, sf001).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
