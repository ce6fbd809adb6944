import random

from pyspark.sql import functions as F

from ledgerflow.operators.ordered import forward_fill, positions, positions_across, rows_at_positions, with_blocks


def rows(spark, values):
    """One row per (group, order) pair; every seventh has a value."""
    found = [(g, n, f"v{i}" if i % 7 == 0 else None) for i, (g, n) in enumerate(values)]
    random.Random(1).shuffle(found)
    return spark.createDataFrame(found, "g string, n bigint, v string")


def largest_block(df):
    return with_blocks(df, "n", 100).groupBy("_block").count().agg(F.max("count")).first()[0]


def test_far_off_values_and_gaps_leave_blocks_small(spark):
    far = rows(spark, [("a", i) for i in range(2000)] + [("a", 1 << 62), ("a", -(1 << 62))])
    gaps = rows(spark, [("a", i**5) for i in range(2000)])
    files = rows(spark, [(f"f{f}", i) for f in range(20) for i in range(5)] + [("long", i) for i in range(2000)])
    assert max(map(largest_block, (far, gaps, files))) <= 200
    for df in (far, gaps):
        want = {n: i for i, n in enumerate(sorted(r.n for r in df.collect()))}
        assert {r.n: r.p for r in positions(df, "n", "p", rows_per_block=100).collect()} == want
        got = rows_at_positions(df, "n", [0, 150, 1999, 5000], rows_per_block=100).collect()
        assert {r.position: want[r.n] for r in got} == {p: p for p in (0, 150, 1999)}


def test_fill_matches_one_pass(spark):
    df = rows(spark, [(f"f{f}", i * (f + 1)) for f in range(3) for i in range(900)])
    want, last = {}, {}
    for r in sorted(df.collect()):
        last[r.g] = r.v or last.get(r.g)
        want[r.g, r.n] = last[r.g]
    got = forward_fill(df, ["v"], "n", ["g"], rows_per_block=100).collect()
    assert {(r.g, r.n): r.v for r in got} == want


def test_numbering_across_groups_needs_no_global_sort(spark):
    df = rows(spark, [(f"f{f}", i * i) for f in range(5) for i in range(0, 300 * (f + 1), 3)] + [(None, 4), (None, 4), ("f1", 9)])
    numbered = positions_across(df, "g", "n", rows_per_block=100)
    got = sorted((r.pos, (r.g is not None, r.g or "", r.n)) for r in numbered.collect())
    assert [p for p, _ in got] == list(range(df.count())) and [k for _, k in got] == sorted(k for _, k in got)
    assert "rangepartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_no_rows(spark):
    df = rows(spark, [])
    assert positions(df, "n").collect() == positions_across(df, "g", "n").collect() == rows_at_positions(df, "n", [0]).collect() == []
