"""Property tests of the order-dependent operators under arbitrary partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.ordered import forward_fill, positions, sorted_positions

values = st.one_of(st.none(), st.sampled_from(["a", "b", "  ", "ü,\"x\""]))
rows = st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), values, values), min_size=1, max_size=60)


def _sequential_fill(data):
    out, last = [], {}
    for i, (g, a, b) in enumerate(data):
        la, lb = last.get(g, (None, None))
        a = a if a is not None else la
        b = b if b is not None else lb
        last[g] = (a, b)
        out.append((g, i * 7 + 3, a, b))
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(rows, st.integers(1, 9), st.integers(1, 5))
def test_forward_fill_equals_sequential_pass(spark, data, block, parts):
    df = spark.createDataFrame([(g, i * 7 + 3, a, b) for i, (g, a, b) in enumerate(data)],
                               "g string, o long, a string, b string").repartition(parts)
    got = sorted(tuple(r) for r in forward_fill(df, ["a", "b"], "o", groups=["g"], rows_per_block=block)
                 .select("g", "o", "a", "b").collect())
    assert got == _sequential_fill(data)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-10**12, 10**12), min_size=1, max_size=80, unique=True), st.integers(1, 7))
def test_positions_rank_any_order_values(spark, vals, block):
    df = spark.createDataFrame([(v,) for v in vals], "o long").repartition(3)
    got = {r.o: r.pos for r in positions(df, "o", "pos", rows_per_block=block).collect()}
    assert got == {v: i for i, v in enumerate(sorted(vals))}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 50)), min_size=1, max_size=60))
def test_sorted_positions_are_dense(spark, data):
    df = spark.createDataFrame(data, "s string, n int")
    got = sorted((r.pos, r.s, r.n) for r in sorted_positions(df, ["s", "n"], "pos").collect())
    assert [p for p, _, _ in got] == list(range(len(data)))
    assert [(s, n) for _, s, n in got] == sorted(data)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 30)), min_size=1, max_size=50, unique=True))
def test_next_in_group_matches_sorted_successor(spark, data):
    from ledgerflow.operators.ordered import next_in_group
    df = spark.createDataFrame(data, "k long, t long").repartition(4)
    got = sorted((r.k, r.t, r.nxt) for r in next_in_group(df, "k", ["t"], "t", "nxt").collect())
    want = []
    for k in {k for k, _ in data}:
        ts = sorted(t for kk, t in data if kk == k)
        want += [(k, t, ts[i + 1] if i + 1 < len(ts) else None) for i, t in enumerate(ts)]
    assert got == sorted(want)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 30)), min_size=1, max_size=50, unique=True))
def test_previous_in_group_matches_sorted_predecessor(spark, data):
    from ledgerflow.operators.ordered import previous_in_group
    df = spark.createDataFrame(data, "k long, t long").repartition(4)
    got = sorted((r.k, r.t, r.prv) for r in previous_in_group(df, "k", ["t"], "t", "prv").collect())
    want = []
    for k in {k for k, _ in data}:
        ts = sorted(t for kk, t in data if kk == k)
        want += [(k, t, ts[i - 1] if i > 0 else None) for i, t in enumerate(ts)]
    assert got == sorted(want)


def test_null_group_is_a_group(spark):
    # Made-up rows: the group value NULL must be filled and numbered like any other group.
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, None), ("g", 3, None), ("g", 4, "b"), ("g", 5, None)],
                               "g string, o long, v string")
    filled = sorted((r.o, r.v) for r in forward_fill(df, ["v"], "o", groups=["g"], rows_per_block=1).collect())
    assert filled == [(1, "a"), (2, "a"), (3, None), (4, "b"), (5, "b")]
    numbered = sorted((r.o, r.p) for r in positions(df, "o", "p", groups=["g"], rows_per_block=2).collect())
    assert numbered == [(1, 0), (2, 1), (3, 0), (4, 1), (5, 2)]


@settings(max_examples=10, deadline=None)
@given(rows, st.integers(1, 9))
def test_fill_with_index_matches_separate_passes(spark, data, block):
    df = spark.createDataFrame([(g, i * 7 + 3, a, b) for i, (g, a, b) in enumerate(data)],
                               "g string, o long, a string, b string").repartition(3)
    got = sorted(tuple(r) for r in forward_fill(df, ["a", "b"], "o", groups=["g"], rows_per_block=block,
                                                index_as="ix").select("g", "o", "a", "b", "ix").collect())
    keys = [(g, i * 7 + 3) for i, (g, _, _) in enumerate(data)]
    ranks = {(g, o): sum(1 for gg, oo in keys if gg == g and oo < o) for g, o in keys}
    want = sorted((g, o, a, b, ranks[(g, o)]) for g, o, a, b in _sequential_fill(data))
    assert got == want


def test_fill_within_segments(spark):
    from ledgerflow.operators.ordered import forward_fill_within
    # Made-up rows: two segments started by 'k'; row 1 comes before any segment.
    rows = [(1, None, "x"), (2, "A", None), (3, None, None), (4, None, "y"), (5, "B", None), (6, None, None)]
    df = spark.createDataFrame(rows, "o long, k string, v string")
    got = sorted(tuple(r) for r in forward_fill_within(df, ["k", "v"], "o", "k", rows_per_block=2)
                 .select("o", "k", "v", "_segment_start").collect())
    assert got == [(1, None, "x", None), (2, "A", None, 2), (3, "A", None, 2), (4, "A", "y", 2),
                   (5, "B", None, 5), (6, "B", None, 5)]
