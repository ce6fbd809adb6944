import re

import pytest

from ledgerflow.operators.graph import connected_components
from ledgerflow.plans import watchlist as wl
from tests.oracle import check_against_sql, duck

CASES = [
    (wl.fill_sparse_records, wl.FILL_SPARSE_RECORDS_SQL),
    (wl.fill_sparse_by_record, wl.FILL_SPARSE_BY_RECORD_SQL),
    (wl.sparse_record_rollup, wl.SPARSE_RECORD_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_fill_with_small_blocks_matches(spark, sf01):
    lines = wl._records(spark, sf01)
    from ledgerflow.operators.ordered import forward_fill
    got = forward_fill(lines, wl.FIELDS, "line_no", groups=["src_file"], rows_per_block=5)
    check_against_sql(got.select("src_file", "line_no", *wl.FIELDS), sf01,
                      wl.FILL_SPARSE_RECORDS_SQL.replace(
                          "row_number() OVER (PARTITION BY src_file ORDER BY line_no) - 1 AS row_index, ", ""))


def _brute_groups(con):
    rows = con.execute(wl._RECORD_START_SQL + " ORDER BY src_file, line_no").fetchall()
    cols = [d[0] for d in con.description]
    ids, links, current = set(), [], {}
    for r in rows:
        d = dict(zip(cols, r))
        if d["rec_start"] is None:
            continue
        if d["c0"] is not None:
            current[d["src_file"]] = d["c0"]
        rid = current[d["src_file"]]
        ids.add(rid)
        m = re.fullmatch(r"related to ([0-9]+)", d["c5"] or "")
        if m:
            links.append((rid, m.group(1)))
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        if b in ids:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    comps = {}
    for i in ids:
        comps.setdefault(find(i), []).append(i)
    out = {}
    for members in comps.values():
        g = min(members, key=int)
        for m in members:
            out[m] = (g, len(members))
    return out


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_related_groups_match_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.record_id: (r.group_id, r.group_size) for r in wl.related_record_groups(spark, data_dir).collect()}
    assert got == _brute_groups(duck(data_dir))


def test_components_on_a_long_chain(spark):
    n = 200
    nodes = spark.range(n).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([(i + 1, i) for i in range(n - 1) if i != 99], "src long, dst long")
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert all(labels[i] == (0 if i < 100 else 100) for i in range(n))


def test_rounds_of_components_know_the_size_of_their_links(spark, monkeypatch):
    """Sizes estimated from one round's estimates for the next get ever longer numbers, and planning ever slower."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)], "src long, dst long")
    sizes, is_empty = [], type(edges).isEmpty

    def sized(links):
        sizes.append(links._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        return is_empty(links)

    monkeypatch.setattr(type(edges), "isEmpty", sized)
    assert {r.label for r in connected_components(None, edges).collect()} == {0}
    assert len(sizes) > 3 and max(sizes) < 1 << 20, sizes
