import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.plans import feed as fd
from tests.oracle import check_against_sql, duck

CASES = [
    (fd.load_trade_feed, fd.LOAD_TRADE_FEED_SQL),
    (fd.late_feed_messages, fd.LATE_FEED_MESSAGES_SQL),
    (fd.feed_vs_files_reconcile, fd.FEED_VS_FILES_RECONCILE_SQL),
    (fd.feed_resends, fd.FEED_RESENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _walk(obj, prefix, out):
    for k, v in obj.items():
        out[(prefix + k, _kind(v))] += 1
        if isinstance(v, dict):
            _walk(v, prefix + k + ".", out)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_discovered_attributes_match_python_walk(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = Counter()
    for (line,) in duck(data_dir).execute("select line from trade_feed").fetchall():
        try:
            obj = json.loads(line) if line is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            _walk(obj, "", want)
    got = {(r.attribute, r.json_type): r.items for r in fd.discover_item_attributes(spark, data_dir).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_latency_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(fd.feed_latency_by_channel(spark, data_dir), data_dir, fd.FEED_LATENCY_BY_CHANNEL_SQL)


def test_resends_by_brute_force(spark, tmp_path):
    import datetime as dt
    # Made-up feed: one message resent many times across days and channels, one resent
    # into a NULL channel, heartbeats and an empty line that do not count.
    msg_a = '{"guid": "a", "trade_amount": " 5"}'
    msg_b = '{"guid": "b", "trade_amount": 7}'
    day = dt.datetime(2021, 4, 1, 9, 0)
    rows = [(i, msg_a, "fix" if i % 3 else "api", day + dt.timedelta(hours=7 * i)) for i in range(1, 16)]
    rows += [(20, msg_b, "api", day), (21, msg_b, None, day), (22, "heartbeat", "fix", day),
             (23, "heartbeat", "fix", day), (24, "", None, day), (25, None, "batch", day)]
    spark.createDataFrame(rows, "feed_id bigint, line string, channel string, arrived_at timestamp_ntz").write.parquet(
        str(tmp_path / "trade_feed.parquet"))
    parsed = [r for r in rows if r[1] in (msg_a, msg_b)]
    first = {}
    for fid, line, _, _ in sorted(parsed):
        first.setdefault(line, fid)
    want = {}
    for fid, line, channel, at in parsed:
        t = want.setdefault((channel, dt.datetime(at.year, at.month, at.day)), [0, 0, 0])
        t[0] += 1
        t[1 if first[line] == fid else 2] += 1
    got = {(r.channel, r.arrival_day): [r.messages, r.originals, r.resent]
           for r in fd.feed_resends(spark, str(tmp_path)).collect()}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(['{"guid": "a"}', '{"guid": "b", "x": 1}', '{"guid":"a"}', "heartbeat", ""]),
                          st.sampled_from(["fix", "api", None]), st.integers(0, 70)), min_size=1, max_size=40))
def test_resends_match_a_plain_pass(spark, data):
    import datetime as dt
    from ledgerflow.session import run_folder
    # Made-up feed: a few message texts repeated over channels and days; heartbeats and
    # empty lines do not parse and are not counted.
    start = dt.datetime(2021, 4, 1)
    rows = [(i + 1, line, ch, start + dt.timedelta(hours=h)) for i, (line, ch, h) in enumerate(data)]
    folder = run_folder(spark, "resends_property")
    spark.createDataFrame(rows, "feed_id bigint, line string, channel string, arrived_at timestamp_ntz").repartition(
        3).write.parquet(f"{folder}/trade_feed.parquet")
    seen, want = set(), {}
    for fid, line, ch, at in rows:
        if not line.startswith("{"):
            continue
        t = want.setdefault((ch, dt.datetime(at.year, at.month, at.day)), [0, 0, 0])
        t[0] += 1
        t[2 if line in seen else 1] += 1
        seen.add(line)
    got = {(r.channel, r.arrival_day): [r.messages, r.originals, r.resent]
           for r in fd.feed_resends(spark, folder).collect()}
    assert got == want
