import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.plans import trade_quality as tq
from tests.oracle import check_against_sql, duck, rows_of_spark

CASES = [
    (tq.clean_trade_columns, tq.CLEAN_TRADE_COLUMNS_SQL),
    (tq.dedupe_trades, tq.DEDUPE_TRADES_SQL),
    (tq.trade_corrections, tq.TRADE_CORRECTIONS_SQL),
    (tq.quarantine_bad_trades, tq.QUARANTINE_BAD_TRADES_SQL),
    (tq.file_quality_report, tq.FILE_QUALITY_REPORT_SQL),
    (tq.conform_trades_to_ddl, tq.CONFORM_TRADES_TO_DDL_SQL),
    (tq.list_partition_routing, tq.LIST_PARTITION_ROUTING_SQL),
    (tq.stamp_load_time, tq.STAMP_LOAD_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_dedupe_versions_sum_to_lines(spark, sf01):
    df = tq.dedupe_trades(spark, sf01)
    total = df.agg({"versions": "sum"}).first()[0]
    assert total == duck(sf01).execute("select count(*) from trade_rows").fetchone()[0]


def test_sample_is_repeatable_and_sized(spark, sf01):
    a = rows_of_spark(tq.sampled_trades(spark, sf01))
    b = rows_of_spark(tq.sampled_trades(spark, sf01).repartition(7))
    assert a == b
    n = duck(sf01).execute("select count(*) from trade_rows").fetchone()[0]
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    lines = set(rows_of_spark(tq._lines(spark, sf01)))
    assert all(r in lines for r in a)


def test_sample_keeps_copies_together(spark):
    # Made-up rows: two identical lines and one other line.
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    for seed in range(40):
        kept = [tuple(r) for r in tq.sample_by_content(df, 0.5, seed).collect()]
        assert kept.count(("a", 1)) in (0, 2)


def test_preview_first_twenty(spark, odd):
    got = tq.preview_rows(spark, odd).orderBy("pos").collect()
    want = duck(odd).execute(
        "select guid, trade_type, amount, ccy, trade_date, trader_id, cpty_id from trade_rows "
        "order by landed_at, src_file, line_no limit 20").fetchall()
    names = ["guid", "trade_type", "amount", "ccy", "trade_date", "trader_id", "cpty_id"]
    assert [r.pos for r in got] == list(range(1, len(want) + 1))
    for r, w in zip(got, want):
        expected = json.dumps({k: v for k, v in zip(names, w) if v is not None},
                              separators=(",", ":"), ensure_ascii=False)
        assert json.loads(r.record) == json.loads(expected)


def test_repartition_report_is_balanced(spark, sf01):
    rows = tq.repartition_report(spark, sf01).collect()
    n = duck(sf01).execute("select count(*) from trade_rows").fetchone()[0]
    assert sorted(r.partition_id for r in rows) == list(range(6))
    sizes = [r.rows for r in rows]
    assert sum(sizes) == n
    inputs = tq._lines(spark, sf01).rdd.getNumPartitions()
    assert max(sizes) - min(sizes) <= 0.01 * n + inputs


def test_strict_list_partitions_refuse_unlisted(spark):
    from ledgerflow.session import run_folder
    # Made-up rows: one listed and one unlisted currency.
    df = spark.createDataFrame([("DKK", 1), ("usd", 2)], "ccy string, n int")
    with pytest.raises(ValueError):
        tq.write_list_partitions(df, "ccy", ["DKK", "USD"], run_folder(spark, "strict_parts"), strict=True)
    out = run_folder(spark, "lenient_parts")
    tq.write_list_partitions(df, "ccy", ["DKK", "USD"], out)
    assert sorted((r.n, r.part) for r in spark.read.parquet(out).collect()) == [(1, "DKK"), (2, None)]


def test_corrections_by_brute_force(spark, tmp_path):
    import datetime as dt
    # Made-up trade lines: guid "a" is resent often and corrected twice, "b" loses its
    # amount, "c" is only copied, and a line without a guid is not a trade.
    day = dt.datetime(2021, 3, 1)
    lines = [("a", " 100", f"f{i:02d}.csv", 2, day + dt.timedelta(days=i)) for i in range(12)]
    lines += [("a", " 250.50", "f20.csv", 2, day + dt.timedelta(days=20)),
              ("a", "100 ", "f21.csv", 3, day + dt.timedelta(days=21)),
              ("b", " 7", "g1.csv", 2, day), ("b", None, "g2.csv", 2, day + dt.timedelta(days=1)),
              ("c", " 5", "h1.csv", 2, day), ("c", " 5", "h1.csv", 2, day),
              (None, " 1", "h1.csv", 3, day), (None, " 2", "h2.csv", 3, day)]
    schema = "guid string, amount string, src_file string, line_no bigint, landed_at timestamp_ntz"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "trade_rows.parquet"))
    want = []
    for g in sorted({r[0] for r in lines if r[0] is not None}):
        mine = sorted((r for r in lines if r[0] == g), key=lambda r: (r[4], r[2], r[3]))
        texts = {r[1].strip(" ") if r[1] is not None else None for r in mine}
        if len(texts) < 2:
            continue
        first, last = mine[0], mine[-1]
        fa = first[1].strip(" ") if first[1] is not None else None
        la = last[1].strip(" ") if last[1] is not None else None
        change = float(la) - float(fa) if fa is not None and la is not None else None
        want.append((g, len(mine), len(texts), fa, la, change, first[4], last[4]))
    got = [(r.guid, r.deliveries, r.amount_versions, r.first_amount, r.latest_amount,
            float(r.amount_change) if r.amount_change is not None else None, r.first_landed_at, r.latest_landed_at)
           for r in tq.trade_corrections(spark, str(tmp_path)).orderBy("guid").collect()]
    assert got == want
    assert [g[0] for g in got] == ["a", "b"]


def _corrections_by_hand(lines):
    out = []
    for g in sorted({r[0] for r in lines if r[0] is not None}):
        mine = sorted((r for r in lines if r[0] == g), key=lambda r: (r[4], r[2], r[3]))
        texts = [r[1].strip(" ") if r[1] is not None else None for r in mine]
        if len(set(texts)) < 2:
            continue

        def number(t):
            return float(t) if t is not None and t.lstrip("-").replace(".", "", 1).isdigit() else None

        fa, la = number(texts[0]), number(texts[-1])
        out.append((g, len(mine), len(set(texts)), texts[0], texts[-1],
                    la - fa if fa is not None and la is not None else None, mine[0][4], mine[-1][4]))
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from([" 1", "1 ", " 2.50", " N/A", "", None]),
                          st.sampled_from(["f1.csv", "f2.csv"]), st.integers(0, 3)), min_size=1, max_size=40))
def test_corrections_match_a_plain_pass(spark, data):
    import datetime as dt
    from ledgerflow.session import run_folder
    # Made-up lines: few guids and amounts, so corrections, copies and NULLs are common.
    lines = [(g, a, f, i + 2, dt.datetime(2021, 1, 1) + dt.timedelta(days=d)) for i, (g, a, f, d) in enumerate(data)]
    folder = run_folder(spark, "corrections_property")
    spark.createDataFrame(
        lines, "guid string, amount string, src_file string, line_no bigint, landed_at timestamp_ntz"
    ).repartition(3).write.parquet(f"{folder}/trade_rows.parquet")
    got = [(r.guid, r.deliveries, r.amount_versions, r.first_amount, r.latest_amount,
            float(r.amount_change) if r.amount_change is not None else None, r.first_landed_at, r.latest_landed_at)
           for r in tq.trade_corrections(spark, folder).orderBy("guid").collect()]
    assert got == _corrections_by_hand(lines)
