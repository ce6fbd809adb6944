import pytest

from ledgerflow.plans import trade_reports as tr
from tests.oracle import check_against_sql, duck, rows_of_spark

CASES = [
    (tr.trader_totals, tr.TRADER_TOTALS_SQL),
    (tr.global_trade_totals, tr.GLOBAL_TRADE_TOTALS_SQL),
    (tr.daily_ccy_volume, tr.DAILY_CCY_VOLUME_SQL),
    (tr.trader_ccy_rollup, tr.TRADER_CCY_ROLLUP_SQL),
    (tr.ccy_month_pivot, tr.CCY_MONTH_PIVOT_SQL),
    (tr.top_traders_per_ccy, tr.TOP_TRADERS_PER_CCY_SQL),
    (tr.trader_running_total, tr.TRADER_RUNNING_TOTAL_SQL),
    (tr.trade_amount_outliers, tr.TRADE_AMOUNT_OUTLIERS_SQL),
    (tr.trades_by_region, tr.TRADES_BY_REGION_SQL),
    (tr.trade_reports, tr.TRADE_REPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql, rel=1e-7)


def test_mapping_types(spark, sf001):
    df = tr.trader_totals(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "decimal(28,2)"]


def test_approx_distinct_within_five_percent(spark, sf01):
    got = dict((r[0], r[1]) for r in rows_of_spark(tr.approx_distinct_cpty(spark, sf01)))
    want = dict(duck(sf01).execute(tr.APPROX_DISTINCT_CPTY_SQL).fetchall())
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_rank_tolerance(spark, sf01):
    con = duck(sf01)
    got = tr.approx_amount_quantiles(spark, sf01).collect()
    import math
    for r in got:
        ccy_filter = "trade_ccy IS NULL" if r.ccy is None else "trade_ccy = ?"
        args = [] if r.ccy is None else [r.ccy]
        from ledgerflow.plans.trade_sql import MAPPED_TRADE_ROWS_SQL
        amounts = [float(x[0]) for x in con.execute(
            f"WITH m AS ({MAPPED_TRADE_ROWS_SQL}) SELECT trade_amount FROM m "
            f"WHERE trade_amount IS NOT NULL AND {ccy_filter} ORDER BY 1", args).fetchall()]
        n = len(amounts)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_limit_breaches_match_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(tr.trader_limit_breaches(spark, data_dir), data_dir, tr.TRADER_LIMIT_BREACHES_SQL)


def test_running_total_small_blocks(spark):
    from ledgerflow.operators.ordered import running_total
    # Made-up rows: one large group spread over many blocks and a small one.
    rows = [("a", i, float(i % 7)) for i in range(200)] + [("b", i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, o long, v double").repartition(3)
    got = {(r.g, r.o): r.t for r in running_total(df, "v", ["o"], ["g"], "t", rows_per_block=16).collect()}
    acc = {}
    for g, o, v in sorted(rows):
        acc[g] = acc.get(g, 0.0) + v
        assert got[(g, o)] == acc[g]
