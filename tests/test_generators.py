import math
import re

from pyspark.sql import functions as F

from ledgerflow.plans import generators as gen


def _share_ok(counts, n, expected):
    for value, p in expected.items():
        got = counts.get(value, 0) / n
        assert abs(got - p) <= 8 * math.sqrt(p * (1 - p) / n), (value, got, p)


def _end_weighted(k):
    return {v: (0.5 if v in (0, k) else 1.0) / k for v in range(k + 1)}


def test_trades_shares_and_ranges(spark):
    n = 200_000
    df = gen.generated_trades(spark, n, seed=7).cache()
    rows = df.groupBy("ccy").count().collect()
    _share_ok({r.ccy: r["count"] for r in rows}, n, {"EUR": 1 / 6, "DKK": 1 / 3, "GBP": 1 / 3, "USD": 1 / 6})
    traders = {int(r.trader_id): r["count"] for r in df.groupBy("trader_id").count().collect()}
    _share_ok(traders, n, _end_weighted(100))
    agg = df.agg(F.min(F.col("amount").cast("int")), F.max(F.col("amount").cast("int")),
                 F.max(F.col("cpty_id").cast("int")), F.min(F.col("cpty_id").cast("int"))).first()
    assert 0 <= agg[0] and agg[1] <= 1_000_000 and agg[2] <= 800 and agg[3] >= 0
    bad = df.where(F.call_function("try_to_date", F.col("trade_date"), F.lit("dd-MM-yyyy")).isNull()).count()
    # 31*13 day-month strings, end values half-weighted; non-dates: day 0, month 0, 30-31 Feb etc.
    p_bad = 0.0
    dw, mw = _end_weighted(30), _end_weighted(12)
    import datetime as dt
    for d, pd_ in dw.items():
        for m, pm in mw.items():
            try:
                dt.date(2021, m, d)
            except ValueError:
                p_bad += pd_ * pm
    _share_ok({"bad": bad}, n, {"bad": p_bad})
    assert df.where(~F.col("trade_date").rlike(r"^[0-9]{2}-[0-9]{2}-2021$")).count() == 0


def test_generation_is_repeatable_under_any_split(spark):
    a = gen.generated_trades(spark, 5000, seed=3, with_guid=True)
    b = gen.generated_trades(spark, 5000, seed=3, with_guid=True).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_guids_are_distinct_v4(spark):
    df = gen.generated_trades(spark, 100_000, seed=11, with_guid=True)
    guids = [r.guid for r in df.select("guid").collect()]
    assert len(set(guids)) == len(guids)
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(g) for g in guids)


def test_accounts_shares_and_collisions(spark):
    n = 200_000
    df = gen.generated_accounts(spark, n, seed=5).cache()
    _share_ok({r.ccy: r["count"] for r in df.groupBy("ccy").count().collect()}, n,
              {"EUR": 1 / 6, "DKK": 1 / 3, "GBP": 1 / 3, "USD": 1 / 6})
    pairs = df.groupBy("cpr").count().select(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    expected = 3.25e-9 * n * (n - 1) / 2
    assert abs(pairs - expected) <= 6 * math.sqrt(expected) + 5
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "string", "int", "string"]


def test_registered_generators_follow_table_size(spark, sf001):
    n = gen.read_table(spark, sf001, "trade_rows").count()
    assert gen.generate_trades(spark, sf001).count() == n
    assert gen.generate_trades_with_id(spark, sf001).columns[0] == "guid"
    assert gen.generate_accounts(spark, sf001).count() == gen.read_table(spark, sf001, "accounts").count()
