import pytest
from ledgerflow.plans import quotes as qt
from tests.oracle import check_against_sql

CASES = [
    (qt.quotes_flatten, qt.QUOTES_FLATTEN_SQL),
    (qt.quotes_daily_ohlc, qt.QUOTES_DAILY_OHLC_SQL),
    (qt.quote_spread_stats, qt.QUOTE_SPREAD_STATS_SQL),
    (qt.quote_price_checks, qt.QUOTE_PRICE_CHECKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quote_gaps_match_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(qt.quote_gaps(spark, data_dir), data_dir, qt.QUOTE_GAPS_SQL)


def test_price_checks_on_made_up_snapshots(spark):
    import datetime as dt

    def snap(symbol, when, last, bid, ask, low, high):
        price = None if last == "none" else (last, None, None, None, None, high, low, None, bid, ask,
                                              None, None, None, None, None)
        return (symbol, None, None, None, when, None, None, None, price)

    # Made-up snapshots: one crossed with last above high, one zero last, one without
    # price data, one exact copy and one without a readable time; 00:30+02:00 is the 3rd in UTC.
    rows = [snap("abc", "2021-05-03T10:00:00Z", 10.0, 9.9, 10.1, 9.0, 11.0),
            snap("abc", "2021-05-03T11:00:00Z", 12.0, 10.2, 10.1, 9.0, 11.0),
            snap("abc", "2021-05-03T11:00:00Z", 12.0, 10.2, 10.1, 9.0, 11.0),
            snap("ABC", "2021-05-03T12:00:00+02:00", 0.0, None, 10.1, 9.0, None),
            snap("ABC", "2021-05-04T00:30:00+02:00", "none", None, None, None, None),
            snap("ABC", "not a time", 10.0, 9.9, 10.1, 9.0, 11.0)]
    quotes = spark.createDataFrame(rows, qt.QUOTE_SCHEMA)
    got = sorted((r.day is None, r.day, tuple(r)[2:]) for r in qt.price_checks(quotes).collect())
    day = dt.datetime(2021, 5, 3)
    # The zero last is also below its low, so two snapshots are outside their range.
    assert got == [(False, day, (4, 1, 2, 1, 1)), (True, None, (1, 0, 0, 0, 0))]
