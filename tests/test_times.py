import datetime as dt


def test_timestamp_or_null(spark):
    from ledgerflow.functions.text import to_timestamp_or_null
    # Made-up texts: valid, impossible and malformed date-times.
    df = spark.createDataFrame([(" 05-03-2021 14:30",), ("31-04-2021 10:00",), ("5-3-21",), (None,)], "s string")
    got = [r[0] for r in df.select(to_timestamp_or_null("s", "dd-MM-yyyy HH:mm")).collect()]
    assert got == [dt.datetime(2021, 3, 5, 14, 30), None, None, None]


def test_day_first_dates_are_strict_under_any_parser_policy(spark):
    from ledgerflow.functions.text import to_day_first_date
    df = spark.createDataFrame([(" 28-02-2021",), ("30-02-2021",), ("00-05-2021",), ("31-04-2021",)], "s string")
    old = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        for policy in ("CORRECTED", "LEGACY"):
            spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
            got = [r[0] for r in df.select(to_day_first_date("s")).collect()]
            assert got == [dt.datetime(2021, 2, 28), None, None, None], policy
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", old)
