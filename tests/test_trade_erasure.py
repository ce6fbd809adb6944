from pyspark.sql import functions as F

from ledgerflow.plans import trade_days, trade_erasure
from ledgerflow.session import run_folder
from tests.oracle import check_against_sql

A, B = "0a1b2c3d-0000-1111-2222-333344445555", "ffffffff-0000-1111-2222-333344445555"


def test_matches_sql(spark, sf001, sf01, odd):
    for data_dir in (sf001, sf01, odd):
        check_against_sql(trade_erasure.erase_trades_by_guid(spark, data_dir), data_dir, trade_erasure.ERASE_TRADES_BY_GUID_SQL)


def test_messages_are_searched_as_text(spark):
    lines = [f'{{"guid":"{A}"}}', f'{{"guid":"{A[:-1]}', f"ff{A}99 cut off", f"{B}", f"12{B[:-12]}{A}-{A[9:]}", A.upper(), None, ""]
    feed = spark.createDataFrame(list(enumerate(lines)), "feed_id bigint, line string")
    guids = spark.createDataFrame([(A,), (A,)], "guid string")
    got = sorted(r.feed_id for r in trade_erasure.messages_naming(feed, guids).collect())
    assert got == [i for i, line in enumerate(lines) if line and A in line]


def day_table(spark, lines):
    table = f"trade_days_{run_folder(spark, 't').rsplit('/', 1)[-1]}"
    trade_days.create_day_table(spark, table, run_folder(spark, "trade_days_test"))
    trade_days.load_days(spark, table, lines, 1)
    return table


def files_by_day(spark, table):
    rows = spark.table(table).select("load_day", F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {(r.load_day, r.file) for r in rows}


def test_loading_days_again_replaces_only_them(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/trade_rows.parquet")
    table = day_table(spark, lines)
    before, files = spark.table(table).count(), files_by_day(spark, table)
    day = lines.agg(F.to_date(F.min("landed_at"))).first()[0]
    one = lines.where(F.to_date("landed_at") == F.lit(day))
    for run in (2, 2):
        trade_days.load_days(spark, table, one, run)
        assert spark.table(table).count() == before == lines.count()
    assert {d for d, _ in files - files_by_day(spark, table)} == {day}
    assert spark.table(table).where("run = 2").count() == one.count()


def test_erasing_a_trade_rewrites_its_days_only(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/trade_rows.parquet")
    table = day_table(spark, lines)
    files = files_by_day(spark, table)
    guid, days = lines.groupBy("guid").agg(F.collect_set(F.to_date("landed_at"))).orderBy(F.size("collect_set(to_date(landed_at))"), "guid").first()
    wanted = spark.createDataFrame([(guid,), ("no such trade",), (None,)], "guid string")
    for _ in range(2):
        trade_days.erase_trades(spark, table, wanted)
        assert spark.table(table).count() == lines.where(F.col("guid") != guid).count()
    assert {d for d, _ in files - files_by_day(spark, table)} == set(days) and len(days) == 1
    # A day may lose all of its lines.
    trade_days.erase_trades(spark, table, lines.where(F.to_date("landed_at") == F.lit(days[0])))
    assert spark.table(table).where(F.col("load_day") == F.lit(days[0])).count() == 0
