"""Deliveries that are late, perfect, or written in unusual ways. All input is made up for the tests."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F
from ledgerflow.functions.text import to_amount, to_day_first_date, to_int
from ledgerflow.operators.graph import connected_components
from ledgerflow.plans import feed, quotes, trade_quality
from ledgerflow.streaming.feed import read_feed_stream


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("100\n", "7\r", "01-02-2021\n"), ("100", "7", "01-02-2021")], "a string, i string, d string")
    got = df.select(to_amount("a"), to_int("i"), to_day_first_date("d")).collect()
    assert tuple(got[0]) == (None, None, None) and None not in tuple(got[1])


@pytest.mark.parametrize("keep", ["true", "outcome = 'clean'", "outcome = 'quarantine'", "false"])
def test_loads_take_perfect_and_hopeless_deliveries(spark, sf001, tmp_path, keep):
    lines = spark.read.parquet(f"{sf001}/trade_rows.parquet")
    bad = trade_quality.quarantine_bad_trades(spark, sf001).select("src_file", "line_no").distinct()
    tagged = lines.join(bad.withColumn("outcome", F.lit("quarantine")), ["src_file", "line_no"], "left").fillna("clean", ["outcome"])
    tagged.where(keep).select(lines.columns).write.parquet(str(tmp_path / "trade_rows.parquet"))
    wanted = tagged.where(keep).where("outcome = 'quarantine'").count()
    assert trade_quality.quarantine_bad_trades(spark, str(tmp_path)).count() == wanted


def test_feed_without_bad_lines(spark, tmp_path):
    row = "feed_id bigint, line string, channel string, arrived_at timestamp_ntz"
    for name, line in (("good", '{"guid":"g"}'), ("bad", "heartbeat")):
        spark.sql(f"SELECT 1L feed_id, '{line}' line, 'api' channel, timestamp_ntz'2021-01-01 00:00:00' arrived_at").write.parquet(
            str(tmp_path / name / "trade_feed.parquet"))
    spark.createDataFrame([], row).write.parquet(str(tmp_path / "none" / "trade_feed.parquet"))
    assert [feed.load_trade_feed(spark, str(tmp_path / name)).count() for name in ("good", "bad", "none")] == [1, 0, 0]


def test_attributes_at_any_depth(spark):
    item = 1
    for level in range(40):
        item = {f"k{level}": item}
    got = feed.item_attributes(spark.createDataFrame([(1, json.dumps(item))], "feed_id bigint, line string")).collect()
    assert len(got) == 40 and max(r.attribute.count(".") for r in got) == 39


def test_files_that_arrive_late_are_read(spark, sf001, tmp_path):
    landing, rows = tmp_path / "landing", spark.read.parquet(f"{sf001}/trade_feed.parquet")

    def run():
        query = (read_feed_stream(spark, str(landing)).writeStream.format("parquet").option("path", str(tmp_path / "out"))
                 .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(str(tmp_path / "out")).count()

    rows.limit(10).coalesce(1).write.parquet(str(landing))
    assert run() == 10
    known = set(landing.iterdir())
    rows.limit(5).coalesce(1).write.mode("append").parquet(str(landing))
    month_ago = time.time() - 30 * 86400
    for file in set(landing.iterdir()) - known:
        os.utime(file, (month_ago, month_ago))
    assert run() == 15


@pytest.mark.parametrize("order", [range(60), range(59, -1, -1), [(i * 37) % 60 for i in range(60)]])
def test_long_chains_settle(spark, order):
    order = list(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    assert {r.label for r in connected_components(None, edges).collect()} == {0}


def test_quote_reports_do_not_depend_on_the_time_zone(spark, sf001):
    results = []
    for zone in ("UTC", "Europe/Copenhagen", "America/Havana"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([sorted(map(str, job(spark, sf001).collect())) for job in (quotes.quotes_daily_ohlc, quotes.quote_gaps)])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
