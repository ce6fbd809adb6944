"""Made-up feed messages and file lines, landed in steps."""

import datetime as dt

from ledgerflow.session import run_folder
from ledgerflow.streaming.feed import FEED_SCHEMA
from ledgerflow.streaming.overdue import DELIVERED_SCHEMA, overdue_trades, start_overdue_watch


def day(n, hour=0):
    return dt.datetime(2021, 3, n, hour)


def watch(spark, steps, out=None):
    """Land each step's (messages, lines) and run the query; returns the reports after each step, and the folder."""
    out = out or run_folder(spark, "overdue_test")
    reports = []
    for messages, lines in steps:
        rows = [(i, f'{{"guid":"{g}"}}' if g else "heartbeat", None, at) for i, g, at in messages]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/messages")
        spark.createDataFrame(lines, DELIVERED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/lines")
        start_overdue_watch(spark, f"{out}/messages", f"{out}/lines", f"{out}/watch", f"{out}/checkpoint", 24).awaitTermination()
        reports.append(sorted(map(tuple, overdue_trades(spark, f"{out}/watch", 24).collect())))
    return reports, out


def test_reports_follow_deadlines_and_late_deliveries(spark):
    reports, out = watch(spark, [
        # Both streams have reached day 2, so the deadline of "late" on day 2 has not passed.
        ([(1, "late", day(1)), (2, "punctual", day(1)), (3, None, day(1)), (4, "x", day(2))], [("punctual", day(2)), ("x", day(1))]),
        # The feed alone runs on: the file line may still be on its way.
        ([(5, "late", day(9))], []),
        ([], [("y", day(4))]),
        ([], [("late", day(5)), ("late", day(6))]),
        ([(6, "never", day(9))], []),
    ])
    assert reports == [[], [], [("late", 1, day(1), None)], [("late", 1, day(1), day(5))], [("late", 1, day(1), day(5))]]
    final = sorted(map(tuple, overdue_trades(spark, f"{out}/watch", 24, as_of="2021-04-01").collect()))
    assert final == [("late", 1, day(1), day(5)), ("never", 6, day(9), None)]


def test_rows_out_of_order_correct_a_report(spark):
    reports, _ = watch(spark, [
        ([(5, "a", day(1)), (6, "b", day(3)), (7, "z", day(9))], [("b", day(4)), ("z", day(9))]),
        # An earlier line turns up for "a", and an earlier message for "b".
        ([(4, "b", day(2))], [("a", day(1, 12))]),
    ])
    assert reports == [[("a", 5, day(1), None)], [("b", 4, day(2), day(4))]]
