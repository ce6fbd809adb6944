import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import daily_load, sample_copies
from ledgerflow.session import read_table, run_folder
from tests.oracle import check_against_sql


def is_valid(line):
    amount, date = (line.amount or "").strip(" "), (line.trade_date or "").strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", amount) or abs(Decimal(amount)) >= 10**16 or not re.fullmatch("[0-9]{2}-[0-9]{2}-[0-9]{4}", date):
        return False
    try:
        return bool(dt.datetime.strptime(date, "%d-%m-%Y"))
    except ValueError:
        return False


def day_by_day(lines):
    """The load as a plain loop over days and lines."""
    table, report = {}, []
    for day in sorted({r.landed_at.date() for r in lines}):
        landed = sorted((r for r in lines if r.landed_at.date() == day), key=lambda r: (r.landed_at, r.src_file, r.line_no))
        new = {r.guid: tuple(r[c] for c in daily_load.FIELDS) for r in landed if is_valid(r)}
        inserted, same = sum(g not in table for g in new), sum(table.get(g) == v for g, v in new.items())
        table |= new
        total = sum((Decimal(v[1].strip(" ")) for v in table.values()), Decimal(0))
        report.append((day, len(landed), sum(not is_valid(r) for r in landed), inserted, len(new) - inserted - same, same, len(table), total))
    return table, report


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_all_days_at_once_and_in_two_runs(spark, request, which):
    lines = read_table(spark, request.getfixturevalue(which), "trade_rows")
    table, report = day_by_day(lines.collect())
    got = daily_load.load_trade_days(spark, request.getfixturevalue(which)).orderBy("load_day").collect()
    assert [tuple(r) for r in got] == report
    out = [run_folder(spark, "daily_load_test") for _ in range(3)]
    name = daily_load.create_trades(spark, f"trades_in_test_{which}_{out[0][-8:]}", f"{out[0]}/empty")
    middle, last = report[len(report) // 2][0], report[-1][0]
    day = F.to_date("landed_at")
    first = daily_load.merge_days(spark, name, lines.where(day < F.lit(middle)), out[0]).collect()
    second = daily_load.merge_days(spark, name, lines.where(day >= F.lit(middle)), out[1]).collect()
    assert sorted(tuple(r) for r in first + second) == report
    again = daily_load.merge_days(spark, name, lines.where(day == F.lit(last)), out[2]).first()
    assert (again.inserted, again.updated, again.table_rows, again.table_amount) == (0, 0, *report[-1][-2:])
    assert {r.guid: tuple(r)[1:] for r in spark.table(name).collect()} == table


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_copy_of_chosen_trades_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(sample_copies.extract_test_copy(spark, data_dir), data_dir, sample_copies.EXTRACT_TEST_COPY_SQL)
