"""Made-up JSON Lines files with trades."""

import os
from decimal import Decimal

from ledgerflow.plans.json_files import load_json_trades
from ledgerflow.session import run_folder


def deliver(spark, files):
    root = run_folder(spark, "json_trades_test").removeprefix("file:")
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))
    return root


def test_fields_of_all_files_reach_one_table(spark):
    root = deliver(spark, {
        "2021/01/02.json": ['{"guid":"a","trade_amount":12.5,"trader_id":"7","cpty_id":8}', "", "heartbeat", '{"guid":"a"'],
        "2021/02/01.json": ['{"meta":{"tags":["x",null,"y"],"book":"b","desk":7},"comment":"é\\n","ccy":" eur","guid":5,"more":{}}'],
    })
    out = run_folder(spark, "json_trades_out")
    table = f"json_trades_{out.rsplit('/', 1)[-1]}"
    rows = sorted(map(tuple, load_json_trades(spark, root, table, out).collect()))
    assert rows == [
        ("2021/01/02.json", "a", None, Decimal("12.50"), None, None, 7, 8, None, None, None, None),
        ("2021/02/01.json", None, None, None, " eur", None, None, None, None, "b", ["x", None, "y"], "é\n"),
    ]
    aside = spark.read.parquet(f"{out}/outcome=unreadable").select("src_file", "line").collect()
    assert sorted(map(tuple, aside)) == [("2021/01/02.json", "heartbeat"), ("2021/01/02.json", '{"guid":"a"')]
    # A second delivery adds to the table; one without a readable line adds nothing.
    assert load_json_trades(spark, root, table, run_folder(spark, "json_trades_out")).count() == 2
    empty = deliver(spark, {"x.json": ["nothing"]})
    assert load_json_trades(spark, empty, table, run_folder(spark, "json_trades_out")).count() == 0
    assert spark.table(table).count() == 4


def test_amounts_are_exact_or_null(spark):
    sent = ["1.00000000001", "1.500", '"1.500"', '"1.505"', "1e3", "1.5e-3", "0.1", '"-7"', "99999999999999999", '" 1"', '"1."', "-0.10", '"3.000"']
    root = deliver(spark, {"a.json": [f'{{"guid":"{i}","trade_amount":{x}}}' for i, x in enumerate(sent)]})
    out = run_folder(spark, "json_trades_out")
    rows = load_json_trades(spark, root, f"json_trades_{out.rsplit('/', 1)[-1]}", out).collect()
    got = {int(r.guid): r.trade_amount for r in rows}
    want = [None, "1.5", "1.5", None, "1000", None, "0.1", "-7", None, None, None, "-0.1", "3"]
    assert [got[i] for i in range(len(sent))] == [None if x is None else Decimal(x) for x in want]
