"""Made-up trade files in several layouts."""

import itertools
import os

import pytest

from ledgerflow.plans.mixed_files import CSV_WITH_GUID, CSV_WITHOUT_GUID, JSON_LINES, load_files
from ledgerflow.session import run_folder

FILES = {
    CSV_WITHOUT_GUID.fields: ("a/1.csv", 'trade_type,amount,ccy,trade_date,trader_id,cpty_id\nFXSPOT, 5,"\tE,U""R",, 7, null\n,,,,,\n'),
    CSV_WITH_GUID.fields: ("b/2.csv", 'guid,trade_type,amount,ccy,trade_date,trader_id,cpty_id\ng1,FXSPOT,"",EUR , 01-02-2021, 7,\n'),
    JSON_LINES.fields: ("c/3.json", '{"cpty_id":" 8","guid":"g2","trade_amount":" 1.50","ccy":""}\n{"guid":"g2","trade_type":null}\n'),
}
ROWS = {
    ("a/1.csv", None, "FXSPOT", " 5", '\tE,U"R', None, " 7", " null"), ("a/1.csv", *[None] * 7),
    ("b/2.csv", "g1", "FXSPOT", None, "EUR ", " 01-02-2021", " 7", None),
    ("c/3.json", "g2", None, " 1.50", None, None, None, " 8"), ("c/3.json", "g2", *[None] * 6),
}


def deliver(spark, name, text):
    root = run_folder(spark, "mixed_files_test").removeprefix("file:")
    os.makedirs(os.path.dirname(f"{root}/{name}"))
    with open(f"{root}/{name}", "w", encoding="utf-8") as f:
        f.write(text)
    return root


@pytest.mark.parametrize("order", list(itertools.permutations([CSV_WITHOUT_GUID, CSV_WITH_GUID, JSON_LINES]))[::2])
def test_any_order_of_layouts_gives_the_same_table(spark, order):
    table = "mixed_" + run_folder(spark, "x").rsplit("/", 1)[-1]
    for layout in order:
        loaded = load_files(spark, deliver(spark, *FILES[layout.fields]), layout, table, run_folder(spark, "mixed_files_out"))
    rows = loaded.select("src_file", "guid", "trade_type", "amount", "ccy", "trade_date", "trader_id", "cpty_id").collect()
    assert len(rows) == len(ROWS) and set(map(tuple, rows)) == ROWS


@pytest.mark.parametrize("layout,text", [
    (CSV_WITH_GUID, "guid,amount,trade_type,ccy,trade_date,trader_id,cpty_id\ng,1,FXSPOT,EUR,,,\n"), (JSON_LINES, '{"guid":"g"\n'),
], ids=["fields in another order", "broken line"])
def test_a_file_of_another_layout_adds_nothing(spark, layout, text):
    table = "mixed_" + run_folder(spark, "x").rsplit("/", 1)[-1]
    load_files(spark, deliver(spark, *FILES[CSV_WITH_GUID.fields]), CSV_WITH_GUID, table, run_folder(spark, "mixed_files_out"))
    with pytest.raises(Exception):
        load_files(spark, deliver(spark, "x.txt", text), layout, table, run_folder(spark, "mixed_files_out"))
    assert spark.table(table).count() == 1
