import os
import re

from ledgerflow.plans import kv
from ledgerflow.plans.trade_sql import MAPPED_TRADE_ROWS_SQL
from ledgerflow.session import run_folder
from ledgerflow.sinks.kv import FolderItemStore
from tests.oracle import assert_same_rows, duck, rows_of_spark, rows_of_sql


def test_items_match_mapped_lines(spark, sf01):
    items = kv.trades_to_kv_items(spark, sf01)
    got = rows_of_spark(items.drop("trade_id"))
    want = rows_of_sql(duck(sf01), f"WITH m AS ({MAPPED_TRADE_ROWS_SQL}) SELECT trade_type, trade_amount, "
                                   "trade_ccy, trade_date, trader_id FROM m")
    assert_same_rows(got, want)
    keys = [r[0] for r in items.select("trade_id").collect()]
    assert len(set(keys)) == len(keys)
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(k) for k in keys)


def test_repeated_batch_replaces_items(spark):
    root = run_folder(spark, "kv_store_test")
    store = FolderItemStore(root)
    # Made-up items: the same batch sent twice, as a retried task would.
    store.put(0, 0, [("k1", '{"trade_id":"k1"}'), ("k2", '{"trade_id":"k2"}')])
    store.put(0, 0, [("k1", '{"trade_id":"k1"}'), ("k2", '{"trade_id":"k2"}')])
    assert spark.read.json(root).count() == 2
    assert len([f for f in os.listdir(store.root) if f.startswith("segment-")]) == 1


def test_writers_stay_within_their_share(spark):
    import time
    from ledgerflow.sinks.kv import write_items
    root = run_folder(spark, "kv_rate_test")
    items = spark.range(600).selectExpr("uuid() AS trade_id", "id")
    start = time.monotonic()
    # 600 items at a share of 0.5 of 400 items/s is at least 3 seconds of sending.
    write_items(items, "trade_id", lambda: FolderItemStore(root), writers=2, batch_size=25,
                capacity_per_second=400.0, write_share=0.5)
    assert time.monotonic() - start >= 2.5
    assert spark.read.json(root).count() == 600


def test_repeatable_keys(spark, sf001):
    from ledgerflow.plans.kv import keyed_items
    lines = kv.read_table(spark, sf001, "trade_rows")
    a = {tuple(r) for r in keyed_items(lines, repeatable=True).collect()}
    b = {tuple(r) for r in keyed_items(lines.repartition(5), repeatable=True).collect()}
    assert a == b
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(r[0]) for r in a)
    distinct_lines = duck(sf001).execute("select count(*) from (select distinct src_file, line_no from trade_rows)").fetchone()[0]
    assert len({r[0] for r in a}) == distinct_lines


def test_rewriting_a_key_replaces_the_item(spark):
    import time
    from ledgerflow.sinks.kv import read_items
    root = run_folder(spark, "kv_replace_test")
    store = FolderItemStore(root)
    # Made-up items: k1 written by two loads with different values.
    store.put(0, 0, [("k1", '{"trade_id":"k1","n":1}'), ("k2", '{"trade_id":"k2","n":2}')])
    time.sleep(1.1)
    store.put(1, 0, [("k1", '{"trade_id":"k1","n":9}')])
    got = sorted(tuple(r) for r in read_items(spark, root, "trade_id string, n int", "trade_id").collect())
    assert got == [("k1", 9), ("k2", 2)]


def test_overlapping_attempts_lose_nothing(spark):
    from ledgerflow.sinks.kv import write_items
    root = run_folder(spark, "kv_attempts_test")

    class Store(FolderItemStore):
        """Sends every other batch only, as an attempt that was overtaken by a second one."""

        def __init__(self, odd):
            super().__init__(root)
            self.odd = odd

        def put(self, writer, batch, items):
            if batch % 2 == self.odd:
                super().put(writer, batch, items)

    items = spark.range(500).selectExpr("concat('k', id) AS trade_id", "id")
    # The same items arrive in another order the second time.
    write_items(items, "trade_id", lambda: Store(0), writers=3, batch_size=20)
    write_items(items.orderBy("id", ascending=False), "trade_id", lambda: Store(1), writers=3, batch_size=20)
    assert sorted(r.id for r in spark.read.json(root).collect()) == list(range(500))
