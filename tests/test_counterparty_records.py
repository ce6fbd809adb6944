import random
from datetime import datetime

import pytest

from ledgerflow.operators.as_of import last_change_as_of
from ledgerflow.plans import counterparty_records as records
from ledgerflow.session import read_table, run_folder
from tests.oracle import check_against_sql


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_as_of_and_merge_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(records.trades_with_cpty_as_of(spark, data_dir), data_dir, records.TRADES_WITH_CPTY_AS_OF_SQL)
    check_against_sql(records.merge_duplicate_counterparties(spark, data_dir), data_dir, records.MERGE_DUPLICATE_COUNTERPARTIES_SQL)


def test_last_change_at_every_time(spark):
    draw = random.Random(3)
    time = lambda: datetime(2021, 1, draw.randint(1, 4), draw.randint(0, 3))
    changes = [(draw.randint(1, 3), time(), n, f"v{n}") for n in range(40)]
    changes += changes[:5]
    asked = [(draw.randint(1, 4), time()) for _ in range(60)] + [(None, time()), (1, None)]
    got = last_change_as_of(
        spark.createDataFrame(asked, "k int, at timestamp_ntz"), spark.createDataFrame(changes, "k int, time timestamp_ntz, n int, value string"),
        "k", "at", ["time", "n"], "change",
    ).collect()
    want = {
        (k, at): max(((t, n, v) for c, t, n, v in changes if c == k and t <= at), default=None)
        for k, at in asked if k is not None and at is not None
    }
    assert {(r.k, r["at"]): r.change and (r.change.time, r.change.n, r.change.value) for r in got} == want
    assert len(got) == len(want)


def test_merging_again_changes_nothing(spark):
    existing = spark.createDataFrame(
        [(3, "a", "Big  Corp", None, "EU"), (5, "b", " big corp", "X", "US"), (7, "c", "BIG CORP ", "Y", None), (8, "d", None, None, None),
         (9, "e", " ", None, None), (10, "f", None, None, None), (11, "g", "Other", "Z", "EU")],
        "cpty_id long, short_name string, full_name string, external_id string, region string",
    )
    ledger = spark.createDataFrame([(1, 3), (2, 5), (3, 7), (4, 5), (5, 11), (6, None), (7, 99)], "trade_id long, counterparty_id long")
    first = records.merge_counterparties(existing, ledger, run_folder(spark, "merge_test"))
    assert sorted(tuple(r) for r in first["trades"].collect() if r[1]) == [(1, 3), (2, 3), (3, 3), (4, 3), (5, 11), (7, 99)]
    assert first["trades"].count() == 7
    kept = {r.cpty_id: (r.external_id, r.region) for r in first["counterparties"].collect()}
    assert kept == {3: ("X", "EU"), 8: (None, None), 9: (None, None), 10: (None, None), 11: ("Z", "EU")}
    again = records.merge_counterparties(first["counterparties"], first["trades"], run_folder(spark, "merge_test"))
    assert again["duplicates"].isEmpty()
    for name in ("trades", "counterparties"):
        assert again[name].exceptAll(first[name]).isEmpty() and again[name].count() == first[name].count()


def one_edit(a, b):
    """0 or 1 edits between two texts, else None."""
    if a == b:
        return 0
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rests = [(a[start + 1 :], b[start + 1 :]), (a[start + 1 :], b[start:]), (a[start:], b[start + 1 :])]
    return 1 if any(x == y for x, y in rests) else None


def test_every_name_within_one_edit_is_found(spark):
    draw = random.Random(8)
    words = lambda n: sorted({"".join(draw.choices("abé𝄞 ", k=draw.randint(1, 5))) for _ in range(n)})
    names, listed = words(120), words(150)
    got = records.names_within_one_edit(
        spark.createDataFrame([(x,) for x in names], "name string"), spark.createDataFrame([(x,) for x in listed], "listed_name string")
    ).collect()
    want = {(a, b): one_edit(a, b) for a in names for b in listed if one_edit(a, b) is not None}
    assert {(r.name, r.listed_name): r.edits for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_screening_matches_all_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    plain = lambda name: " ".join(w for w in name.lower().split(" ") if w)
    existing = records.existing_counterparties(read_table(spark, data_dir, "counterparties"), read_table(spark, data_dir, "cpty_updates")).collect()
    entries = [plain(v) for r in read_table(spark, data_dir, "sparse_records").select("c2", "c3").collect() for v in r if v is not None]
    hits = {name: entries.count(name) for name in set(entries) - {""}}
    want = sorted(
        (r.cpty_id, name, r.full_name, one_edit(plain(r.full_name), name), n) for r in existing if r.full_name and plain(r.full_name)
        for name, n in hits.items() if one_edit(plain(r.full_name), name) is not None
    )
    assert sorted(tuple(r) for r in records.screen_counterparties(spark, data_dir).collect()) == want
