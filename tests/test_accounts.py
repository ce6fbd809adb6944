import pytest

from ledgerflow.operators.ordered import forward_fill, positions, rows_at_positions
from ledgerflow.plans import accounts as ac
from tests.oracle import check_against_sql, duck

CASES = [
    (ac.account_positions, ac.ACCOUNT_POSITIONS_SQL),
    (ac.keys_at_positions, ac.KEYS_AT_POSITIONS_SQL),
    (ac.erase_sampled_accounts, ac.ERASE_SAMPLED_ACCOUNTS_SQL),
    (ac.erase_personal_data, ac.ERASE_PERSONAL_DATA_SQL),
    (ac.erasure_audit, ac.ERASURE_AUDIT_SQL),
    (ac.normalize_cpr, ac.NORMALIZE_CPR_SQL),
    (ac.account_balance_by_ccy_after_erasure, ac.ACCOUNT_BALANCE_BY_CCY_AFTER_ERASURE_SQL),
    (ac.shared_cpr_accounts, ac.SHARED_CPR_ACCOUNTS_SQL),
    (ac.shared_bank_accounts, ac.SHARED_BANK_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_positions_with_tiny_blocks_and_groups(spark):
    # Made-up rows: two groups with sparse, unordered order values.
    data = [("a", v) for v in (5, 1, 900, 33, 2)] + [("b", v) for v in (7, 3, 1000000)]
    df = spark.createDataFrame(data, "g string, o long").repartition(3)
    got = sorted(tuple(r) for r in positions(df, "o", "pos", groups=["g"], rows_per_block=2).collect())
    want = []
    for g in ("a", "b"):
        vals = sorted(v for gg, v in data if gg == g)
        want += [(g, v, i) for i, v in enumerate(vals)]
    assert got == sorted(want)


def test_rows_at_positions_past_end(spark):
    df = spark.createDataFrame([(i * 3,) for i in range(10)], "o long")
    got = sorted((r.position, r.o) for r in rows_at_positions(df, "o", [0, 4, 9, 10, 99], rows_per_block=3).collect())
    assert got == [(0, 0), (4, 12), (9, 27)]


def test_forward_fill_matches_sequential_pass(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        g = "x" if i % 3 else "y"
        rows.append((g, i * 2 + 1, rnd.choice([None, None, "  ", f"v{i}"]), rnd.choice([None, f"w{i}"])))
    df = spark.createDataFrame(rows, "g string, o long, a string, b string").repartition(5)
    got = sorted(tuple(r) for r in forward_fill(df, ["a", "b"], "o", groups=["g"], rows_per_block=7)
                 .select("g", "o", "a", "b").collect())
    want = []
    last = {}
    for g, o, a, b in sorted(rows, key=lambda r: r[1]):
        la, lb = last.get(g, (None, None))
        a = a if a is not None else la
        b = b if b is not None else lb
        last[g] = (a, b)
        want.append((g, o, a, b))
    assert got == sorted(want)


def test_erasure_law(spark, sf01):
    kept = ac.erase_personal_data(spark, sf01).count()
    n = duck(sf01).execute("select count(*) from accounts").fetchone()[0]
    removed = duck(sf01).execute(
        "select count(*) from accounts a where exists (select 1 from erasure_requests r "
        "where trim(r.cpr, ' ') = trim(a.cpr, ' '))").fetchone()[0]
    assert kept + removed == n
    again = ac.erase_requested(ac.erase_requested(ac._accounts(spark, sf01),
                                                  ac.read_table(spark, sf01, "erasure_requests")),
                               ac.read_table(spark, sf01, "erasure_requests")).count()
    assert again == kept


def test_balances_after_erasure_by_brute_force(spark, tmp_path):
    # Made-up accounts: one id holds most rows, a padded request, NULL ccy and balance.
    accounts = [("01-01-01-0001", 10, " eur", 1, i) for i in range(40)]
    accounts += [("02-02-02-0002", 5, "EUR", 2, 100), ("02-02-02-0002", None, "DKK", 2, 101),
                 (" 03-03-03-0003", 7, None, 3, 102), ("04-04-04-0004", 1, "DKK", 4, 103)]
    requests = [(1, " 01-01-01-0001", "asked", None), (2, "03-03-03-0003 ", None, None),
                (3, "01-01-01-0001", "again", None), (4, "99-99-99-9999", "unknown", None)]
    spark.createDataFrame(accounts, ac.ACCOUNT_SCHEMA).write.parquet(str(tmp_path / "accounts.parquet"))
    spark.createDataFrame(
        requests, "request_id bigint, cpr string, reason string, requested_at timestamp_ntz"
    ).write.parquet(str(tmp_path / "erasure_requests.parquet"))
    erased = {r[1].strip(" ") for r in requests}
    want = {}
    for cpr, balance, ccy, _, _ in accounts:
        key = ccy.strip(" ").upper() if ccy is not None else None
        t = want.setdefault(key, [0] * 6)
        gone = cpr.strip(" ") in erased
        for i in (0, 4 if gone else 2):
            t[i] += 1
            t[i + 1] += balance or 0
    got = {r[0]: list(r[1:]) for r in ac.account_balance_by_ccy_after_erasure(spark, str(tmp_path)).collect()}
    assert got == want


def test_shared_bank_accounts_on_made_up_rows(spark, tmp_path):
    # Made-up accounts: account 1 is busy and shared, 2 has one holder twice (padded),
    # 3 has a NULL holder, and a row without an account is left out.
    rows = [(f"0{i % 3}-01-01-0001", 10, " EUR" if i % 2 else "eur", 1, i) for i in range(30)]
    rows += [("05-05-05-0005", None, "DKK", 2, 40), (" 05-05-05-0005", 3, None, 2, 41),
             (None, 1, "GBP", 3, 42), ("06-06-06-0006", 2, "GBP", 3, 43), ("07-07-07-0007", 9, "USD", None, 44)]
    spark.createDataFrame(rows, ac.ACCOUNT_SCHEMA).write.parquet(str(tmp_path / "accounts.parquet"))
    got = sorted(tuple(r) for r in ac.shared_bank_accounts(spark, str(tmp_path)).collect())
    assert got == [(1, 30, 3, 1, 300)]
