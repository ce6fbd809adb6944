import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ledgerflow.plans import counterparties as cp
from ledgerflow.session import run_folder
from tests.oracle import check_against_sql

CASES = [
    (cp.cpty_current_state, cp.CPTY_CURRENT_STATE_SQL),
    (cp.cpty_history, cp.CPTY_HISTORY_SQL),
    (cp.cpty_change_anomalies, cp.CPTY_CHANGE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_changes_apply_in_time_order(spark):
    from ledgerflow.operators.changelog import apply_changes
    # Made-up master and change log: a late-arriving older change must not win.
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    changes = spark.createDataFrame(
        [(10, 1, "U", "new", "2021-02-01 00:00:00"), (11, 1, "u", "old", "2021-01-15 00:00:00"),
         (12, 2, "D", None, "2021-03-01 00:00:00"), (13, 3, "I", "c", "2021-03-01 00:00:00"),
         (14, 3, "U", "c2", "2021-03-01 00:00:00"), (12, 2, "D", None, "2021-03-01 00:00:00")],
        "id long, k long, op string, v string, at string",
    ).withColumn("at", __import__("pyspark.sql.functions", fromlist=["x"]).col("at").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in apply_changes(base, changes, "k", ["v"], "at", "id", seq_as="last").collect())
    assert got == [(1, "new", 10), (3, "c2", 14)]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_exposure_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(cp.cpty_exposure_by_ccy(spark, data_dir), data_dir, cp.CPTY_EXPOSURE_BY_CCY_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_region_cleanup_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(cp.cpty_region_cleanup(spark, data_dir), data_dir, cp.CPTY_REGION_CLEANUP_SQL)


def test_change_anomalies_on_made_up_log(spark, tmp_path):
    from pyspark.sql import functions as F
    # Made-up master and change log; id 1 holds many updates in a row.
    spark.createDataFrame([(1, "a"), (2, "b")], "cpty_id bigint, short_name string").write.parquet(
        str(tmp_path / "counterparties.parquet"))
    rows = [(100 + i, 1, "U", f"2021-02-{i + 1:02d} 00:00:00") for i in range(20)]
    rows += [(200, 1, "i", "2021-03-01 00:00:00"),  # insert of an existing id
             (201, 2, "D", "2021-03-01 00:00:00"), (202, 2, "U", "2021-03-02 00:00:00"),  # update after delete
             (203, 2, "D", "2021-03-02 00:00:00"),  # same time, later change id: the update re-created it
             (204, 3, "U", "2021-03-01 00:00:00"),  # update of an id never created
             (205, 4, "D", "2021-03-01 00:00:00"), (206, 4, "D", "2021-03-02 00:00:00"),  # never created, deleted twice
             (205, 4, "D", "2021-03-01 00:00:00"),  # exact copy counts once
             (207, 5, "X", "2021-03-01 00:00:00")]  # unknown operation left out
    (spark.createDataFrame(rows, "change_id bigint, cpty_id bigint, op string, changed_at string")
     .withColumn("changed_at", F.col("changed_at").cast("timestamp_ntz"))
     .write.parquet(str(tmp_path / "cpty_updates.parquet")))
    got = sorted((r.change_id, r.anomaly, r.previous_change_id, r.in_master)
                 for r in cp.cpty_change_anomalies(spark, str(tmp_path)).collect())
    assert got == [(200, "insert_of_existing", 119, True), (202, "update_of_missing", 201, True),
                   (204, "update_of_missing", None, False), (205, "delete_of_missing", None, False),
                   (206, "delete_of_missing", 205, False)]


def _walk_anomalies(master, changes):
    """Plain sequential walk over a change log, one id at a time."""
    valid = {(cid, key, op.upper(), at) for cid, key, op, at in changes if op.upper() in ("I", "U", "D")}
    out = []
    for key in {c[1] for c in valid}:
        exists, prev = key in master, None
        for cid, _, op, at in sorted((c for c in valid if c[1] == key), key=lambda c: (c[3], c[0])):
            kind = {("I", True): "insert_of_existing", ("U", False): "update_of_missing",
                    ("D", False): "delete_of_missing"}.get((op, exists))
            if kind:
                out.append((cid, key, kind, prev, key in master))
            exists, prev = op != "D", cid
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["I", "U", "D", "u", "d", "X"]), st.integers(0, 5)),
                min_size=1, max_size=40),
       st.sets(st.integers(1, 4)))
def test_change_anomalies_match_a_sequential_walk(spark, log, master):
    from pyspark.sql import functions as F
    # Made-up change logs: small ids and times, so ties, copies and deletes are common.
    changes = [(100 + i, key, op, at) for i, (key, op, at) in enumerate(log)] + [
        (100, log[0][0], log[0][1], log[0][2])]
    folder = run_folder(spark, "anomaly_property")
    spark.createDataFrame([(k,) for k in sorted(master)] or [(999,)], "cpty_id bigint").where(
        F.col("cpty_id") != 999).write.parquet(f"{folder}/counterparties.parquet")
    (spark.createDataFrame(changes, "change_id bigint, cpty_id bigint, op string, t int")
     .withColumn("changed_at", F.timestamp_seconds(F.col("t") * 3600).cast("timestamp_ntz")).drop("t")
     .repartition(3).write.parquet(f"{folder}/cpty_updates.parquet"))
    got = sorted((r.change_id, r.cpty_id, r.anomaly, r.previous_change_id, r.in_master)
                 for r in cp.cpty_change_anomalies(spark, folder).collect())
    assert got == _walk_anomalies(master, changes)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_concentration_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(cp.cpty_concentration_by_ccy(spark, data_dir), data_dir, cp.CPTY_CONCENTRATION_BY_CCY_SQL)


def test_concentration_on_made_up_lines(spark, tmp_path):
    import datetime as dt
    # Made-up lines: EUR has a tie between counterparties 2 and 3, DKK nets to zero, and a
    # later line of guid g1 replaces its first amount.
    t0 = dt.datetime(2021, 1, 1)
    rows = [("g1", " 10", " EUR", " 1", "f1.csv", 2, t0), ("g1", " 60", " EUR", " 1", "f2.csv", 2, t0 + dt.timedelta(1)),
            ("g2", " 20", " EUR", " 2", "f1.csv", 3, t0), ("g3", " 20", " EUR", " 3", "f1.csv", 4, t0),
            ("g4", " 5", " DKK", " 4", "f1.csv", 5, t0), ("g5", " -5", " DKK", " 5", "f1.csv", 6, t0),
            ("g6", " N/A", " EUR", " 6", "f1.csv", 7, t0), ("g7", " 9", " EUR", " null", "f1.csv", 8, t0)]
    spark.createDataFrame(
        rows, "guid string, amount string, ccy string, cpty_id string, src_file string, line_no bigint, landed_at timestamp_ntz"
    ).write.parquet(str(tmp_path / "trade_rows.parquet"))
    got = sorted((r.trade_ccy, r.rnk, r.counterparty_id, float(r.amount), r.share, r.cumulative_share)
                 for r in cp.cpty_concentration_by_ccy(spark, str(tmp_path)).collect())
    assert got == [("DKK", 1, 4, 5.0, None, None), ("DKK", 2, 5, -5.0, None, None),
                   ("EUR", 1, 1, 60.0, 0.6, 0.6), ("EUR", 2, 2, 20.0, 0.2, 0.8), ("EUR", 3, 3, 20.0, 0.2, 1.0)]
