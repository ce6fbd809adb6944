import pytest

from ledgerflow.plans import ledger as lg
from ledgerflow.session import run_folder
from tests.oracle import check_against_sql, duck, rows_of_spark

CASES = [
    (lg.reconcile_ledger, lg.RECONCILE_LEDGER_SQL),
    (lg.trade_upsert_merge, lg.TRADE_UPSERT_MERGE_SQL),
    (lg.ledger_double_loads, lg.LEDGER_DOUBLE_LOADS_SQL),
    (lg.catalog_trade_copy, lg.CATALOG_TRADE_COPY_SQL),
    (lg.trades_to_catalog_custom, lg.TRADES_TO_CATALOG_CUSTOM_SQL),
    (lg.import_trades_parquet_catalog, lg.IMPORT_TRADES_PARQUET_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_upsert_rerun_changes_nothing(spark, sf01):
    out = run_folder(spark, "upsert_rerun_test")
    table = lg.register_table(spark, lg.table_name("ledger", out), f"{sf01}/trade_ledger.parquet")
    lines = lg.read_table(spark, sf01, "trade_rows")
    first = rows_of_spark(lg.upsert_trades(spark, table, lines, f"{out}/v1", lg.DEFAULT_RUN_TIME))
    second = rows_of_spark(lg.upsert_trades(spark, table, lines, f"{out}/v2", lg.DEFAULT_RUN_TIME))
    assert first == second


def test_truncate_and_reload_twice_gives_same_rows(spark, sf01):
    out = run_folder(spark, "reload_test")
    table = lg.register_table(spark, lg.table_name("ledger", out), f"{sf01}/trade_ledger.parquet")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{sf01}/trade_ledger.parquet'")
    lines = lg.read_table(spark, sf01, "trade_rows")
    cols = lg.MAPPED_TRADE_COLUMNS
    a = rows_of_spark(lg.truncate_and_reload(spark, table, lines, f"{out}/r1").select(*cols))
    b = rows_of_spark(lg.truncate_and_reload(spark, table, lines, f"{out}/r2").select(*cols))
    assert a == b
    con = duck(sf01)
    from tests.oracle import rows_of_sql
    assert a == rows_of_sql(con, lg.ACCEPTED_TRADES_SQL)
    ids = [r[0] for r in spark.table(table).select("trade_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_drift_matches_duckdb_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    check_against_sql(lg.ledger_drift_by_day(spark, data_dir), data_dir, lg.LEDGER_DRIFT_BY_DAY_SQL)


def test_partitioned_import_adds_new_columns(spark):
    from pyspark.sql import functions as F
    out = run_folder(spark, "schema_evolution_test")
    table = lg.table_name("evolving", out)
    # Made-up rows: a first load, then a load that carries an extra column.
    first = spark.createDataFrame([("g1", " EUR", "10.00")], "guid string, ccy string, amount string")
    lg.append_partitioned_table(spark, first, table, f"{out}/t", "ccy")
    second = spark.createDataFrame([("g2", " DKK", "5.00", "desk-1")], "guid string, ccy string, amount string, desk string")
    lg.append_partitioned_table(spark, second, table, f"{out}/t", "ccy")
    cols = spark.table(table).columns
    assert set(cols) == {"guid", "amount", "desk", "ccy"}
    rows = sorted((r.guid, r.ccy, r.desk) for r in spark.table(table).collect())
    assert rows == [("g1", " EUR", None), ("g2", " DKK", "desk-1")]
    parts = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    assert parts == {"ccy= EUR", "ccy= DKK"}


def test_loads_into_a_named_table_add_up(spark, sf001):
    for load, name in ((lg.trades_to_catalog_custom, "named_trades"), (lg.import_trades_parquet_catalog, "named_import")):
        path = run_folder(spark, name)
        load(spark, sf001, table=name, path=path)
        once = spark.table(name).count()
        load(spark, sf001, table=name)
        assert once > 0 and spark.table(name).count() == 2 * once
        assert spark.read.parquet(path).count() == 2 * once
