import pytest

from ledgerflow.__main__ import main
from ledgerflow.jobs import JOBS
from ledgerflow.session import run_folder


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "trader_totals" in capsys.readouterr().out.split()


def test_run_job_to_parquet(spark, sf001):
    out = run_folder(spark, "cli_test") + "/result"
    assert main(["trader_totals", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["trader_totals"](spark, sf001).count()


def test_load_job_takes_a_target_table(spark, sf001):
    path = run_folder(spark, "cli_target_test")
    assert main(["trades_to_catalog_custom", sf001, "--table", "cli_trades", "--path", path, "--show", "1"]) == 0
    assert spark.table("cli_trades").count() == spark.read.parquet(path).count() > 0


def test_report_takes_no_target_table(sf001):
    with pytest.raises(SystemExit):
        main(["trader_totals", sf001, "--table", "cli_totals"])
