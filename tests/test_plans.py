"""Physical plans: pruning, pushdown and no Python in the hot path."""

from ledgerflow.plans import accounts, trade_quality, trade_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(trade_reports.trader_totals(spark, sf001))
    assert "ReadSchema: struct<amount:string,trader_id:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_jobs_have_no_python_udfs(spark, sf001):
    for df in (trade_reports.trade_amount_outliers(spark, sf001), trade_quality.dedupe_trades(spark, sf001),
               trade_reports.daily_ccy_volume(spark, sf001), accounts.shared_cpr_accounts(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan, plan


def test_partial_aggregation_before_shuffle(spark, sf001):
    plan = _plan(trade_reports.trader_totals(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_account_positions_number_rows_inside_blocks(spark, sf001):
    plan = _plan(accounts.account_positions(spark, sf001))
    numbering = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert numbering and all("windowspecdefinition(_block" in line for line in numbering), numbering


def test_late_messages_parse_each_line_once(spark, sf001):
    from ledgerflow.plans import feed
    plan = feed.late_feed_messages(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    parses = [line for line in plan.splitlines() if "parseJson" in line]
    assert len(parses) == 1 and "Generate" in parses[0]
