"""The registry of runnable jobs: name -> function of (spark, data_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import (
    accounts, counterparties, counterparty_records, daily_load, feed, files, generators, kv, ledger, pseudonyms, quotes,
    sample_copies, trade_erasure, trade_quality, trade_reports, trade_versions, watchlist,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Reports over delivered trade lines.
    "trader_totals": trade_reports.trader_totals,
    "trade_reports": trade_reports.trade_reports,
    "global_trade_totals": trade_reports.global_trade_totals,
    "daily_ccy_volume": trade_reports.daily_ccy_volume,
    "trader_ccy_rollup": trade_reports.trader_ccy_rollup,
    "ccy_month_pivot": trade_reports.ccy_month_pivot,
    "top_traders_per_ccy": trade_reports.top_traders_per_ccy,
    "trader_running_total": trade_reports.trader_running_total,
    "trade_amount_outliers": trade_reports.trade_amount_outliers,
    "trades_by_region": trade_reports.trades_by_region,
    "approx_distinct_cpty": trade_reports.approx_distinct_cpty,
    "approx_amount_quantiles": trade_reports.approx_amount_quantiles,
    "trader_limit_breaches": trade_reports.trader_limit_breaches,
    # Cleaning, validation and routing.
    "clean_trade_columns": trade_quality.clean_trade_columns,
    "dedupe_trades": trade_quality.dedupe_trades,
    "trade_corrections": trade_quality.trade_corrections,
    "quarantine_bad_trades": trade_quality.quarantine_bad_trades,
    "file_quality_report": trade_quality.file_quality_report,
    "conform_trades_to_ddl": trade_quality.conform_trades_to_ddl,
    "list_partition_routing": trade_quality.list_partition_routing,
    "stamp_load_time": trade_quality.stamp_load_time,
    "sampled_trades": trade_quality.sampled_trades,
    "preview_rows": trade_quality.preview_rows,
    "repartition_report": trade_quality.repartition_report,
    # The trade table.
    "reconcile_ledger": ledger.reconcile_ledger,
    "trade_upsert_merge": ledger.trade_upsert_merge,
    "ledger_double_loads": ledger.ledger_double_loads,
    "ledger_drift_by_day": ledger.ledger_drift_by_day,
    "catalog_trade_copy": ledger.catalog_trade_copy,
    "trades_to_catalog_custom": ledger.trades_to_catalog_custom,
    "import_trades_parquet_catalog": ledger.import_trades_parquet_catalog,
    # Accounts and erasure.
    "account_positions": accounts.account_positions,
    "keys_at_positions": accounts.keys_at_positions,
    "erase_sampled_accounts": accounts.erase_sampled_accounts,
    "erase_personal_data": accounts.erase_personal_data,
    "erasure_audit": accounts.erasure_audit,
    "normalize_cpr": accounts.normalize_cpr,
    "account_balance_by_ccy_after_erasure": accounts.account_balance_by_ccy_after_erasure,
    "shared_cpr_accounts": accounts.shared_cpr_accounts,
    "shared_bank_accounts": accounts.shared_bank_accounts,
    "erase_trades_by_guid": trade_erasure.erase_trades_by_guid,
    # Watch list.
    "fill_sparse_records": watchlist.fill_sparse_records,
    "fill_sparse_by_record": watchlist.fill_sparse_by_record,
    "sparse_record_rollup": watchlist.sparse_record_rollup,
    "related_record_groups": watchlist.related_record_groups,
    # Counterparties, quotes, feed.
    "cpty_current_state": counterparties.cpty_current_state,
    "cpty_history": counterparties.cpty_history,
    "cpty_exposure_by_ccy": counterparties.cpty_exposure_by_ccy,
    "cpty_concentration_by_ccy": counterparties.cpty_concentration_by_ccy,
    "cpty_region_cleanup": counterparties.cpty_region_cleanup,
    "cpty_change_anomalies": counterparties.cpty_change_anomalies,
    "trades_with_cpty_as_of": counterparty_records.trades_with_cpty_as_of,
    "merge_duplicate_counterparties": counterparty_records.merge_duplicate_counterparties,
    "screen_counterparties": counterparty_records.screen_counterparties,
    "consolidate_trades": trade_versions.consolidate_trades,
    "withdraw_trade_files": trade_versions.withdraw_trade_files,
    "trade_total_versions": trade_versions.trade_total_versions,
    "pseudonymize_accounts": pseudonyms.pseudonymize_accounts,
    "load_trade_days": daily_load.load_trade_days,
    "extract_test_copy": sample_copies.extract_test_copy,
    "quotes_flatten": quotes.quotes_flatten,
    "quotes_daily_ohlc": quotes.quotes_daily_ohlc,
    "quote_spread_stats": quotes.quote_spread_stats,
    "quote_gaps": quotes.quote_gaps,
    "quote_price_checks": quotes.quote_price_checks,
    "load_trade_feed": feed.load_trade_feed,
    "late_feed_messages": feed.late_feed_messages,
    "discover_item_attributes": feed.discover_item_attributes,
    "feed_vs_files_reconcile": feed.feed_vs_files_reconcile,
    "feed_latency_by_channel": feed.feed_latency_by_channel,
    "feed_resends": feed.feed_resends,
    # Files, generators and the key-value store.
    "trades_csv_export": files.trades_csv_export,
    "trades_by_ccy_export": files.trades_by_ccy_export,
    "trades_by_date_ccy_export": files.trades_by_date_ccy_export,
    "bucketed_trade_tables": files.bucketed_trade_tables,
    "generate_trades": generators.generate_trades,
    "generate_trades_with_id": generators.generate_trades_with_id,
    "generate_accounts": generators.generate_accounts,
    "trades_to_kv_items": kv.trades_to_kv_items,
}
