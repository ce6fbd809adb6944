"""The trade mapping restated as DuckDB SQL.

The jobs compute the mapping with Spark expressions; these statements restate it
independently so tests can check each job against a plain SQL engine.
"""

# Delivered trade lines mapped to the trade table's columns (strip U+0020 spaces,
# type amount, date and ids, NULL for anything that does not parse).
MAPPED_TRADE_ROWS_SQL = r"""
SELECT guid,
       trade_type,
       CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS trade_amount,
       trim(ccy, ' ') AS trade_ccy,
       CASE WHEN regexp_full_match(trim(trade_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN CAST(try_strptime(trim(trade_date, ' '), '%d-%m-%Y') AS TIMESTAMP) END AS trade_date,
       CASE WHEN regexp_full_match(trim(trader_id, ' '), '[0-9]+')
            THEN TRY_CAST(trim(trader_id, ' ') AS INTEGER) END AS trader_id,
       CASE WHEN regexp_full_match(trim(cpty_id, ' '), '[0-9]+')
            THEN TRY_CAST(trim(cpty_id, ' ') AS INTEGER) END AS counterparty_id,
       amount, ccy AS raw_ccy, trade_date AS raw_trade_date,
       src_file, line_no, landed_at
FROM trade_rows
"""

# The latest delivered line of each guid (latest landed_at, then src_file, then line_no),
# with the number of lines delivered for it.
LATEST_TRADE_LINES_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
    SELECT t.*,
           count(*) OVER (PARTITION BY guid) AS versions,
           row_number() OVER (PARTITION BY guid ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn
    FROM trade_rows t
) WHERE rn = 1
"""
