"""Reports over delivered trade lines.

Each job reads ``trade_rows`` (one row per delivered CSV line, every field raw
text), applies the shared trade mapping and aggregates. Only the columns a report
needs reach the Parquet scan; every grouping runs as a partial aggregate before
its shuffle, so the hot trader is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.trades import MAIN_CCYS, map_trades
from ledgerflow.functions.text import strip_spaces, to_amount, to_day_first_date
from ledgerflow.operators.aggregate import group_aggregate
from ledgerflow.operators.versions import TRADE_LINE_ORDER, latest_trade_lines
from ledgerflow.plans.trade_sql import LATEST_TRADE_LINES_SQL, MAPPED_TRADE_ROWS_SQL
from ledgerflow.session import read_table, run_folder
from ledgerflow.sinks.files import write_single_csv


def mapped_lines(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered trade lines with the trade mapping, keeping ``keep`` columns in front."""
    return map_trades(read_table(spark, data_dir, "trade_rows"), keep=keep)


# --- total per trader -------------------------------------------------------------

def trader_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traded amount per trader over all delivered lines (NULL trader is a group)."""
    return group_aggregate(mapped_lines(spark, data_dir), ["trader_id"], [("trade_amount", "sum")])


TRADER_TOTALS_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT trader_id, CAST(sum(trade_amount) AS DECIMAL(28,2)) AS sum_trade_amount
FROM m GROUP BY trader_id
"""


# --- two reports from one read ----------------------------------------------------

def trade_report_rows(mapped: DataFrame) -> DataFrame:
    """Totals by trader and by currency in one pass (grouping sets over one scan)."""
    grouped = mapped.groupingSets(
        [["trader_id"], ["trade_ccy"]], "trader_id", "trade_ccy"
    ).agg(F.sum("trade_amount").alias("sum_trade_amount"), F.grouping_id().alias("_gid"))
    # grouping_id bit 0 is trade_ccy, bit 1 is trader_id; a set bit means "rolled up".
    return grouped.select(
        F.when(F.col("_gid") == 1, F.lit("trader")).otherwise(F.lit("ccy")).alias("report"),
        "trader_id",
        "trade_ccy",
        "sum_trade_amount",
    )


def trade_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount totals by trader and by currency, written as two single-file CSV reports.

    The input is scanned and mapped once; the small combined result is stored as
    Parquet in the run folder and both CSV reports are written from that copy.
    """
    out = run_folder(spark, "trade_reports")
    trade_report_rows(mapped_lines(spark, data_dir)).write.parquet(f"{out}/combined")
    rows = spark.read.parquet(f"{out}/combined")
    write_single_csv(
        rows.where(F.col("report") == "trader").select("trader_id", "sum_trade_amount"),
        out, "aggregated-amount-by-trader",
    )
    write_single_csv(
        rows.where(F.col("report") == "ccy").select("trade_ccy", "sum_trade_amount"),
        out, "aggregated-amount-by-ccy",
    )
    return rows


TRADE_REPORTS_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT 'trader' AS report, trader_id, CAST(NULL AS VARCHAR) AS trade_ccy,
       CAST(sum(trade_amount) AS DECIMAL(28,2)) AS sum_trade_amount
FROM m GROUP BY trader_id
UNION ALL
SELECT 'ccy', CAST(NULL AS INTEGER), trade_ccy, CAST(sum(trade_amount) AS DECIMAL(28,2))
FROM m GROUP BY trade_ccy
"""


# --- one-row summary ----------------------------------------------------------------

def global_trade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts, amount total, date range and distinct guids over all lines."""
    return mapped_lines(spark, data_dir, keep=("guid",)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("trade_amount").alias("amount_lines"),
        F.sum("trade_amount").alias("sum_trade_amount"),
        F.min("trade_date").alias("min_trade_date"),
        F.max("trade_date").alias("max_trade_date"),
        F.count_distinct("guid").alias("distinct_guids"),
    )


GLOBAL_TRADE_TOTALS_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT count(*) AS lines, count(trade_amount) AS amount_lines,
       CAST(sum(trade_amount) AS DECIMAL(28,2)) AS sum_trade_amount,
       min(trade_date) AS min_trade_date, max(trade_date) AS max_trade_date,
       count(DISTINCT guid) AS distinct_guids
FROM m
"""


# --- daily volume over deduplicated trades -----------------------------------------

def daily_ccy_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and amount per trade date and currency, each trade counted by its latest line.

    Only the fields the report uses travel through the latest-version aggregate.
    """
    lines = read_table(spark, data_dir, "trade_rows").select("guid", "amount", "ccy", "trade_date", *TRADE_LINE_ORDER)
    latest = latest_trade_lines(lines).select(
        to_day_first_date("trade_date").alias("trade_date"),
        strip_spaces("ccy").alias("trade_ccy"),
        to_amount("amount").alias("trade_amount"),
    )
    return (
        latest.where(F.col("trade_date").isNotNull())
        .groupBy("trade_date", "trade_ccy")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("trade_amount").alias("sum_trade_amount"))
    )


DAILY_CCY_VOLUME_SQL = f"""
WITH trade_rows AS ({LATEST_TRADE_LINES_SQL}), m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT trade_date, trade_ccy, count(*) AS trades,
       CAST(sum(trade_amount) AS DECIMAL(28,2)) AS sum_trade_amount
FROM m WHERE trade_date IS NOT NULL GROUP BY trade_date, trade_ccy
"""


# --- rollup -------------------------------------------------------------------------

def trader_ccy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per (trader, currency), per trader and overall, labelled by level."""
    rolled = mapped_lines(spark, data_dir).rollup("trader_id", "trade_ccy").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("trade_amount").alias("sum_trade_amount"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "trader_ccy").when(F.col("_gid") == 1, "trader").otherwise("all")
    return rolled.select(level.alias("level"), "trader_id", "trade_ccy", "lines", "sum_trade_amount")


TRADER_CCY_ROLLUP_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT 'trader_ccy' AS level, trader_id, trade_ccy, count(*) AS lines,
       CAST(sum(trade_amount) AS DECIMAL(28,2)) AS sum_trade_amount
FROM m GROUP BY trader_id, trade_ccy
UNION ALL
SELECT 'trader', trader_id, NULL, count(*), CAST(sum(trade_amount) AS DECIMAL(28,2)) FROM m GROUP BY trader_id
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(sum(trade_amount) AS DECIMAL(28,2)) FROM m
"""


# --- currency pivot per month -------------------------------------------------------

def ccy_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trader and month, one amount column per main currency.

    The pivot is a set of conditional sums in a single aggregate, so it needs no
    distinct-values pass and no second shuffle.
    """
    m = mapped_lines(spark, data_dir).where(F.col("trade_date").isNotNull())
    month = F.trunc(F.col("trade_date").cast("date"), "month").cast("timestamp_ntz")
    sums = [
        F.sum(F.when(F.col("trade_ccy") == c, F.col("trade_amount"))).alias(c.lower()) for c in MAIN_CCYS
    ]
    return m.groupBy("trader_id", month.alias("month")).agg(*sums)


CCY_MONTH_PIVOT_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT trader_id, date_trunc('month', trade_date) AS month,
       CAST(sum(CASE WHEN trade_ccy = 'EUR' THEN trade_amount END) AS DECIMAL(28,2)) AS eur,
       CAST(sum(CASE WHEN trade_ccy = 'DKK' THEN trade_amount END) AS DECIMAL(28,2)) AS dkk,
       CAST(sum(CASE WHEN trade_ccy = 'GBP' THEN trade_amount END) AS DECIMAL(28,2)) AS gbp,
       CAST(sum(CASE WHEN trade_ccy = 'USD' THEN trade_amount END) AS DECIMAL(28,2)) AS usd
FROM m WHERE trade_date IS NOT NULL GROUP BY 1, 2
"""


# --- top five traders per currency --------------------------------------------------

def top_traders_per_ccy(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` traders with the largest total per main currency; ties rank the smaller id first.

    Totals are aggregated first, so the ranking window sees one row per
    (currency, trader), never the lines themselves.
    """
    m = mapped_lines(spark, data_dir).where(
        F.col("trader_id").isNotNull()
        & F.col("trade_amount").isNotNull()
        & F.col("trade_ccy").isin(*MAIN_CCYS)
    )
    totals = m.groupBy("trade_ccy", "trader_id").agg(F.sum("trade_amount").alias("total"))
    w = Window.partitionBy("trade_ccy").orderBy(F.col("total").desc(), F.col("trader_id").asc())
    ranked = totals.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
    return ranked.select("trade_ccy", F.col("rnk").cast("int"), "trader_id", "total")


TOP_TRADERS_PER_CCY_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
t AS (SELECT trade_ccy, trader_id, CAST(sum(trade_amount) AS DECIMAL(28,2)) AS total FROM m
      WHERE trader_id IS NOT NULL AND trade_amount IS NOT NULL AND trade_ccy IN ('EUR','DKK','GBP','USD')
      GROUP BY 1, 2)
SELECT * FROM (
  SELECT trade_ccy, CAST(row_number() OVER (PARTITION BY trade_ccy ORDER BY total DESC, trader_id) AS INTEGER) AS rnk,
         trader_id, total FROM t) WHERE rnk <= 5
"""


# --- running total per trader -------------------------------------------------------

def trader_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trader and trade date: lines, day amount and running amount in date order.

    The running-sum window runs over daily totals (one row per trader and day),
    so even the hottest trader's window partition is bounded by the calendar.
    """
    m = mapped_lines(spark, data_dir).where(F.col("trader_id").isNotNull() & F.col("trade_date").isNotNull())
    daily = m.groupBy("trader_id", "trade_date").agg(
        F.count(F.lit(1)).alias("day_lines"),
        F.coalesce(F.sum("trade_amount"), F.lit(0).cast("decimal(28,2)")).alias("day_amount"),
    )
    w = Window.partitionBy("trader_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_amount", F.sum("day_amount").over(w).cast("decimal(38,2)"))


TRADER_RUNNING_TOTAL_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
d AS (SELECT trader_id, trade_date, count(*) AS day_lines,
             CAST(coalesce(sum(trade_amount), 0) AS DECIMAL(28,2)) AS day_amount
      FROM m WHERE trader_id IS NOT NULL AND trade_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(day_amount) OVER (PARTITION BY trader_id ORDER BY trade_date) AS DECIMAL(38,2)) AS running_amount
FROM d
"""


# --- outliers against each trader's distribution ------------------------------------

def trade_amount_outliers(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Lines more than ``sigmas`` population standard deviations from their trader's mean.

    Per-trader statistics come from a grouped aggregate (partial, skew-safe) and
    are joined back to the lines; the statistics side has one row per trader, so
    adaptive execution turns the join into a broadcast once it sees that size.
    """
    m = mapped_lines(spark, data_dir, keep=("src_file", "line_no")).where(
        F.col("trader_id").isNotNull() & F.col("trade_amount").isNotNull()
    )
    amount = F.col("trade_amount").cast("double")
    stats = m.groupBy("trader_id").agg(
        F.avg(amount).alias("mean_amount"), F.stddev_pop(amount).alias("std_amount")
    )
    joined = m.join(stats, "trader_id").where(F.col("std_amount") > 0)
    dev = F.col("trade_amount").cast("double") - F.col("mean_amount")
    return joined.where(F.abs(dev) > sigmas * F.col("std_amount")).select(
        "src_file", "line_no", "trader_id", "trade_amount", "mean_amount", "std_amount",
        (dev / F.col("std_amount")).alias("z"),
    )


TRADE_AMOUNT_OUTLIERS_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
l AS (SELECT * FROM m WHERE trader_id IS NOT NULL AND trade_amount IS NOT NULL),
s AS (SELECT trader_id, avg(CAST(trade_amount AS DOUBLE)) AS mean_amount,
             stddev_pop(CAST(trade_amount AS DOUBLE)) AS std_amount FROM l GROUP BY 1)
SELECT src_file, line_no, trader_id, trade_amount, mean_amount, std_amount,
       (CAST(trade_amount AS DOUBLE) - mean_amount) / std_amount AS z
FROM l JOIN s USING (trader_id)
WHERE std_amount > 0 AND abs(CAST(trade_amount AS DOUBLE) - mean_amount) > 3 * std_amount
"""


# --- amount per counterparty region -------------------------------------------------

def trades_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and amount per counterparty region; unmatched lines form one row.

    Lines are first reduced to one row per counterparty id, so the join with the
    master and the final grouping only ever see one row per counterparty.
    """
    per_cpty = mapped_lines(spark, data_dir).groupBy("counterparty_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("trade_amount").alias("amount")
    )
    master = read_table(spark, data_dir, "counterparties").select("cpty_id", "region")
    joined = per_cpty.join(master, per_cpty["counterparty_id"] == master["cpty_id"], "left")
    matched = F.col("cpty_id").isNotNull()
    return joined.groupBy(F.when(matched, F.col("region")).alias("region"), matched.alias("matched")).agg(
        F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("sum_trade_amount")
    )


TRADES_BY_REGION_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT CASE WHEN c.cpty_id IS NOT NULL THEN c.region END AS region,
       c.cpty_id IS NOT NULL AS matched, count(*) AS lines,
       CAST(sum(m.trade_amount) AS DECIMAL(28,2)) AS sum_trade_amount
FROM m LEFT JOIN counterparties c ON m.counterparty_id = c.cpty_id
GROUP BY 1, 2
"""


# --- approximate statistics ---------------------------------------------------------

def approx_distinct_cpty(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counterparties per trader (HyperLogLog++, relative error ``rsd``)."""
    m = mapped_lines(spark, data_dir).where(F.col("trader_id").isNotNull() & F.col("counterparty_id").isNotNull())
    return m.groupBy("trader_id").agg(
        F.approx_count_distinct("counterparty_id", rsd).cast("double").alias("cptys")
    )


APPROX_DISTINCT_CPTY_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT trader_id, CAST(count(DISTINCT counterparty_id) AS DOUBLE) AS cptys
FROM m WHERE trader_id IS NOT NULL AND counterparty_id IS NOT NULL GROUP BY 1
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per currency.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial like any other and returns actual input values.
    """
    m = mapped_lines(spark, data_dir).where(F.col("trade_amount").isNotNull())
    q = F.percentile_approx(F.col("trade_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = m.groupBy(F.col("trade_ccy").alias("ccy")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("ccy", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


# --- daily limit breaches -------------------------------------------------------------

# Daily amount per trader and currency above which a trade is reported.
DEFAULT_DAILY_LIMIT = 1_000_000


def trader_limit_breaches(spark: SparkSession, data_dir: str, limit: int = DEFAULT_DAILY_LIMIT) -> DataFrame:
    """The first trade of each trader, trade date and currency whose running amount exceeds ``limit``.

    Lines with a trader, date, currency and amount count, in delivery order
    (landed_at, src_file, line_no); the running amount uses the skew-safe
    blocked running total, and the first breaching line per group is chosen
    with a grouped ``min_by``.
    """
    from ledgerflow.operators.ordered import running_total

    m = mapped_lines(spark, data_dir, keep=("src_file", "line_no", "landed_at")).where(
        F.col("trader_id").isNotNull() & F.col("trade_date").isNotNull()
        & F.col("trade_ccy").isNotNull() & F.col("trade_amount").isNotNull()
    )
    groups = ["trader_id", "trade_date", "trade_ccy"]
    running = running_total(m, "trade_amount", TRADE_LINE_ORDER, groups, "running_amount")
    over = running.where(F.col("running_amount") > F.lit(limit))
    first = over.groupBy(*groups).agg(
        F.min_by(F.struct("src_file", "line_no", "trade_amount", "running_amount"), F.col("_pos")).alias("b")
    )
    return first.select(
        *groups, "b.src_file", "b.line_no", "b.trade_amount",
        F.col("b.running_amount").cast("decimal(28,2)").alias("running_amount"),
        F.lit(limit).cast("decimal(28,2)").alias("daily_limit"),
    )


TRADER_LIMIT_BREACHES_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
r AS (SELECT *, sum(trade_amount) OVER (PARTITION BY trader_id, trade_date, trade_ccy
                                        ORDER BY landed_at, src_file, line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount,
             row_number() OVER (PARTITION BY trader_id, trade_date, trade_ccy
                                ORDER BY landed_at, src_file, line_no) AS k
      FROM m WHERE trader_id IS NOT NULL AND trade_date IS NOT NULL AND trade_ccy IS NOT NULL
               AND trade_amount IS NOT NULL)
SELECT trader_id, trade_date, trade_ccy, src_file, line_no, trade_amount,
       CAST(running_amount AS DECIMAL(28,2)) AS running_amount, CAST(1000000 AS DECIMAL(28,2)) AS daily_limit
FROM r WHERE running_amount > 1000000
QUALIFY row_number() OVER (PARTITION BY trader_id, trade_date, trade_ccy ORDER BY k) = 1
"""
