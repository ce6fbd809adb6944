"""Counterparty master data: applying its change log, its history, incremental copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.changelog import apply_changes, validity_history
from ledgerflow.operators.progress import ProgressStore
from ledgerflow.operators.validation import over_length_columns
from ledgerflow.session import read_table

CPTY_FIELDS = ["short_name", "full_name", "external_id", "region"]
# The master's rows are valid from the start of the business calendar.
MASTER_VALID_FROM = dt.datetime(2021, 1, 1)


def cpty_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counterparties existing after the whole change log, with their last applied change."""
    master = read_table(spark, data_dir, "counterparties")
    changes = read_table(spark, data_dir, "cpty_updates")
    return apply_changes(master, changes, "cpty_id", CPTY_FIELDS, "changed_at", "change_id", seq_as="last_change_id")


_LAST_CHANGE_SQL = """
SELECT * FROM (
  SELECT DISTINCT change_id, cpty_id, upper(op) AS op, short_name, full_name, external_id, region, changed_at
  FROM cpty_updates WHERE upper(op) IN ('I', 'U', 'D'))
QUALIFY row_number() OVER (PARTITION BY cpty_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

CPTY_CURRENT_STATE_SQL = f"""
WITH l AS ({_LAST_CHANGE_SQL})
SELECT coalesce(l.cpty_id, m.cpty_id) AS cpty_id,
       CASE WHEN l.cpty_id IS NULL THEN m.short_name ELSE l.short_name END AS short_name,
       CASE WHEN l.cpty_id IS NULL THEN m.full_name ELSE l.full_name END AS full_name,
       CASE WHEN l.cpty_id IS NULL THEN m.external_id ELSE l.external_id END AS external_id,
       CASE WHEN l.cpty_id IS NULL THEN m.region ELSE l.region END AS region,
       l.change_id AS last_change_id
FROM counterparties m FULL OUTER JOIN l ON m.cpty_id = l.cpty_id
WHERE l.cpty_id IS NULL OR l.op <> 'D'
"""


def cpty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every counterparty with its validity interval."""
    master = read_table(spark, data_dir, "counterparties")
    changes = read_table(spark, data_dir, "cpty_updates")
    return validity_history(master, changes, "cpty_id", CPTY_FIELDS, "changed_at", "change_id", MASTER_VALID_FROM)


CPTY_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT change_id, cpty_id, upper(op) AS op, short_name, full_name, external_id, region, changed_at
           FROM cpty_updates WHERE upper(op) IN ('I', 'U', 'D')),
e AS (SELECT cpty_id, CAST(NULL AS BIGINT) AS opened_by, 'B' AS op, short_name, full_name, external_id, region,
             TIMESTAMP '2021-01-01 00:00:00' AS valid_from, 0 AS is_change FROM counterparties
      UNION ALL
      SELECT cpty_id, change_id, op, short_name, full_name, external_id, region, changed_at, 1 FROM c),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY cpty_id ORDER BY is_change, valid_from, opened_by) AS valid_to FROM e)
SELECT cpty_id, opened_by, short_name, full_name, external_id, region, valid_from, valid_to
FROM n WHERE op <> 'D'
"""


# --- incremental copy by key --------------------------------------------------------

# Widths of the counterparty table's text columns.
def cpty_change_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes in the counterparty log that do not fit the id's state just before them.

    A change applies a full image, so an id exists after an insert or update and
    not after a delete; before its first change it exists if the master holds it.
    Flags: ``insert_of_existing`` (insert of an id that exists),
    ``update_of_missing`` and ``delete_of_missing`` (update or delete of an id
    that does not exist, never created or already deleted). Exact copies count
    once; operations other than I, U, D (any case) are left out. Each change meets
    its predecessor through a position join, so a hot id is never one task's group.
    """
    from ledgerflow.operators.changelog import normalized_changes
    from ledgerflow.operators.ordered import previous_in_group

    changes = normalized_changes(read_table(spark, data_dir, "cpty_updates")).select(
        "change_id", "cpty_id", "op", "changed_at"
    ).distinct()
    state = F.struct(F.col("op").alias("op"), F.col("change_id").alias("change_id"))
    paired = previous_in_group(changes.withColumn("_state", state), "cpty_id", ["changed_at", "change_id"],
                               "_state", "_prev")
    master = read_table(spark, data_dir, "counterparties").select("cpty_id").distinct().withColumn("in_master", F.lit(True))
    joined = paired.join(master, "cpty_id", "left").withColumn("in_master", F.coalesce("in_master", F.lit(False)))
    existed = F.when(F.col("_prev").isNotNull(), F.col("_prev.op") != F.lit("D")).otherwise(F.col("in_master"))
    anomaly = (
        F.when((F.col("op") == "I") & existed, F.lit("insert_of_existing"))
        .when((F.col("op") == "U") & ~existed, F.lit("update_of_missing"))
        .when((F.col("op") == "D") & ~existed, F.lit("delete_of_missing"))
    )
    return joined.select(
        "change_id", "cpty_id", "op", "changed_at", anomaly.alias("anomaly"),
        F.col("_prev.change_id").alias("previous_change_id"), "in_master",
    ).where(F.col("anomaly").isNotNull())


CPTY_CHANGE_ANOMALIES_SQL = """
WITH c AS (SELECT DISTINCT change_id, cpty_id, upper(op) AS op, changed_at
           FROM cpty_updates WHERE upper(op) IN ('I', 'U', 'D')),
p AS (SELECT *, lag(op) OVER w AS prev_op, lag(change_id) OVER w AS previous_change_id,
             row_number() OVER w > 1 AS has_prev
      FROM c WINDOW w AS (PARTITION BY cpty_id ORDER BY changed_at ASC NULLS FIRST, change_id ASC NULLS FIRST)),
e AS (SELECT p.*, m.cpty_id IS NOT NULL AS in_master,
             CASE WHEN has_prev THEN prev_op <> 'D' ELSE m.cpty_id IS NOT NULL END AS existed
      FROM p LEFT JOIN (SELECT DISTINCT cpty_id FROM counterparties) m ON p.cpty_id = m.cpty_id),
a AS (SELECT change_id, cpty_id, op, changed_at,
             CASE WHEN op = 'I' AND existed THEN 'insert_of_existing'
                  WHEN op = 'U' AND NOT existed THEN 'update_of_missing'
                  WHEN op = 'D' AND NOT existed THEN 'delete_of_missing' END AS anomaly,
             previous_change_id, in_master FROM e)
SELECT * FROM a WHERE anomaly IS NOT NULL
"""


COUNTERPARTY_TEXT_LIMITS = [("shortname", 30), ("fullname", 100), ("extid", 50)]


def copy_new_counterparties(
    spark: SparkSession, source: DataFrame, target: str, rejects: str, progress: ProgressStore,
    job: str, run: int,
) -> int | None:
    """Copy source rows with ids above the job's high-water mark into ``target``.

    The run's upper id is fixed before reading; rows in (mark, upper] are mapped
    to the target's column names and over-long rows go to ``rejects`` (they are
    never retried, since the mark moves past them). Each run writes its own
    ``run=<n>`` folder in overwrite mode, so repeating a run whose progress was
    not saved replaces its rows instead of adding them. Progress is saved only
    after both writes succeed. Returns the new high-water mark.
    """
    last = progress.get(job, "counterparties")
    upper = source.agg(F.max("cpty_id")).first()[0]
    if upper is None or (last is not None and upper <= last):
        return last
    rows = source.where(F.col("cpty_id") <= F.lit(upper))
    if last is not None:
        rows = rows.where(F.col("cpty_id") > F.lit(last))
    mapped = rows.select(
        F.col("cpty_id").alias("counterpartyid"), F.col("short_name").alias("shortname"),
        F.col("full_name").alias("fullname"), F.col("external_id").alias("extid"),
    ).withColumn("reason", over_length_columns(COUNTERPARTY_TEXT_LIMITS))
    staged = f"{target}/_staged/run={run}"
    mapped.write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    written.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{target}/run={run}")
    written.where(F.col("reason").isNotNull()).select(
        F.col("counterpartyid").alias("cpty_id"), "reason"
    ).write.mode("overwrite").parquet(f"{rejects}/run={run}")
    progress.commit(job, "counterparties", int(upper))
    return int(upper)


# --- exposure per counterparty and currency --------------------------------------------------

def cpty_exposure_by_ccy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and traded amount per counterparty and currency, with the counterparty's current record.

    Each trade counts once, by its latest delivered line. Lines are reduced to one
    row per (counterparty, currency) before the join with the current master,
    which has one row per counterparty; lines with no known counterparty keep
    NULL name and region and ``known`` false.
    """
    from ledgerflow.functions.text import strip_spaces, to_amount, to_int
    from ledgerflow.operators.versions import TRADE_LINE_ORDER, latest_trade_lines

    lines = read_table(spark, data_dir, "trade_rows").select("guid", "amount", "ccy", "cpty_id", *TRADE_LINE_ORDER)
    latest = latest_trade_lines(lines).select(
        to_int("cpty_id").alias("counterparty_id"), strip_spaces("ccy").alias("trade_ccy"),
        to_amount("amount").alias("trade_amount"),
    )
    per_pair = latest.groupBy("counterparty_id", "trade_ccy").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("trade_amount").alias("sum_trade_amount")
    )
    current = cpty_current_state(spark, data_dir).select(
        F.col("cpty_id"), "short_name", "region"
    )
    joined = per_pair.join(current, per_pair["counterparty_id"] == current["cpty_id"], "left")
    return joined.select(
        "counterparty_id", "trade_ccy", "trades", "sum_trade_amount",
        F.col("cpty_id").isNotNull().alias("known"), "short_name", "region",
    )


def cpty_concentration_by_ccy(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per currency, the ``k`` counterparties with the largest traded amount and their shares.

    Each trade counts once, by its latest delivered line; lines without a parsed
    amount, currency or counterparty are left out. ``share`` is the counterparty's
    amount over the currency's total, ``cumulative_share`` adds the shares of the
    higher ranks; both are NULL when the total is zero. Ties rank the smaller id
    first. Lines are summed per (currency, counterparty) with map-side combining,
    so the ranking windows see one row per pair, bounded by the key space.
    """
    from pyspark.sql import Window

    from ledgerflow.functions.text import strip_spaces, to_amount, to_int
    from ledgerflow.operators.versions import TRADE_LINE_ORDER, latest_trade_lines

    lines = read_table(spark, data_dir, "trade_rows").select("guid", "amount", "ccy", "cpty_id", *TRADE_LINE_ORDER)
    latest = latest_trade_lines(lines).select(
        strip_spaces("ccy").alias("trade_ccy"), to_int("cpty_id").alias("counterparty_id"),
        to_amount("amount").alias("trade_amount"),
    ).where(F.col("trade_ccy").isNotNull() & F.col("counterparty_id").isNotNull() & F.col("trade_amount").isNotNull())
    pairs = latest.groupBy("trade_ccy", "counterparty_id").agg(F.sum("trade_amount").alias("amount"))
    ranked = Window.partitionBy("trade_ccy").orderBy(F.col("amount").desc(), F.col("counterparty_id").asc())
    upto = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("amount").over(Window.partitionBy("trade_ccy")).cast("double")

    def share_of(c):
        return F.when(total != 0, c.cast("double") / total)

    return pairs.select(
        "trade_ccy", F.row_number().over(ranked).cast("int").alias("rnk"), "counterparty_id", "amount",
        share_of(F.col("amount")).alias("share"), share_of(F.sum("amount").over(upto)).alias("cumulative_share"),
    ).where(F.col("rnk") <= k)


def _concentration_sql() -> str:
    from ledgerflow.plans.trade_sql import LATEST_TRADE_LINES_SQL, MAPPED_TRADE_ROWS_SQL
    return f"""
WITH trade_rows AS ({LATEST_TRADE_LINES_SQL}), m AS ({MAPPED_TRADE_ROWS_SQL}),
p AS (SELECT trade_ccy, counterparty_id, CAST(sum(trade_amount) AS DECIMAL(28,2)) AS amount FROM m
      WHERE trade_ccy IS NOT NULL AND counterparty_id IS NOT NULL AND trade_amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER w AS rnk,
             sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
             sum(amount) OVER (PARTITION BY trade_ccy) AS total
      FROM p WINDOW w AS (PARTITION BY trade_ccy ORDER BY amount DESC, counterparty_id))
SELECT trade_ccy, CAST(rnk AS INTEGER) AS rnk, counterparty_id, amount,
       CASE WHEN total <> 0 THEN CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CASE WHEN total <> 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share
FROM r WHERE rnk <= 5
"""


CPTY_CONCENTRATION_BY_CCY_SQL = _concentration_sql()


def _exposure_sql() -> str:
    from ledgerflow.plans.trade_sql import LATEST_TRADE_LINES_SQL, MAPPED_TRADE_ROWS_SQL
    return f"""
WITH trade_rows AS ({LATEST_TRADE_LINES_SQL}), m AS ({MAPPED_TRADE_ROWS_SQL}),
p AS (SELECT counterparty_id, trade_ccy, count(*) AS trades, CAST(sum(trade_amount) AS DECIMAL(28,2)) AS sum_trade_amount
      FROM m GROUP BY 1, 2),
c AS ({CPTY_CURRENT_STATE_SQL})
SELECT p.counterparty_id, p.trade_ccy, p.trades, p.sum_trade_amount, c.cpty_id IS NOT NULL AS known,
       c.short_name, c.region
FROM p LEFT JOIN c ON p.counterparty_id = c.cpty_id
"""


CPTY_EXPOSURE_BY_CCY_SQL = _exposure_sql()


# --- region clean-up --------------------------------------------------------------------------

def cpty_region_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties whose region text differs from its canonical form (trimmed, upper case).

    Works on the current master (after the change log), so fixes target what is
    live; NULL regions are not reported.
    """
    current = cpty_current_state(spark, data_dir)
    canonical = F.upper(F.trim(F.col("region")))
    return current.where(F.col("region").isNotNull() & (F.col("region") != canonical)).select(
        "cpty_id", "region", canonical.alias("canonical_region")
    )


CPTY_REGION_CLEANUP_SQL = f"""
SELECT cpty_id, region, upper(trim(region, ' ')) AS canonical_region
FROM ({CPTY_CURRENT_STATE_SQL})
WHERE region IS NOT NULL AND region <> upper(trim(region, ' '))
"""
