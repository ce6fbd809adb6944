"""Jobs on the relational trade table ("ledger") and its catalog copies.

The ledger is held as a catalog table over Parquet. Jobs that change it write
a complete new version to a fresh folder and then point the catalog table at
it, so every change is atomic for readers and the previous files stay intact.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.times import wall_clock
from ledgerflow.functions.trades import MAPPED_TRADE_COLUMNS, map_trades, mapped_trade_columns
from ledgerflow.operators.mapping import apply_mapping
from ledgerflow.operators.ordered import positions_across, sorted_positions
from ledgerflow.operators.validation import over_length_columns
from ledgerflow.operators.versions import TRADE_LINE_ORDER, latest_trade_lines
from ledgerflow.plans.trade_quality import DEFAULT_RUN_TIME, TRADE_TABLE_TEXT_LIMITS
from ledgerflow.plans.trade_sql import MAPPED_TRADE_ROWS_SQL
from ledgerflow.session import read_table, run_folder, table_path
from ledgerflow.sinks.catalog import insert_by_name

log = logging.getLogger(__name__)

LEDGER_COLUMNS = ["trade_id", "guid", *MAPPED_TRADE_COLUMNS, "loaded_at"]
# Column definitions of the catalog trade table (trade_id is generated on insert).
TRADE_TABLE_DDL = (
    "trade_id BIGINT, trade_type STRING, trade_amount DECIMAL(18,2), trade_ccy STRING, "
    "trade_date TIMESTAMP_NTZ, trader_id INT, counterparty_id INT"
)


def register_table(spark: SparkSession, name: str, path: str) -> str:
    """Register Parquet files at ``path`` as catalog table ``name`` (its files stay where they are)."""
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def table_name(prefix: str, folder: str) -> str:
    """A catalog table name unique to one run folder."""
    return f"{prefix}_{folder.rsplit('/', 1)[-1]}"


def swap_table_location(spark: SparkSession, table: str, new_path: str) -> None:
    """Point ``table`` at a fully written new version (one metadata change)."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_path}'")
    spark.catalog.refreshTable(table)


# --- reconcile ------------------------------------------------------------------------------

COMPARED = ["guid", *MAPPED_TRADE_COLUMNS]


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compared tuples whose number of copies differs between source and target.

    Both sides are tagged +1 / -1 and summed per tuple in one grouped aggregate
    (NULLs group together, map-side combining keeps hot tuples cheap).
    """
    tagged = source.select(*COMPARED, F.lit(1).alias("_d")).unionByName(
        target.select(*COMPARED, F.lit(-1).alias("_d"))
    )
    diff = tagged.groupBy(*COMPARED).agg(F.sum("_d").alias("_diff")).where(F.col("_diff") != 0)
    side = F.when(F.col("_diff") > 0, "source_only").otherwise("target_only")
    return diff.select(*COMPARED, side.alias("side"), F.abs("_diff").cast("bigint").alias("copies"))


def reconcile_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found on one side only between delivered lines and the trade table, with counts."""
    ledger = read_table(spark, data_dir, "trade_ledger")
    cutoff = ledger.agg(F.max("loaded_at")).first()[0]
    lines = read_table(spark, data_dir, "trade_rows")
    if cutoff is None:
        lines = lines.limit(0)
    else:
        lines = lines.where(F.col("landed_at") <= wall_clock(cutoff))
    source = map_trades(lines, keep=("guid",))
    target = ledger.select(*[F.col(c).cast("int") if c == "counterparty_id" else F.col(c) for c in COMPARED])
    return reconcile(source, target)


RECONCILE_LEDGER_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
s AS (SELECT guid, trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id, 1 AS d FROM m
      WHERE landed_at <= (SELECT max(loaded_at) FROM trade_ledger)
      UNION ALL
      SELECT guid, trade_type, trade_amount, trade_ccy, trade_date, trader_id, CAST(counterparty_id AS INTEGER), -1
      FROM trade_ledger),
g AS (SELECT guid, trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id, sum(d) AS diff
      FROM s GROUP BY ALL)
SELECT guid, trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id,
       CASE WHEN diff > 0 THEN 'source_only' ELSE 'target_only' END AS side, CAST(abs(diff) AS BIGINT) AS copies
FROM g WHERE diff <> 0
"""


# --- upsert merge -----------------------------------------------------------------------------

def merge_latest_trades(ledger: DataFrame, lines: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The trade table after merging the latest version of each delivered trade by guid.

    Matching rows (all rows of a guid loaded twice) take the source's six mapped
    values; other rows stay; unmatched guids are appended with new ids after the
    current maximum, numbered in delivery order, stamped with ``run_time``.
    """
    latest = latest_trade_lines(lines)
    source = latest.select("guid", *TRADE_LINE_ORDER, *[e.alias(n) for n, e in mapped_trade_columns().items()])
    src = source.select("guid", *[F.col(c).alias(f"_s_{c}") for c in MAPPED_TRADE_COLUMNS])
    # The source has one row per guid; _hit marks ledger rows that found theirs.
    flagged = ledger.join(src.withColumn("_hit", F.lit(True)), "guid", "left")
    updated = flagged.select(
        "trade_id", "guid",
        *[F.when(F.col("_hit"), F.col(f"_s_{c}")).otherwise(F.col(c)).cast(ledger.schema[c].dataType).alias(c)
          for c in MAPPED_TRADE_COLUMNS],
        "loaded_at",
    )
    max_id = ledger.agg(F.max("trade_id")).first()[0] or 0
    new = source.join(ledger.select("guid").where(F.col("guid").isNotNull()).distinct(), "guid", "left_anti")
    numbered = sorted_positions(new, TRADE_LINE_ORDER, name="_n")
    inserts = numbered.select(
        (F.lit(max_id) + F.col("_n") + 1).cast("bigint").alias("trade_id"), "guid",
        *[F.col(c).cast(ledger.schema[c].dataType).alias(c) for c in MAPPED_TRADE_COLUMNS],
        wall_clock(run_time).alias("loaded_at"),
    )
    return updated.unionByName(inserts)


def upsert_trades(spark: SparkSession, table: str, lines: DataFrame, folder: str, run_time: dt.datetime) -> DataFrame:
    """Merge ``lines`` into catalog table ``table`` as one atomic change (new version, then swap)."""
    current = spark.table(table)
    merge_latest_trades(current, lines, run_time).write.parquet(folder)
    swap_table_location(spark, table, folder)
    return spark.table(table)


def trade_upsert_merge(spark: SparkSession, data_dir: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The trade table after merging the latest delivered version of each trade by guid."""
    out = run_folder(spark, "trade_upsert_merge")
    table = register_table(spark, table_name("trade_ledger", out), table_path(data_dir, "trade_ledger"))
    return upsert_trades(spark, table, read_table(spark, data_dir, "trade_rows"), f"{out}/v1", run_time)


TRADE_UPSERT_MERGE_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
s AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY guid ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1),
u AS (SELECT l.trade_id, l.guid,
             CASE WHEN s.guid IS NULL THEN l.trade_type ELSE s.trade_type END AS trade_type,
             CASE WHEN s.guid IS NULL THEN l.trade_amount ELSE s.trade_amount END AS trade_amount,
             CASE WHEN s.guid IS NULL THEN l.trade_ccy ELSE s.trade_ccy END AS trade_ccy,
             CASE WHEN s.guid IS NULL THEN l.trade_date ELSE s.trade_date END AS trade_date,
             CASE WHEN s.guid IS NULL THEN l.trader_id ELSE s.trader_id END AS trader_id,
             CASE WHEN s.guid IS NULL THEN l.counterparty_id ELSE s.counterparty_id END AS counterparty_id,
             l.loaded_at
      FROM trade_ledger l LEFT JOIN s ON l.guid = s.guid),
i AS (SELECT (SELECT max(trade_id) FROM trade_ledger)
             + row_number() OVER (ORDER BY landed_at, src_file, line_no) AS trade_id,
             guid, trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id,
             TIMESTAMP '2021-06-30 12:00:00' AS loaded_at
      FROM s WHERE guid NOT IN (SELECT guid FROM trade_ledger WHERE guid IS NOT NULL))
SELECT * FROM u UNION ALL SELECT * FROM i
"""


# --- double loads ---------------------------------------------------------------------------

def double_loads(ledger: DataFrame) -> DataFrame:
    """Guids held by two or more rows: which row to keep, which to remove, whether they agree.

    Guids are counted first; only repeated guids go on to build id lists.
    """
    keyed = ledger.where(F.col("guid").isNotNull())
    repeated = keyed.groupBy("guid").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    rows = keyed.join(repeated.select("guid"), "guid", "left_semi")
    values = F.struct(*[F.col(c) for c in MAPPED_TRADE_COLUMNS])
    agg = rows.groupBy("guid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("trade_id").alias("kept_trade_id"),
        F.sort_array(F.collect_list("trade_id")).alias("_ids"),
        F.count_distinct(values).alias("_variants"),
    )
    return agg.select(
        "guid", "rows", "kept_trade_id", F.slice("_ids", 2, F.size("_ids")).alias("removed_ids"),
        (F.col("_variants") == 1).alias("same_values"),
    )


def ledger_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades loaded more than once into the trade table, with the rows to keep and remove."""
    return double_loads(read_table(spark, data_dir, "trade_ledger"))


LEDGER_DOUBLE_LOADS_SQL = """
SELECT guid, count(*) AS rows, min(trade_id) AS kept_trade_id,
       list_sort(list(trade_id))[2:] AS removed_ids,
       count(DISTINCT (trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id)) = 1 AS same_values
FROM trade_ledger WHERE guid IS NOT NULL GROUP BY guid HAVING count(*) >= 2
"""


# --- catalog copy ---------------------------------------------------------------------------

def catalog_trade_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the trade table into a second catalog table: trade_id as text, amount truncated.

    The source is read by its catalog name, mapped with a declarative column
    mapping (casting a decimal to a whole number drops the fraction toward zero)
    and appended by column name, so the target's column order does not matter.
    """
    out = run_folder(spark, "catalog_trade_copy")
    source = register_table(spark, table_name("trade", out), table_path(data_dir, "trade_ledger"))
    target = table_name("trade_copy", out)
    spark.sql(f"CREATE TABLE {target} (trade_amount BIGINT, trade_id STRING) USING parquet LOCATION '{out}/copy'")
    insert_by_name(apply_mapping(spark.table(source), COPY_MAPPING), target)
    return spark.table(target).select("trade_id", "trade_amount")


# The copy's mapping: (source column, source type, target column, target type).
COPY_MAPPING = [("trade_id", "long", "trade_id", "string"), ("trade_amount", "decimal", "trade_amount", "long")]


CATALOG_TRADE_COPY_SQL = """
SELECT CAST(trade_id AS VARCHAR) AS trade_id, CAST(trunc(trade_amount) AS BIGINT) AS trade_amount FROM trade_ledger
"""


# --- inserts into the catalog trade table ---------------------------------------------------

def create_trade_table(spark: SparkSession, name: str, path: str | None = None) -> str:
    """Create the catalog trade table if it does not exist yet, at ``path`` or in the warehouse."""
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TRADE_TABLE_DDL}) USING parquet{location}")
    return name


def insert_trades(spark: SparkSession, table: str, mapped: DataFrame, rejects: str) -> DataFrame:
    """Append mapped lines to ``table``, generating trade ids; over-long lines go to ``rejects``.

    Lines are tagged once and written to a staging folder; loadable rows get ids
    after the table's current maximum, in (src_file, line_no) order, are matched
    to the table's columns by name and inserted; rejects keep their src_file and
    line_no. Row counts of the table before and after are logged. Returns the
    inserted rows.
    """
    staged = f"{rejects}_staged"
    mapped.withColumn("reason", over_length_columns(TRADE_TABLE_TEXT_LIMITS)).write.parquet(staged)
    tagged = spark.read.parquet(staged)
    tagged.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason").write.parquet(rejects)
    ok = tagged.where(F.col("reason").isNull())
    start = spark.table(table).agg(F.max("trade_id")).first()[0] or 0
    numbered = positions_across(ok, "src_file", "line_no", name="_n")
    rows = numbered.withColumn("trade_id", (F.lit(start) + F.col("_n") + 1).cast("bigint"))
    before = spark.table(table).count()
    insert_by_name(rows, table)
    after = spark.table(table).count()
    log.info("trade table %s: %d rows before, %d after", table, before, after)
    return spark.table(table).where(F.col("trade_id") > F.lit(start))


def custom_step(frames: dict[str, DataFrame], step: Callable[[dict[str, DataFrame]], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Run a user step from named frames to named frames."""
    return step(frames)


def select_from_collection(frames: dict[str, DataFrame], name: str) -> DataFrame:
    """Pass one named output of a custom step on; the others are never computed."""
    return frames[name]


def clean_trades_step(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Custom step: map raw trade lines (strip, parse, type) and name the result ``cleaned``."""
    return {"cleaned": map_trades(frames["lines"], keep=("src_file", "line_no"))}


def trades_to_catalog_custom(
    spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None,
) -> DataFrame:
    """Clean lines in a named custom step, select its output, insert into the catalog trade table.

    Lines are added to ``table``, which is created on first use at ``path`` or in the
    warehouse. Without a name a new table is made. Returns the lines added.
    """
    out = run_folder(spark, "trades_to_catalog_custom")
    if table is None:
        table, path = table_name("trade", out), path or f"{out}/trade"
    create_trade_table(spark, table, path)
    frames = custom_step({"lines": read_table(spark, data_dir, "trade_rows")}, clean_trades_step)
    inserted = insert_trades(spark, table, select_from_collection(frames, "cleaned"), f"{out}/rejects")
    return inserted.select(*MAPPED_TRADE_COLUMNS)


ACCEPTED_TRADES_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL})
SELECT trade_type, trade_amount, trade_ccy, trade_date, trader_id, counterparty_id FROM m
WHERE coalesce(length(trade_type) <= 30, true) AND coalesce(length(trade_ccy) <= 3, true)
"""

TRADES_TO_CATALOG_CUSTOM_SQL = ACCEPTED_TRADES_SQL


# --- partitioned Parquet import with catalog update -----------------------------------------

def import_mapping(lines: DataFrame) -> DataFrame:
    """Raw text kept except amount (decimal) and cpty_id (bigint)."""
    from ledgerflow.functions.text import to_amount, to_int
    return lines.select(
        "guid", "trade_type", to_amount("amount").alias("amount"), "ccy", "trade_date", "trader_id",
        to_int("cpty_id", type_="bigint").alias("cpty_id"),
    )


def append_partitioned_table(spark: SparkSession, df: DataFrame, table: str, path: str | None, key: str) -> None:
    """Append ``df`` as Parquet partitioned by ``key`` and keep the catalog table in step.

    Creates the table on first use; later runs add any new columns to the table
    definition before appending and register the partitions they wrote.
    """
    if not spark.catalog.tableExists(table):
        location = {"path": path} if path else {}
        df.hint("rebalance", key).write.partitionBy(key).options(**location).mode("append").saveAsTable(table)
        return
    existing = {f.name for f in spark.table(table).schema}
    new_cols = [f for f in df.schema if f.name not in existing]
    if new_cols:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    target_cols = [f.name for f in spark.table(table).schema]
    aligned = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in target_cols])
    aligned.hint("rebalance", key).write.mode("append").insertInto(table)
    spark.sql(f"MSCK REPAIR TABLE {table}")


def import_trades_parquet_catalog(
    spark: SparkSession, data_dir: str, table: str | None = None, path: str | None = None,
) -> DataFrame:
    """Write raw trade lines as Parquet partitioned by raw ccy and register the catalog table.

    Lines are added to ``table``, which is created on first use at ``path`` or in the
    warehouse. Without a name a new table is made. Returns the whole table.
    """
    out = run_folder(spark, "import_trades_parquet_catalog")
    if table is None:
        table, path = table_name("trades_parquet", out), path or f"{out}/trades"
    append_partitioned_table(spark, import_mapping(read_table(spark, data_dir, "trade_rows")), table, path, "ccy")
    return spark.table(table).select("guid", "trade_type", "amount", "ccy", "trade_date", "trader_id", "cpty_id")


IMPORT_TRADES_PARQUET_CATALOG_SQL = r"""
SELECT guid, trade_type,
       CASE WHEN regexp_full_match(trim(amount, ' '), '-?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount,
       ccy, trade_date, trader_id,
       CASE WHEN regexp_full_match(trim(cpty_id, ' '), '[0-9]+') THEN TRY_CAST(trim(cpty_id, ' ') AS BIGINT) END AS cpty_id
FROM trade_rows
"""


# --- truncate and reload ------------------------------------------------------------------

def truncate_table(spark: SparkSession, table: str, empty_folder: str) -> None:
    """Empty ``table`` but keep its definition: point it at a new, empty location.

    Earlier files are left in place for audit or rollback, and readers switch
    from the old rows to the new location in one metadata change.
    """
    spark.createDataFrame([], spark.table(table).schema).write.parquet(empty_folder)
    swap_table_location(spark, table, empty_folder)


def truncate_and_reload(
    spark: SparkSession, table: str, lines: DataFrame, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Empty the trade table, then load every delivered line (over-long values rejected)."""
    truncate_table(spark, table, f"{folder}/table")
    mapped = map_trades(lines, keep=("src_file", "line_no", "guid"))
    mapped = mapped.withColumn("loaded_at", wall_clock(run_time))
    insert_trades(spark, table, mapped, f"{folder}/rejects")
    log.info("trade table %s holds %d rows after the reload", table, spark.table(table).count())
    return spark.table(table)


# --- reconciliation drift per load day ---------------------------------------------------------

def ledger_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day of the trade table: rows unchanged, changed, absent from the files, hand-entered.

    Each loaded row is compared with the latest delivered version of its guid
    (mapped, NULL equal to NULL). Delivered trades are reduced to one row per
    guid before the join, so the join has one row per guid on that side.
    """
    ledger = read_table(spark, data_dir, "trade_ledger")
    latest = latest_trade_lines(read_table(spark, data_dir, "trade_rows"))
    source = latest.select("guid", *[e.alias(f"_s_{n}") for n, e in mapped_trade_columns().items()]).withColumn(
        "_found", F.lit(True)
    )
    joined = ledger.join(source, "guid", "left")
    same = None
    for c in MAPPED_TRADE_COLUMNS:
        term = F.col(c).cast("string").eqNullSafe(F.col(f"_s_{c}").cast("string"))
        same = term if same is None else same & term
    status = (
        F.when(F.col("guid").isNull(), "hand_entered")
        .when(F.col("_found").isNull(), "absent")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    day = F.col("loaded_at").cast("date").cast("timestamp_ntz")
    return joined.groupBy(day.alias("load_day"), status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


LEDGER_DRIFT_BY_DAY_SQL = f"""
WITH m AS ({MAPPED_TRADE_ROWS_SQL}),
s AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY guid ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1)
SELECT date_trunc('day', l.loaded_at) AS load_day,
       CASE WHEN l.guid IS NULL THEN 'hand_entered'
            WHEN s.guid IS NULL THEN 'absent'
            WHEN l.trade_type IS NOT DISTINCT FROM s.trade_type AND l.trade_amount IS NOT DISTINCT FROM s.trade_amount
             AND l.trade_ccy IS NOT DISTINCT FROM s.trade_ccy AND l.trade_date IS NOT DISTINCT FROM s.trade_date
             AND l.trader_id IS NOT DISTINCT FROM s.trader_id
             AND l.counterparty_id IS NOT DISTINCT FROM CAST(s.counterparty_id AS BIGINT) THEN 'unchanged'
            ELSE 'changed' END AS status,
       count(*) AS rows
FROM trade_ledger l LEFT JOIN s ON l.guid = s.guid
GROUP BY 1, 2
"""
