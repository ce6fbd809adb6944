"""Counterparties as they stood at a trade's date, merged where entered twice, and screened by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.as_of import last_change_as_of
from ledgerflow.session import read_table, run_folder

RECORD_FIELDS = ["short_name", "full_name", "external_id", "region"]


def existing_counterparties(master: DataFrame, changes: DataFrame) -> DataFrame:
    """The counterparties after all changes: the last one decides, and ``D`` in either case removes."""
    last = changes.groupBy("cpty_id").agg(F.max(F.struct("changed_at", "change_id", "op", *RECORD_FIELDS)).alias("_last"))
    changed = F.col("_last").isNotNull()
    both = master.select("cpty_id", *RECORD_FIELDS).join(last, "cpty_id", "full_outer").where(~changed | (F.upper("_last.op") != "D"))
    return both.select("cpty_id", *[F.when(changed, F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in RECORD_FIELDS])


def compared_name(name: Column | str) -> Column:
    """Lower case, every run of spaces as one, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


# --- as of the trade date ---------------------------------------------------------------------

def trades_with_cpty_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade of the trade table with its counterparty's name and region on the trade date.

    Without a change up to that date, the master record counts. ``known`` is false, and name and
    region are NULL, if the counterparty did not exist then or the trade lacks a date or an id.
    Counterparties are looked up once for each date on which they traded, not for each trade.
    """
    ledger = read_table(spark, data_dir, "trade_ledger")
    changes = read_table(spark, data_dir, "cpty_updates").select("cpty_id", "changed_at", "change_id", "op", "full_name", "region")
    master = read_table(spark, data_dir, "counterparties").select("cpty_id", "full_name", "region")
    asked = ledger.select(F.col("counterparty_id").alias("cpty_id"), "trade_date")
    then = last_change_as_of(asked, changes, "cpty_id", "trade_date", ["changed_at", "change_id"], "_then")
    changed = F.col("_then").isNotNull()
    records = then.join(master.withColumn("_listed", F.lit(True)), "cpty_id", "left").where(
        F.when(changed, F.upper("_then.op") != "D").otherwise(F.col("_listed"))
    ).select(
        F.col("cpty_id").alias("counterparty_id"), "trade_date", F.lit(True).alias("known"),
        *[F.when(changed, F.col(f"_then.{c}")).otherwise(F.col(c)).alias(c) for c in ("full_name", "region")],
    )
    return ledger.join(records, ["counterparty_id", "trade_date"], "left").select(
        "trade_id", "trade_date", "counterparty_id", "trade_ccy", "trade_amount", "full_name", "region",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


TRADES_WITH_CPTY_AS_OF_SQL = """
WITH l AS (SELECT *, row_number() OVER () AS n FROM trade_ledger),
j AS (SELECT l.*, c.change_id, c.op, c.full_name AS new_name, c.region AS new_region
      FROM l LEFT JOIN cpty_updates c ON c.cpty_id = l.counterparty_id AND c.changed_at <= l.trade_date
      QUALIFY row_number() OVER (PARTITION BY n ORDER BY c.changed_at DESC NULLS LAST, c.change_id DESC) = 1),
k AS (SELECT j.*, m.full_name, m.region,
             CASE WHEN trade_date IS NULL OR counterparty_id IS NULL THEN false
                  WHEN change_id IS NOT NULL THEN upper(op) <> 'D' ELSE m.cpty_id IS NOT NULL END AS known
      FROM j LEFT JOIN counterparties m ON m.cpty_id = j.counterparty_id)
SELECT trade_id, trade_date, counterparty_id, trade_ccy, trade_amount,
       CASE WHEN known THEN CASE WHEN change_id IS NULL THEN full_name ELSE new_name END END AS full_name,
       CASE WHEN known THEN CASE WHEN change_id IS NULL THEN region ELSE new_region END END AS region, known
FROM k
"""


# --- duplicates -------------------------------------------------------------------------------

def duplicate_counterparties(existing: DataFrame) -> DataFrame:
    """Counterparties that share their name with another: ``cpty_id``, own ``full_name``, and the merged record.

    The record keeps the smallest id (``kept_id``) and takes ``external_id`` and ``region`` each from the
    smallest id that has one. Names are compared by :func:`compared_name`; missing names have no duplicates.
    """
    named = existing.withColumn("_name", compared_name("full_name")).where("_name != ''")
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("cpty_id"))).alias(c)
    groups = named.groupBy("_name").agg(
        F.min("cpty_id").alias("kept_id"), first("external_id"), first("region"), F.count(F.lit(1)).alias("_ids")
    ).where("_ids > 1")
    return named.select("cpty_id", "full_name", "_name").join(groups, "_name").drop("_name", "_ids")


def merge_counterparties(existing: DataFrame, ledger: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write, below ``out``, the counterparties without duplicates and the trades with the ids that stay.

    Returns ``duplicates`` (see :func:`duplicate_counterparties`), ``counterparties`` and ``trades``.
    The sources are left as they are, and merging the results again changes nothing.
    """
    spark = existing.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    duplicates = written(duplicate_counterparties(existing), "duplicates")
    merged = duplicates.select("cpty_id", "kept_id", *[F.col(c).alias(f"_{c}") for c in ("external_id", "region")])
    stays = F.col("kept_id").isNull() | (F.col("kept_id") == F.col("cpty_id"))
    field = lambda c: F.coalesce(f"_{c}", c).alias(c) if c in ("external_id", "region") else F.col(c)
    counterparties = existing.join(merged, "cpty_id", "left").where(stays).select("cpty_id", *map(field, RECORD_FIELDS))
    moved = duplicates.where("cpty_id != kept_id").select(F.col("cpty_id").alias("counterparty_id"), "kept_id")
    trades = ledger.join(moved, "counterparty_id", "left").withColumn("counterparty_id", F.coalesce("kept_id", "counterparty_id"))
    return {
        "duplicates": duplicates,
        "counterparties": written(counterparties, "counterparties"),
        "trades": written(trades.select(ledger.columns), "trades"),
    }


def merge_duplicate_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counterparties of one name, and report each with the id that stays and its number of trades."""
    existing = existing_counterparties(read_table(spark, data_dir, "counterparties"), read_table(spark, data_dir, "cpty_updates"))
    ledger = read_table(spark, data_dir, "trade_ledger")
    duplicates = merge_counterparties(existing, ledger, run_folder(spark, "merge_duplicate_counterparties"))["duplicates"]
    counts = ledger.groupBy(F.col("counterparty_id").alias("cpty_id")).agg(F.count(F.lit(1)).alias("trades"))
    return duplicates.join(counts, "cpty_id", "left").select(
        "cpty_id", "kept_id", "full_name", "external_id", "region", F.coalesce("trades", F.lit(0)).alias("trades")
    )


EXISTING_COUNTERPARTIES_SQL = """
SELECT coalesce(l.cpty_id, m.cpty_id) AS cpty_id,
       CASE WHEN l.cpty_id IS NULL THEN m.full_name ELSE l.full_name END AS full_name,
       CASE WHEN l.cpty_id IS NULL THEN m.external_id ELSE l.external_id END AS external_id,
       CASE WHEN l.cpty_id IS NULL THEN m.region ELSE l.region END AS region
FROM counterparties m FULL OUTER JOIN (
  SELECT * FROM cpty_updates QUALIFY row_number() OVER (PARTITION BY cpty_id ORDER BY changed_at DESC, change_id DESC) = 1
) l ON m.cpty_id = l.cpty_id
WHERE l.cpty_id IS NULL OR upper(l.op) <> 'D'
"""

MERGE_DUPLICATE_COUNTERPARTIES_SQL = f"""
WITH e AS ({EXISTING_COUNTERPARTIES_SQL}),
n AS (SELECT *, trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' ') AS name FROM e),
g AS (SELECT name, min(cpty_id) AS kept_id, arg_min(external_id, cpty_id) FILTER (external_id IS NOT NULL) AS external_id,
             arg_min(region, cpty_id) FILTER (region IS NOT NULL) AS region
      FROM n WHERE name <> '' GROUP BY name HAVING count(*) > 1)
SELECT n.cpty_id, g.kept_id, n.full_name, g.external_id, g.region,
       (SELECT count(*) FROM trade_ledger t WHERE t.counterparty_id = n.cpty_id) AS trades
FROM n JOIN g ON n.name = g.name
"""


# --- watch list -------------------------------------------------------------------------------

def _with_one_left_out(name: Column) -> Column:
    """The name, and what is left of it without each of its characters."""
    length = F.char_length(name)
    shorter = F.transform(F.sequence(F.lit(1), length), lambda i: F.concat(name.substr(F.lit(1), i - 1), name.substr(i + 1, length)))
    return F.array_distinct(F.array_append(shorter, name))


def names_within_one_edit(names: DataFrame, listed: DataFrame) -> DataFrame:
    """Pairs ``name, listed_name, edits`` of equal names, or of names that one changed character makes equal.

    Both frames hold distinct, non-empty names, in columns ``name`` and ``listed_name``. Names one edit
    apart become equal when a character is left out of the longer one, or out of both at the place
    that differs. An equi-join on these shortened forms thus finds every match, and few other pairs. The
    work for one name grows with the square of its length.
    """
    forms = [df.select(c, F.explode(_with_one_left_out(F.col(c))).alias("_form")) for df, c in ((names, "name"), (listed, "listed_name"))]
    pairs = forms[0].join(forms[1], "_form").select("name", "listed_name").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "listed_name")).where("edits <= 1")


def screen_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing counterparties whose name is on the watch list, as a name or an alias, or one character off.

    ``hits`` counts the entries of the list with that name. Case and extra spaces do not matter.
    """
    existing = existing_counterparties(read_table(spark, data_dir, "counterparties"), read_table(spark, data_dir, "cpty_updates"))
    named = existing.select("cpty_id", "full_name", compared_name("full_name").alias("name")).where("name != ''")
    entries = read_table(spark, data_dir, "sparse_records").select(F.explode(F.array("c2", "c3")).alias("entry"))
    listed = entries.groupBy(compared_name("entry").alias("listed_name")).agg(F.count(F.lit(1)).alias("hits")).where("listed_name != ''")
    matches = names_within_one_edit(named.select("name").distinct(), listed.select("listed_name"))
    return named.join(matches, "name").join(listed, "listed_name").select("cpty_id", "listed_name", "full_name", "edits", "hits")
