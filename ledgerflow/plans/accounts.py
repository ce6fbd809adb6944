"""Right-to-erasure jobs over bank accounts keyed by a personal id (cpr).

Accounts are rows in file order (``seq``). Erasure removes every row of a
personal id, including rows that share the id by accident, and writes a cleaned
copy; the source files are never modified.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_spaces
from ledgerflow.operators.aggregate import counted
from ledgerflow.operators.ordered import positions, rows_at_positions
from ledgerflow.session import read_table, run_folder, table_path
from ledgerflow.sinks.files import write_single_csv
from ledgerflow.sources.files import CSV_READ_OPTIONS

log = logging.getLogger(__name__)

ACCOUNT_COLUMNS = ["cpr", "balance", "ccy", "bank_account_id", "seq"]
ACCOUNT_SCHEMA = "cpr string, balance bigint, ccy string, bank_account_id bigint, seq bigint"


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


# --- positions in file order ----------------------------------------------------------

def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account row with its 0-based position by seq as the first column."""
    numbered = positions(_accounts(spark, data_dir), "seq", name="row_index")
    return numbered.select("row_index", *ACCOUNT_COLUMNS)


ACCOUNT_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY seq) - 1 AS row_index, cpr, balance, ccy, bank_account_id, seq
FROM accounts
"""

# Positions looked up by the registered jobs (0-based, in file order).
SAMPLE_POSITIONS = [2, 125, 500, 125000, 500000]
ERASURE_POSITIONS = [2, 125000, 500000]


def keys_at_positions(spark: SparkSession, data_dir: str, wanted: list[int] | None = None) -> DataFrame:
    """The personal id at each wanted position (positions past the end give no row)."""
    rows = rows_at_positions(_accounts(spark, data_dir), "seq", wanted or SAMPLE_POSITIONS)
    return rows.select("position", "seq", "cpr")


KEYS_AT_POSITIONS_SQL = """
SELECT position, seq, cpr FROM (
  SELECT row_number() OVER (ORDER BY seq) - 1 AS position, seq, cpr FROM accounts)
WHERE position IN (2, 125, 500, 125000, 500000)
"""


# --- erasure of the ids at sampled positions ----------------------------------------

def erase_keys(rows: DataFrame, keys: DataFrame, row_key: Column, key: str) -> DataFrame:
    """Rows whose key matches none of ``keys`` (anti join; NULL keys never match)."""
    return rows.join(keys, row_key == keys[key], "left_anti")


def erase_sampled_accounts(spark: SparkSession, data_dir: str, wanted: list[int] | None = None) -> DataFrame:
    """Erase every row sharing the cpr of the rows at the wanted positions; write one CSV.

    The keys come from at most ``len(wanted)`` rows, so broadcasting them is safe.
    Row counts before and after are taken while the cleaned file is written.
    """
    out = run_folder(spark, "erase_sampled_accounts")
    accounts = _accounts(spark, data_dir)
    keys = rows_at_positions(accounts, "seq", wanted or ERASURE_POSITIONS).select(F.col("cpr").alias("key"))
    # The keys are stored once so the erasure and its report use the same set.
    keys.distinct().write.parquet(f"{out}/erased_keys")
    keys = spark.read.parquet(f"{out}/erased_keys")
    # Both counts are observed while the cleaned file is written: no extra scans.
    source, before = counted(accounts, "accounts_before")
    kept, after = counted(erase_keys(source, F.broadcast(keys), source["cpr"], "key"), "accounts_after")
    write_single_csv(kept, out, "accounts-cleaned")
    log.info("erasure: %d rows before, %d after; keys in %s/erased_keys", before.get["rows"], after.get["rows"], out)
    return spark.read.options(**CSV_READ_OPTIONS).option("header", "true").schema(ACCOUNT_SCHEMA).csv(
        f"{out}/accounts-cleaned.csv"
    )


ERASE_SAMPLED_ACCOUNTS_SQL = """
WITH k AS (SELECT cpr FROM (
  SELECT row_number() OVER (ORDER BY seq) - 1 AS position, cpr FROM accounts)
  WHERE position IN (2, 125000, 500000))
SELECT * FROM accounts WHERE cpr NOT IN (SELECT cpr FROM k)
"""


# --- erasure requests -------------------------------------------------------------------

def requested_ids(requests: DataFrame) -> DataFrame:
    """Distinct personal ids named by erasure requests, spaces stripped."""
    return requests.select(strip_spaces("cpr").alias("key")).distinct()


def erase_requested(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Account rows matched by no request (stripped cpr equal as text)."""
    return erase_keys(accounts, requested_ids(requests), strip_spaces(accounts["cpr"]), "key")


def erase_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every account row of every requested personal id and switch to the cleaned copy.

    The cleaned copy is written and counted first; only then does the ``accounts``
    catalog table point at it, so readers never see a partial table and the
    original files stay where they are. Requests that matched nothing are
    written next to the copy.
    """
    out = run_folder(spark, "erase_personal_data")
    accounts = _accounts(spark, data_dir)
    requests = read_table(spark, data_dir, "erasure_requests")
    table = f"accounts_{out.rsplit('/', 1)[-1]}"
    spark.catalog.createTable(table, path=table_path(data_dir, "accounts"), source="parquet")
    source, before = counted(spark.table(table), "accounts_before")
    cleaned, after = counted(erase_requested(source, requests), "accounts_after")
    cleaned.write.parquet(f"{out}/accounts")
    matches = strip_spaces(accounts["cpr"]) == F.col("key")
    erased = accounts.join(requested_ids(requests), matches, "left_semi").count()
    if before.get["rows"] - erased != after.get["rows"]:
        raise RuntimeError(f"{before.get['rows']} rows less {erased} to erase do not leave {after.get['rows']}")
    unmatched = requests.join(
        accounts.select(strip_spaces("cpr").alias("key")).distinct(),
        strip_spaces(requests["cpr"]) == F.col("key"), "left_anti",
    )
    unmatched.write.parquet(f"{out}/unmatched_requests")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{out}/accounts'")
    spark.catalog.refreshTable(table)
    log.info("erasure by request: %d rows before, %d after, %d requests matched nothing",
             before.get["rows"], after.get["rows"], spark.read.parquet(f"{out}/unmatched_requests").count())
    return spark.table(table)


ERASE_PERSONAL_DATA_SQL = """
SELECT * FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM erasure_requests r WHERE trim(r.cpr, ' ') = trim(a.cpr, ' '))
"""


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: how many account rows it matches, and whether it is the first for its id.

    Accounts are counted per stripped id before the join, so the join sees one
    row per id on each side.
    """
    accounts = _accounts(spark, data_dir)
    requests = read_table(spark, data_dir, "erasure_requests").withColumn("key", strip_spaces("cpr"))
    per_id = accounts.groupBy(strip_spaces("cpr").alias("key")).agg(F.count(F.lit(1)).alias("matched_rows"))
    first = requests.groupBy("key").agg(F.min("request_id").alias("first_id"))
    return (
        requests.join(per_id, "key", "left").join(first, "key")
        .select(
            "request_id", "cpr",
            F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
            (F.col("request_id") == F.col("first_id")).alias("first_request"),
        )
    )


ERASURE_AUDIT_SQL = """
SELECT r.request_id, r.cpr,
       (SELECT count(*) FROM accounts a WHERE trim(a.cpr, ' ') = trim(r.cpr, ' ')) AS matched_rows,
       NOT EXISTS (SELECT 1 FROM erasure_requests o
                   WHERE trim(o.cpr, ' ') = trim(r.cpr, ' ') AND o.request_id < r.request_id) AS first_request
FROM erasure_requests r
"""


def shared_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank accounts held by two or more personal ids, for account-holder review.

    Per bank account (NULL left out): rows, distinct holders (cpr with spaces
    stripped; NULL cpr not a holder), distinct currencies (spaces stripped, upper
    case; NULL not counted) and the summed balance (NULL balances add nothing).
    One grouped aggregate; the distinct counts are de-duplicated map-side, so a
    busy account is reduced on every input partition before its shuffle.
    """
    accounts = _accounts(spark, data_dir).where(F.col("bank_account_id").isNotNull())
    per_account = accounts.groupBy("bank_account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(strip_spaces("cpr")).alias("holders"),
        F.count_distinct(F.upper(strip_spaces("ccy"))).alias("currencies"),
        F.sum("balance").alias("total_balance"),
    )
    return per_account.where(F.col("holders") >= 2)


SHARED_BANK_ACCOUNTS_SQL = """
SELECT bank_account_id, count(*) AS rows, count(DISTINCT trim(cpr, ' ')) AS holders,
       count(DISTINCT upper(trim(ccy, ' '))) AS currencies, sum(balance)::BIGINT AS total_balance
FROM accounts WHERE bank_account_id IS NOT NULL
GROUP BY bank_account_id HAVING count(DISTINCT trim(cpr, ' ')) >= 2
"""


def account_balance_by_ccy_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows and balances per currency before and after erasing every requested id.

    Confirms that an erasure run removed only the requested holders: per currency
    (spaces stripped, upper case; NULL kept as its own group) the rows and summed
    balance before, after, and erased. NULL balances count as rows but add nothing.
    Rows are first reduced to one per (personal id, currency) with map-side partial
    sums, so an id holding a large share of the rows costs one row per task in the
    shuffle; the distinct requested ids then mark each reduced row as erased or kept.
    """
    ccy = F.upper(strip_spaces("ccy"))
    per_id = _accounts(spark, data_dir).groupBy(strip_spaces("cpr").alias("key"), ccy.alias("ccy")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("balance").alias("_balance")
    )
    requested = requested_ids(read_table(spark, data_dir, "erasure_requests")).withColumn("_erased", F.lit(True))
    marked = per_id.join(requested, "key", "left").withColumn("_erased", F.coalesce("_erased", F.lit(False)))

    def total(c: str, erased: bool | None) -> Column:
        picked = F.col(c) if erased is None else F.when(F.col("_erased") == F.lit(erased), F.col(c))
        return F.coalesce(F.sum(picked), F.lit(0)).cast("bigint")

    return marked.groupBy("ccy").agg(
        total("_rows", None).alias("rows_before"), total("_balance", None).alias("balance_before"),
        total("_rows", False).alias("rows_after"), total("_balance", False).alias("balance_after"),
        total("_rows", True).alias("rows_erased"), total("_balance", True).alias("balance_erased"),
    )


ACCOUNT_BALANCE_BY_CCY_AFTER_ERASURE_SQL = """
WITH a AS (
  SELECT upper(trim(ccy, ' ')) AS ccy, balance,
         EXISTS (SELECT 1 FROM erasure_requests r WHERE trim(r.cpr, ' ') = trim(x.cpr, ' ')) AS erased
  FROM accounts x)
SELECT ccy,
       count(*) AS rows_before, coalesce(sum(balance), 0)::BIGINT AS balance_before,
       count(*) FILTER (WHERE NOT erased) AS rows_after,
       coalesce(sum(balance) FILTER (WHERE NOT erased), 0)::BIGINT AS balance_after,
       count(*) FILTER (WHERE erased) AS rows_erased,
       coalesce(sum(balance) FILTER (WHERE erased), 0)::BIGINT AS balance_erased
FROM a GROUP BY ccy
"""


# --- id formats -------------------------------------------------------------------------

def standard_cpr(c: Column) -> Column:
    """DD-MM-YY-NNNN text kept, ten bare digits given dashes, anything else NULL."""
    s = strip_spaces(c)
    dashed = s.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{4}\z")
    bare = s.rlike(r"^[0-9]{10}\z")
    with_dashes = F.concat_ws("-", F.substring(s, 1, 2), F.substring(s, 3, 2), F.substring(s, 5, 2), F.substring(s, 7, 4))
    return F.when(dashed, s).when(bare, with_dashes)


def normalize_cpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's cpr as stored and in the standard zero-padded dashed form."""
    accounts = _accounts(spark, data_dir)
    return accounts.select("seq", "cpr", standard_cpr(F.col("cpr")).alias("cpr_std"))


NORMALIZE_CPR_SQL = r"""
SELECT seq, cpr,
       CASE WHEN regexp_full_match(trim(cpr, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN trim(cpr, ' ')
            WHEN regexp_full_match(trim(cpr, ' '), '[0-9]{10}')
            THEN substr(trim(cpr, ' '), 1, 2) || '-' || substr(trim(cpr, ' '), 3, 2) || '-'
                 || substr(trim(cpr, ' '), 5, 2) || '-' || substr(trim(cpr, ' '), 7, 4) END AS cpr_std
FROM accounts
"""


def shared_cpr_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal ids held by two or more rows, with their accounts and row seqs.

    Ids are counted first and only repeated ids are carried on, so the lists are
    built for the few shared ids, not for every account row. The lists combine
    map-side, but an id's ``seqs`` holds all of its rows by definition, so an id
    shared by a large share of the table yields one row of that size.
    """
    accounts = _accounts(spark, data_dir).withColumn("key", strip_spaces("cpr"))
    shared = accounts.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    rows = accounts.join(shared.select("key"), "key", "left_semi")
    return rows.groupBy(F.col("key").alias("cpr")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("bank_account_id").alias("accounts"),
        F.sort_array(F.collect_list("seq")).alias("seqs"),
    )


SHARED_CPR_ACCOUNTS_SQL = """
SELECT trim(cpr, ' ') AS cpr, count(*) AS rows, count(DISTINCT bank_account_id) AS accounts,
       list_sort(list(seq)) AS seqs
FROM accounts GROUP BY 1 HAVING count(*) >= 2
"""
