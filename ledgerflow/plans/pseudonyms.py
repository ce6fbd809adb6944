"""Accounts for analysts: a keyed pseudonym in place of each personal id."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_spaces
from ledgerflow.plans.accounts import standard_cpr
from ledgerflow.session import read_table, run_folder


def pseudonym(personal_id: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of the id under ``key``, as 64 hex digits; NULL has a pseudonym of its own.

    Whoever lacks the key cannot find an id by trying all of them. Spark prints the constants of
    its own functions in plans and event logs, so the key is used inside a Python function, which it does not print.
    """
    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        digest = lambda x: hmac.new(key, b"" if x is None else b"=" + x.encode(), hashlib.sha256).hexdigest()
        return pd.Series([digest(x) for x in ids], dtype=object)

    return keyed(personal_id)


def pseudonymize(accounts: DataFrame, key: bytes) -> DataFrame:
    """``accounts`` with ``person`` in place of ``cpr``; equal ids, in either way of writing, give equal persons."""
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    one_form = F.coalesce(standard_cpr(F.col("cpr")), strip_spaces("cpr"))
    return accounts.select(pseudonym(one_form, key).alias("person"), "balance", "ccy", "bank_account_id", "seq")


def pseudonymize_accounts(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Write a copy of the accounts without personal ids, and return it.

    Runs with the same ``key`` give the same pseudonyms. Without one, a key is drawn for this run and
    forgotten: its pseudonyms link rows of this copy only.
    """
    copy = pseudonymize(read_table(spark, data_dir, "accounts"), key or secrets.token_bytes(32))
    path = run_folder(spark, "pseudonymize_accounts")
    copy.write.parquet(path)
    return spark.read.schema(copy.schema).parquet(path)
