import hashlib
import re

from pyspark.sql import functions as F

from ledgerflow.llm.middle_filling import fill_in_middle, restored_text
from tests.llm.rows import documents, odd_rows, with_clashes


def by_hand(doc_id, text):
    """The same example from plain string slices."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, len(units), "plain", text, None, None)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return (doc_id, len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle))
    return (doc_id, len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle))


def check(df, rows):
    got = fill_in_middle(df).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted([tuple(r)[:6] for r in got], key=str) == sorted([by_hand(r[0], r[1]) for r in rows], key=str)
    assert sorted([r.restored for r in got]) == sorted([r[1] or "" for r in rows])


def test_odd_rows(spark):
    rows = odd_rows() + [(100 + i, text, "a") for i, text in enumerate(
        ["has <M> inside", "<<P", "a<S", "S>b", "é", "ab1cd\n\n", "\x00\x7f~", "日本語 text", "<" * 50, "P>S>M>" * 9])]
    check(documents(spark, rows), rows)
    check(with_clashes(documents(spark, rows)), rows)


def test_every_form_and_cut(spark):
    rows = [(i, "One, two <three> four.\n" * (i % 5), "a") for i in range(600)]
    df = documents(spark, rows)
    check(df, rows)
    assert {r.form for r in fill_in_middle(df).select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_one_very_long_text(spark):
    rows = [(5, "word, " * 1_500_000, "a"), (6, "short", "a")]
    check(documents(spark, rows), rows)


def test_supplied_documents(spark, sf001):
    df = spark.read.parquet(f"{sf001}/documents.parquet")
    check(df, [tuple(r) for r in df.select("doc_id", "text").collect()])


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
