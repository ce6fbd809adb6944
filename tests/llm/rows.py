"""Small document tables made up for the tests."""

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use themselves; they must not disturb anything.
CLASHES = ["size", "key", "bin", "site", "common", "words", "lines", "digest", "keep_id", "group_size", "label", "s", "left"]


def documents(spark, rows):
    """A documents table from ``(doc_id, text, source)`` or ``(doc_id, text, source, lang)`` rows."""
    full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2], len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def odd_rows():
    """NULLs in every column, empty, blank and very long texts, ties, repeated rows."""
    long = " ".join(f"word{i % 977}" for i in range(40_000))
    return [
        (1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (None, "no id here at all", "b"), (4, "same text", "a"),
        (5, "same text", "a"), (5, "same text", "a"), (6, "SAME text", "b"), (7, long, "b"), (8, "É only É", None),
        (9, "é only É", None), (10, "12345", "c"), (11, "퟿ \U0001f600 x", "c"), (None, None, None),
    ]


def with_clashes(df):
    """The same table with extra columns named as an operator's own."""
    from pyspark.sql import functions as F

    return df.select("*", *[F.lit("extra").alias(c) for c in CLASHES])
