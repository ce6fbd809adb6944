"""File sources: header CSV as text, headerless CSV with line positions, JSON.

CSV is read with an explicit all-text schema (no inference pass), quotes escaped
by doubling, and embedded line breaks allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def text_schema(columns: Sequence[str]) -> T.StructType:
    """A schema of text columns with the given names."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    header: bool = True,
    recursive: bool = False,
    extra_schema: Sequence[T.StructField] = (),
    multi_line: bool = True,
    check_header: bool = False,
) -> DataFrame:
    """Read CSV with every column as text, padding kept and empty fields NULL.

    ``recursive`` walks nested folders (and then does not discover ``key=value``
    partition folders); ``extra_schema`` declares partition columns when it does.
    Quoted fields may hold line breaks, which needs each file read whole by one
    task; for large sources known to have none, ``multi_line=False`` lets Spark
    split files across tasks. Columns are taken by position; with ``check_header``
    a file whose header names others is an error.
    """
    schema = T.StructType(list(text_schema(columns).fields) + list(extra_schema))
    reader = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
              .option("header", str(header).lower()).option("enforceSchema", str(not check_header).lower()).schema(schema))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def with_relative_path(df: DataFrame, root: str, name: str = "source_file") -> DataFrame:
    """Add the path of each row's file relative to ``root`` (percent-escapes decoded)."""
    root_path = root.split("://", 1)[-1] if "://" in root else root
    root_path = root_path.rstrip("/") + "/"
    pattern = r"^.*?\Q" + root_path + r"\E"
    rel = F.regexp_replace(F.col("_metadata.file_path"), pattern, "")
    return df.withColumn(name, decode_percent(rel))


def decode_percent(c):
    """Decode %XX escapes of a file URI; unlike form decoding, '+' stays '+'."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def read_json_array(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read files that each hold one top-level JSON array: one row per element."""
    return spark.read.option("multiLine", "true").schema(schema).json(paths)


def read_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the files below ``root`` (nested): ``src_file``, ``line`` and ``message``.

    ``src_file`` is relative to ``root``. ``message`` is the line as a VARIANT, or NULL if it is
    not exactly one JSON object. Each line keeps its own fields, in any order, so no schema is
    inferred and a field that few files have is not lost. Large files are split over tasks.
    """
    from ledgerflow.functions.feed import parse_message

    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    named = with_relative_path(lines, root, "src_file").select("src_file", F.col("value").alias("line"))
    # Parsed below explode, a line is parsed once, whatever is read from the message.
    return named.select("src_file", "line", F.explode(F.array(parse_message(F.col("line")))).alias("message"))


def with_line_positions(
    df: DataFrame, name: str = "pos", file_col: str | None = None, start_col: str | None = None,
) -> DataFrame:
    """Add each row's 0-based position within its file, from a frame fresh off a file scan.

    The file path and split start come from the scan's ``_metadata`` unless the
    frame already carries them (``file_col``, ``start_col``), as a streaming
    micro-batch must.

    Inside one file split rows arrive in file order, so the position is the
    split's starting offset plus the row's place within the split. The scan is
    checkpointed with a generated row id, the splits are summarised (one row per
    split) and a window over that summary gives each split its offset; no step
    orders the rows of a whole file in one task.
    """
    from pyspark.sql import Window

    from ledgerflow.session import shared_root

    shared_root(df.sparkSession)
    scanned = df.withColumns({
        "_file": F.col(file_col) if file_col else F.col("_metadata.file_path"),
        "_start": F.col(start_col) if start_col else F.col("_metadata.file_block_start"),
        "_mid": F.monotonically_increasing_id(),
    })
    if file_col:
        scanned = scanned.drop(file_col)
    if start_col:
        scanned = scanned.drop(start_col)
    scanned = scanned.checkpoint()
    splits = scanned.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = scanned.join(splits.select("_file", "_start", "_offset", "_first"), ["_file", "_start"])
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")
    return joined.withColumn(name, pos).drop("_start", "_mid", "_offset", "_first")


def relative_path(file_uri: str | F.Column, root: str):
    """Column: a file URI made relative to ``root`` (percent-escapes decoded)."""
    root_path = root.split("://", 1)[-1] if "://" in root else root
    root_path = root_path.rstrip("/") + "/"
    col = F.col(file_uri) if isinstance(file_uri, str) else file_uri
    return decode_percent(F.regexp_replace(col, r"^.*?\Q" + root_path + r"\E", ""))
