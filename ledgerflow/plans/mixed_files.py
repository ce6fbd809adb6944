"""Load trade files whose layout changed over the years into one table.

The table grows with the layouts: a field that a new layout brings becomes a new column, and
rows loaded before it existed stay where they are and show NULL there. Layouts meet in the
table by field name, so the order of the loads does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.files import read_csv_text, text_schema, with_relative_path


@dataclass(frozen=True)
class Layout:
    """One layout of delivered files.

    ``format`` is ``csv`` (with a header line) or ``json`` (one object per line). ``fields`` are
    named as in the files; ``columns`` gives the table's name of those that are named otherwise.
    """

    format: str
    fields: tuple[str, ...]
    columns: dict[str, str] = field(default_factory=dict)


BOOKING_FIELDS = ("trade_type", "amount", "ccy", "trade_date", "trader_id", "cpty_id")
CSV_WITHOUT_GUID = Layout("csv", BOOKING_FIELDS)
CSV_WITH_GUID = Layout("csv", ("guid", *BOOKING_FIELDS))
JSON_LINES = Layout(
    "json", ("guid", "trade_type", "trade_amount", "ccy", "trade_date", "trader_id", "cpty_id"), {"trade_amount": "amount"}
)


def read_layout(spark: SparkSession, root: str, layout: Layout) -> DataFrame:
    """All lines of the files below ``root`` as text, under the table's names, with ``src_file``.

    Padding is kept and empty text is NULL. A header with other names or another order, or a line that is not a
    JSON object, is an error: such a file belongs to another layout.
    """
    if layout.format == "csv":
        lines = read_csv_text(spark, root, layout.fields, recursive=True, check_header=True)
    else:
        reader = spark.read.option("recursiveFileLookup", "true").option("mode", "FAILFAST")
        lines = reader.schema(text_schema(layout.fields)).json(root)
    named = [F.nullif(F.col(f), F.lit("")).alias(layout.columns.get(f, f)) for f in layout.fields]
    return with_relative_path(lines, root, "src_file").select("src_file", *named)


def load_files(spark: SparkSession, root: str, layout: Layout, table: str, out: str) -> DataFrame:
    """Add the files below ``root`` to catalog table ``table``; returns the table without its load column.

    The rows are written once, to ``out``, which must be new. Only then does the table take that
    folder as a partition of its own, so a load that fails adds nothing.
    """
    rows = read_layout(spark, root, layout)
    rows.write.parquet(out)
    columns = ", ".join(f"{c} string" for c in rows.columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, load string) USING parquet PARTITIONED BY (load)")
    new = [c for c in rows.columns if c not in spark.table(table).columns]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'{c} string' for c in new)})")
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (load = '{out.rsplit('/', 1)[-1]}') LOCATION '{out}'")
    return spark.table(table).drop("load")
