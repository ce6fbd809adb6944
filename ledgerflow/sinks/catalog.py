"""Catalog table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` to catalog ``table``, matching columns by name.

    ``insertInto`` matches by position, so the frame is first put in the table's
    column order and cast to its types; table columns the frame lacks are NULL
    (a missing generated key is the caller's to fill).
    """
    target = df.sparkSession.table(table).schema
    aligned = df.select(*[
        (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target
    ])
    aligned.write.insertInto(table)
    df.sparkSession.catalog.refreshTable(table)
