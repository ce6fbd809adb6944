"""Writing to relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(
    df: DataFrame, url: str, table: str, properties: dict[str, str], writers: int | None = None,
    batch_size: int = 1000, column_types: str | None = None,
) -> None:
    """Append rows to ``table`` (created with ``column_types`` if missing).

    ``writers`` caps the number of parallel connections; columns the frame
    does not carry (a generated key) are left to the database.
    """
    opts = dict(properties, batchsize=str(batch_size))
    if writers:
        opts["numPartitions"] = str(writers)
    if column_types:
        opts["createTableColumnTypes"] = column_types
    df.write.mode("append").jdbc(url, table, properties=opts)


def truncate_and_load(df: DataFrame, url: str, table: str, properties: dict[str, str], writers: int | None = None) -> None:
    """Empty ``table`` keeping its definition (TRUNCATE, not DROP), then load ``df``."""
    opts = dict(properties, truncate="true")
    if writers:
        opts["numPartitions"] = str(writers)
    df.write.mode("overwrite").jdbc(url, table, properties=opts)
