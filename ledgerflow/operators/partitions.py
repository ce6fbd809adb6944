"""Replace partitions of a catalog table, each in one step for its readers.

New files are written to a fresh folder first. Then the catalog is told where each changed
partition now lies; all others are neither read nor written. Earlier files stay in place, so a
run that fails half-way, or is repeated, leaves every partition either old or new.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import hadoop_fs


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def in_partitions(values: list[Row]) -> Column:
    """Rows of these partitions; on a catalog table, only their folders are listed and read.

    Values of the last key are looked up in one list, and the rest is nested as flat as it can
    be, so thousands of partitions make no deep condition.
    """
    last: dict[tuple, list] = {}
    for row in values:
        *outer, (key, value) = row.asDict().items()
        last.setdefault((*outer, key), []).append(value)
    return _any([reduce(Column.__and__, [_among(k, [v]) for k, v in outer], _among(key, found)) for (*outer, key), found in last.items()])


def _among(key: str, values: list) -> Column:
    listed = F.col(key).isin([v for v in values if v is not None])
    return F.col(key).isNull() | (F.col(key).isNotNull() & listed) if None in values else listed


def _any(conditions: list[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return _any(conditions[:half]) | _any(conditions[half:])


def _literal(value) -> str:
    return "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_partitions(rows: DataFrame, table: str, values: list[Row], folder: str) -> None:
    """Make ``rows`` the whole content of the partitions ``values`` of ``table``.

    ``values`` is as long as the list of changed partitions, which the catalog holds anyway. A
    partition of which ``rows`` has none becomes empty. ``folder`` must be new.
    """
    if not values:
        return
    spark = rows.sparkSession
    keys = partition_columns(spark, table)
    data = [f.name for f in spark.table(table).schema if f.name not in keys]
    numbers = spark.createDataFrame([(i, *[row[k] for k in keys]) for i, row in enumerate(values)],
                                    "part int, " + ", ".join(f"`_{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).select(*keys).schema))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    dealt = rows.join(F.broadcast(numbers), same).select("part", *data)
    # Splits a large partition over several tasks and puts small ones together.
    dealt.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
    fs, _ = hadoop_fs(spark, folder)
    for i, row in enumerate(values):
        path = f"{folder}/part={i}"
        fs.mkdirs(hadoop_fs(spark, path)[1])
        spec = ", ".join(f"`{k}` = {_literal(row[k])}" for k in keys)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def replace_partitions(rows: DataFrame, table: str, folder: str) -> list[Row]:
    """Replace every partition of ``table`` that ``rows`` has rows of; returns their values."""
    values = rows.select(*partition_columns(rows.sparkSession, table)).distinct().collect()
    write_partitions(rows, table, values, folder)
    return values


def erase_from_partitions(spark: SparkSession, table: str, column: str, keys: DataFrame, folder: str) -> list[Row]:
    """Remove the rows of ``table`` whose ``column`` equals a ``key`` of ``keys``.

    Only the partitions that hold such a row are written again; returns their values. Rows with a
    NULL in ``column`` stay.
    """
    rows = spark.table(table)
    erased = rows[column] == keys["key"]
    values = rows.join(keys, erased, "left_semi").select(*partition_columns(spark, table)).distinct().collect()
    write_partitions(rows.where(in_partitions(values)).join(keys, erased, "left_anti"), table, values, folder)
    return values
