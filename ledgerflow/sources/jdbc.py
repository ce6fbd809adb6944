"""Relational databases over JDBC: connection URLs, parallel range reads, table discovery.

Connection options (user, password, driver) are passed in by the caller and
never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# URL prefixes of the supported engines.
JDBC_URL_FORMATS = {
    "mysql": "jdbc:mysql://{host}:{port}/{database}",
    "postgresql": "jdbc:postgresql://{host}:{port}/{database}",
    "sqlserver": "jdbc:sqlserver://{host}:{port};databaseName={database}",
}


def jdbc_url(engine: str, host: str, port: int, database: str) -> str:
    """The JDBC URL of ``database`` on ``host:port`` for ``engine``."""
    try:
        fmt = JDBC_URL_FORMATS[engine]
    except KeyError:
        raise ValueError(f"unsupported engine {engine!r}") from None
    return fmt.format(host=host, port=port, database=database)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str]) -> tuple:
    """Smallest and largest ``key`` of ``table``, computed inside the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) key_bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def read_in_ranges(
    spark: SparkSession, url: str, table: str, key: str, partitions: int, properties: dict[str, str],
    bounds: tuple | None = None,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of a numeric ``key``.

    The bounds only shape the ranges: Spark gives the first range every key
    below the lower bound and the last range every key above the upper bound
    (NULL keys included in the first), so each row is read exactly once even
    when the bounds are stale.
    """
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=properties)


def register_matching_tables(
    spark: SparkSession, url: str, properties: dict[str, str], schema_pattern: str, table_pattern: str,
    prefix: str,
) -> DataFrame:
    """Register every database table matching SQL LIKE patterns as catalog table ``<prefix><name>``.

    The table list comes from the database's information schema; empty tables
    are registered too. Returns (schema, table, catalog_name).
    """
    query = (
        "(SELECT table_schema, table_name FROM information_schema.tables "
        f"WHERE table_schema LIKE '{schema_pattern}' AND table_name LIKE '{table_pattern}') matching_tables"
    )
    found = spark.read.jdbc(url, query, properties=properties).collect()
    rows = []
    for r in found:
        name = f"{prefix}{r['table_name']}".lower()
        options = ", ".join(f"{k} '{v}'" for k, v in {**properties, "url": url,
                                                       "dbtable": f"{r['table_schema']}.{r['table_name']}"}.items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING jdbc OPTIONS ({options})")
        rows.append((r["table_schema"], r["table_name"], name))
    return spark.createDataFrame(rows, "schema string, table string, catalog_name string")
