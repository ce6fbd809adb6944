import pytest

from ledgerflow.sources.jdbc import jdbc_url


def test_urls():
    assert jdbc_url("mysql", "db", 3306, "trades") == "jdbc:mysql://db:3306/trades"
    assert jdbc_url("postgresql", "db", 5432, "trades") == "jdbc:postgresql://db:5432/trades"
    assert jdbc_url("sqlserver", "db", 1433, "trades") == "jdbc:sqlserver://db:1433;databaseName=trades"
    with pytest.raises(ValueError):
        jdbc_url("oracle", "db", 1, "x")


class _RecordingReader:
    """Stands in for ``spark.read`` and records JDBC calls (no database involved)."""

    def __init__(self, spark, bounds_row, tables=()):
        self.spark, self.bounds_row, self.tables, self.calls = spark, bounds_row, list(tables), []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               parts=numPartitions, props=properties))
        if "key_bounds" in table:
            return self.spark.createDataFrame([self.bounds_row], "lo long, hi long")
        if "matching_tables" in table:
            return self.spark.createDataFrame(self.tables, "table_schema string, table_name string")
        return self.spark.createDataFrame([], "x int")


class _SessionWithReader:
    def __init__(self, spark, reader):
        self._spark, self.read = spark, reader

    def __getattr__(self, name):
        return getattr(self._spark, name)


def test_range_read_uses_key_bounds(spark):
    from ledgerflow.sources.jdbc import read_in_ranges
    reader = _RecordingReader(spark, (5, 95))
    session = _SessionWithReader(spark, reader)
    # Made-up connection options for the test.
    props = {"user": "etl", "password": "not-a-secret"}
    read_in_ranges(session, "jdbc:postgresql://db:5432/trades", "trade", "trade_id", 4, props)
    bounds, scan = reader.calls
    assert "MIN(trade_id)" in bounds["table"] and bounds["props"] == props
    assert (scan["column"], scan["lower"], scan["upper"], scan["parts"]) == ("trade_id", 5, 96, 4)


def test_range_read_of_empty_table_reads_whole(spark):
    from ledgerflow.sources.jdbc import read_in_ranges
    reader = _RecordingReader(spark, (None, None))
    read_in_ranges(_SessionWithReader(spark, reader), "jdbc:mysql://db:3306/t", "trade", "trade_id", 8, {})
    assert reader.calls[-1]["column"] is None


def test_matching_tables_are_registered_with_prefix(spark):
    from ledgerflow.sources.jdbc import register_matching_tables
    reader = _RecordingReader(spark, (0, 0), tables=[("sales", "trade"), ("sales", "cpty")])
    created = []

    class _Session(_SessionWithReader):
        def sql(self, text):
            created.append(text)

    out = register_matching_tables(_Session(spark, reader), "jdbc:mysql://db:3306/sales", {"user": "u"},
                                   "sales", "%", "src_")
    assert sorted(r.catalog_name for r in out.collect()) == ["src_cpty", "src_trade"]
    assert all("USING jdbc" in c and "dbtable 'sales." in c for c in created)
    assert "LIKE 'sales'" in reader.calls[0]["table"] and "LIKE '%'" in reader.calls[0]["table"]
