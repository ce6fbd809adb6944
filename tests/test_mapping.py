import pytest
from pyspark.sql import types as T

from ledgerflow.operators.aggregate import counted, group_aggregate
from ledgerflow.operators.mapping import apply_mapping, conform_to_table


def test_apply_mapping_selects_renames_and_casts(spark):
    # Made-up raw rows, one of them with values that do not parse.
    df = spark.createDataFrame([("12.50", "7", "x"), ("bad", "n", "y")], "amount string, trader string, extra string")
    out = apply_mapping(df, [("trader", "string", "trader_id", "int"), ("amount", "string", "trade_amount", "decimal")])
    assert out.columns == ["trader_id", "trade_amount"]
    assert [f.dataType.simpleString() for f in out.schema] == ["int", "decimal(18,2)"]
    rows = [tuple(r) for r in out.collect()]
    assert rows[0][0] == 7 and str(rows[0][1]) == "12.50" and rows[1] == (None, None)
    with pytest.raises(ValueError):
        apply_mapping(df, [("nope", "string", "x", "int")])


def test_conform_to_table(spark):
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("ccy", T.StringType()),
                           T.StructField("amount", T.DecimalType(18, 2)), T.StructField("note", T.StringType())])
    df = spark.createDataFrame([("EUR", "1.5"), ("EURO", None)], "ccy string, amount string")
    out = conform_to_table(df, target, varchar={"ccy": 3}, not_null=["amount"], generated=["id"])
    assert out.columns == ["ccy", "amount", "note", "_reject"]
    assert [r._reject for r in out.collect()] == [None, "ccy too long,amount is null"]


def test_group_aggregate_names_and_rejects(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5)], "k string, v int")
    out = group_aggregate(df, ["k"], [("v", "sum"), ("v", "max")])
    assert out.columns == ["k", "sum_v", "max_v"]
    assert sorted((r.k or "", r.sum_v) for r in out.collect()) == [("", 5), ("a", 3)]
    assert group_aggregate(df, [], [("v", "count")]).first()[0] == 3
    with pytest.raises(ValueError):
        group_aggregate(df, ["k"], [("v", "explode")])


def test_counted_observes_rows_during_write(spark):
    from ledgerflow.session import run_folder
    df, obs = counted(spark.range(123), "rows_written")
    df.write.parquet(run_folder(spark, "observe_test"))
    assert obs.get["rows"] == 123
