from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerflow.operators.partitions import in_partitions


def test_thousands_of_partitions_make_a_flat_condition(spark):
    rows = spark.range(10_000).select((F.col("id") % 5000).cast("int").alias("day"), F.when(F.col("id") % 2 == 0, "x").alias("ccy"))
    assert rows.where(in_partitions([Row(day=i) for i in range(4000)])).count() == 8000
    assert rows.where(in_partitions([Row(ccy=None), Row(ccy="y")])).count() == 5000
    assert rows.where(in_partitions([Row(day=1, ccy=None), Row(day=2, ccy="x"), Row(day=3, ccy="x")])).count() == 4
    assert rows.where(in_partitions([])).count() == 0
