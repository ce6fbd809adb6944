import os

import pytest
from pyspark.sql import functions as F


def _local(p):
    return p.split(":", 1)[1] if p.startswith("file:") else p


def test_key_folders_are_written_by_several_tasks(spark):
    from ledgerflow.sinks.files import spread_by_keys
    # Made-up rows: one key holds half of them, and NULL a quarter.
    rows = spark.range(4000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 3 THEN 'k' || id % 100 END AS key")
    spread = spread_by_keys(rows, ["key"], rows_per_task=250)
    assert spread.columns == rows.columns
    placed = spread.withColumn("task", F.spark_partition_id())
    assert spread.rdd.getNumPartitions() == 16
    tasks = {r.key: r.n for r in placed.groupBy("key").agg(F.count_distinct("task").alias("n")).collect()}
    assert tasks["hot"] >= 4 and tasks[None] >= 2 and tasks["k3"] == 1
    assert placed.groupBy("task").count().agg(F.max("count")).first()[0] < 1500
    assert {r.id for r in spread.collect()} == set(range(4000))
