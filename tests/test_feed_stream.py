from ledgerflow.session import run_folder
from ledgerflow.streaming import feed


def _land(spark, folder, messages):
    rows = [(i, line, "c", None) for i, line in messages]
    spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_lines_of_one_file_are_parsed_by_several_tasks(spark):
    # Made-up messages in a single file.
    out = run_folder(spark, "one_file_test")
    _land(spark, f"{out}/landing", [(i, '{"guid": "g%d"}' % i) for i in range(1000)])
    parts = []
    feed.parsed_feed_stream(spark, f"{out}/landing").writeStream.foreachBatch(lambda batch, _: parts.append(
        batch.selectExpr("spark_partition_id() AS task").distinct().count())).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert parts == [spark.sparkContext.defaultParallelism]
