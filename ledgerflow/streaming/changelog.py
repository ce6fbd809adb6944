"""Streaming: keep the counterparty table current from its change log.

Each micro-batch of changes is applied to the table as one merge: per key the
newest change wins, by (changed_at, change_id), against what the table already
holds. The table remembers the version of every key's last change, deleted
keys included, so a change arriving late never overrides a newer one and a
late update never revives a deleted counterparty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.changelog import DELETE_OP, normalized_changes
from ledgerflow.streaming.batches import ANY_AGE, complete_batches, latest_snapshot, write_batch

CHANGE_SCHEMA = (
    "change_id bigint, cpty_id bigint, op string, short_name string, full_name string, external_id string, "
    "region string, changed_at timestamp_ntz"
)


def state_schema(key: str, fields: Sequence[str]) -> str:
    """Schema of the upsert state: key, text fields, version of the last change and a delete flag."""
    cols = ", ".join(f"{f} string" for f in fields)
    return f"{key} bigint, {cols}, _at timestamp_ntz, _seq bigint, _deleted boolean"


def initial_state(base: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """The starting table with an empty version (older than any change) per key."""
    return base.select(
        key, *fields, F.lit(None).cast("timestamp_ntz").alias("_at"), F.lit(None).cast("bigint").alias("_seq"),
        F.lit(False).alias("_deleted"),
    )


def merge_changes(state: DataFrame, changes: DataFrame, key: str, fields: Sequence[str], time: str, seq: str) -> DataFrame:
    """The table after applying a batch of changes; newer versions win, NULL version is oldest."""
    ch = normalized_changes(changes)
    version = F.struct(F.col(time).alias("_at"), F.col(seq).alias("_seq"))
    last = ch.groupBy(key).agg(F.max_by(F.struct("op", *fields, time, seq), version).alias("c"))
    incoming = last.select(
        key, *[F.col(f"c.{f}").alias(f) for f in fields], F.col(f"c.{time}").alias("_at"),
        F.col(f"c.{seq}").alias("_seq"), (F.col("c.op") == DELETE_OP).alias("_deleted"),
    )
    # A base row's version is (NULL, NULL), which orders below every change.
    both = state.unionByName(incoming)
    newest = both.groupBy(key).agg(
        F.max_by(F.struct(*fields, "_at", "_seq", "_deleted"), F.struct("_at", "_seq")).alias("s")
    )
    return newest.select(key, "s.*")


def start_cpty_upserts(
    spark: SparkSession, landing: str, base: DataFrame, table: str, checkpoint: str,
    key: str = "cpty_id", fields: Sequence[str] = ("short_name", "full_name", "external_id", "region"),
) -> StreamingQuery:
    """Consume the change log stream and write a new table snapshot per micro-batch."""
    fields = list(fields)
    schema = state_schema(key, fields)
    start = initial_state(base, key, fields)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = [i for i in complete_batches(session, table) if i < batch_id]
        current = latest_snapshot(session, table, schema, before=batch_id) if earlier else start
        write_batch(merge_changes(current, batch, key, fields, "changed_at", "change_id"), table, batch_id)

    # A micro-batch takes every change file that has landed; the merge handles any batch size.
    stream = spark.readStream.schema(CHANGE_SCHEMA).options(**ANY_AGE).parquet(landing)
    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_rows(state: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """The existing (not deleted) rows of a state snapshot."""
    return state.where(~F.col("_deleted")).select(key, *fields)
