"""Apply a change log (insert, update, delete with full new images) to a keyed table.

Changes of one key apply in (time, change id) order. Because every insert or
update carries the full new image, the current state of a key is decided by its
last change alone, which a grouped ``max_by`` finds with map-side combining. The
validity history needs each change's successor, found by numbering all changes
in (key, time) order and joining each to the next position, so no task holds
all changes of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.times import wall_clock
from ledgerflow.operators.ordered import next_in_group

UPSERT_OPS = ["I", "U"]
DELETE_OP = "D"


def normalized_changes(changes: DataFrame, op: str = "op") -> DataFrame:
    """Changes with the operation upper-cased; unknown operations are left out."""
    return changes.withColumn(op, F.upper(F.col(op))).where(F.col(op).isin(*UPSERT_OPS, DELETE_OP))


def last_changes(changes: DataFrame, key: str, fields: Sequence[str], time: str, seq: str, op: str = "op") -> DataFrame:
    """Per key, the operation, image and id of its last change (exact copies are harmless)."""
    last = F.max_by(F.struct(F.col(op).alias("op"), F.col(seq).alias("seq"), *[F.col(f) for f in fields]),
                    F.struct(F.col(time), F.col(seq)))
    return changes.groupBy(key).agg(last.alias("_last"))


def apply_changes(
    base: DataFrame, changes: DataFrame, key: str, fields: Sequence[str], time: str, seq: str, op: str = "op",
    seq_as: str | None = None,
) -> DataFrame:
    """The table after all changes: last change wins; deletes remove the key."""
    last = last_changes(normalized_changes(changes, op), key, fields, time, seq)
    joined = base.select(key, *fields).join(last, key, "full_outer")
    has_change = F.col("_last").isNotNull()
    cols = [F.col(key)] + [
        F.when(has_change, F.col(f"_last.{f}")).otherwise(F.col(f)).alias(f) for f in fields
    ]
    if seq_as:
        cols.append(F.col("_last.seq").alias(seq_as))
    kept = joined.where(~has_change | (F.col("_last.op") != DELETE_OP))
    return kept.select(*cols)


def validity_history(
    base: DataFrame, changes: DataFrame, key: str, fields: Sequence[str], time: str, seq: str,
    base_valid_from, op: str = "op",
) -> DataFrame:
    """One row per version: each base row and each insert or update opens one.

    A version is valid until the key's next change of any kind; deletes close a
    version and open none. Columns: key, ``opened_by`` (change id, NULL for the
    base version), fields, ``valid_from``, ``valid_to``.
    """
    ch = normalized_changes(changes, op).dropDuplicates([seq])
    events = ch.select(
        key, F.col(seq).alias("opened_by"), F.col(op).alias("_op"), *fields, F.col(time).alias("valid_from")
    )
    base_events = base.select(
        key, F.lit(None).cast("bigint").alias("opened_by"), F.lit("B").alias("_op"), *fields,
        wall_clock(base_valid_from).alias("valid_from"),
    )
    # The base version sorts before every change of its key.
    all_events = base_events.unionByName(events).withColumn("_is_change", F.col("_op") != "B")
    with_next = next_in_group(all_events, key, ["_is_change", "valid_from", "opened_by"], "valid_from", "valid_to")
    return with_next.where(F.col("_op") != DELETE_OP).select(key, "opened_by", *fields, "valid_from", "valid_to")
