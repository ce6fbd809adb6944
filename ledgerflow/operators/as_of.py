"""Look up what a change log said at given times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_change_as_of(asked: DataFrame, changes: DataFrame, key: str, at: str, order: Sequence[str], name: str) -> DataFrame:
    """The last change of ``key`` not after ``at``, for every distinct ``(key, at)`` of ``asked``.

    ``order`` begins with the column that holds a change's time; the rest breaks ties. The result
    has ``key``, ``at`` and the change as struct ``name`` (NULL if there is none). Rows of ``asked``
    with a NULL in either column are left out.

    Each key's days are summed up first, and the state of a day's beginning is carried over from
    the days before. So one window holds a key's changes of one day, or one row for each of
    its days, but never all changes of a key.
    """
    change = F.struct(*order, *[c for c in changes.columns if c not in order])
    told = changes.select(key, F.col(order[0]).alias("_at"), change.alias("_change"), F.lit(False).alias("_asked"))
    questions = asked.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, F.col(at).alias("_at")).distinct()
    events = told.unionByName(questions.withColumn("_asked", F.lit(True)), allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(key, "_day").agg(F.max("_change").alias("_last"), F.max("_asked").alias("_any"))
    carried = days.withColumn("_carried", F.max("_last").over(before)).where("_any").select(key, "_day", "_carried")
    # The default frame takes in all events of the same time, so a change at that very time counts.
    today = F.max("_change").over(Window.partitionBy(key, "_day").orderBy("_at"))
    answered = events.join(carried, [key, "_day"]).withColumn(name, F.coalesce(today, "_carried"))
    return answered.where("_asked").select(key, F.col("_at").alias(at), name)
