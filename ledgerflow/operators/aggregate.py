"""Generic aggregation operators.

``group_aggregate`` is the configurable grouped aggregate of the batch jobs: any
one-argument Spark aggregate may be named per column. Spark runs it as a partial
aggregate on each input partition and a final aggregate after the shuffle, so a
hot group (one trader with a third of the lines) is combined map-side before it
crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# One-argument aggregate functions that may be named in an aggregation spec.
AGGREGATE_FUNCTIONS = {
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.mean,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "count_distinct": F.count_distinct,
    "approx_count_distinct": F.approx_count_distinct,
    "first": F.first,
    "last": F.last,
    "stddev": F.stddev,
    "stddev_pop": F.stddev_pop,
    "variance": F.variance,
    "var_pop": F.var_pop,
    "collect_list": F.collect_list,
    "collect_set": F.collect_set,
    "median": F.median,
}


def aggregate_expr(column: str, function: str) -> Column:
    """``function(column)`` named ``<function>_<column>``; unknown names are rejected."""
    try:
        fn = AGGREGATE_FUNCTIONS[function]
    except KeyError:
        raise ValueError(f"{function!r} is not an aggregate function") from None
    return fn(F.col(column)).alias(f"{function}_{column}")


def group_aggregate(df: DataFrame, groups: Sequence[str], aggs: Sequence[tuple[str, str]]) -> DataFrame:
    """Group by ``groups`` (none: one row for the table) and apply ``(column, function)`` pairs."""
    exprs = [aggregate_expr(c, f) for c, f in aggs]
    if not groups:
        return df.agg(*exprs)
    return df.groupBy(*groups).agg(*exprs)


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in while the frame is written, with no extra scan."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
