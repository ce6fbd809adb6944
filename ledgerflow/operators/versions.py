"""Keep the latest version of each keyed record.

The latest version is chosen with ``max_by`` inside a grouped aggregate, not with
a window: the aggregate combines map-side, so a key delivered millions of times
(a resent file, a hot trade) is reduced on each input partition before the
shuffle instead of landing whole in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept.

    Rows equal in ``order`` must be interchangeable copies. With ``count_as``, the
    number of rows of the key (copies included) is added under that name.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


# Delivery order of trade lines: later landing wins, then later file, then later line.
TRADE_LINE_ORDER = ["landed_at", "src_file", "line_no"]


def latest_trade_lines(lines: DataFrame, count_as: str | None = None) -> DataFrame:
    """The latest delivered line of each guid."""
    return latest_per_key(lines, "guid", TRADE_LINE_ORDER, count_as)
