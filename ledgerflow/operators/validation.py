"""Row checks that tag each row with the names of the rules it breaks.

Every check is a boolean column; the failed names are collected into an array in
rule order, so a row can fail several checks and report all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed_checks(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true, in the given order (empty if none)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def too_long(column: str, limit: int) -> Column:
    """True when a text value has more than ``limit`` characters (NULL passes)."""
    return F.coalesce(F.length(F.col(column)) > limit, F.lit(False))


def over_length_columns(limits: Sequence[tuple[str, int]]) -> Column:
    """Names of the columns longer than their limit, joined by ',' (NULL when none)."""
    names = failed_checks([(c, too_long(c, n)) for c, n in limits])
    return F.when(F.size(names) > 0, F.array_join(names, ","))
