"""Declarative column mappings and fitting frames to a table definition.

A mapping lists ``(source, source_type, target, target_type)`` tuples: the
result holds exactly the listed targets, in order, each cast from its source.
Columns not listed are left out. A failed cast gives NULL (or raises with
``strict``), whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A bare "decimal" in a mapping keeps cents.
BARE_TYPES = {"decimal": "decimal(18,2)", "long": "bigint", "datetime": "timestamp_ntz", "timestamp": "timestamp_ntz"}


def _spark_type(name: str) -> str:
    return BARE_TYPES.get(name.strip().lower(), name)


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str, str]], strict: bool = False) -> DataFrame:
    """Select, rename, reorder and cast columns in one projection.

    A missing source column is an error. The declared source type is not
    trusted: values are cast from the column's actual type.
    """
    missing = [src for src, _, _, _ in mappings if src not in df.columns]
    if missing:
        raise ValueError(f"mapping names columns the frame lacks: {missing}")
    cols = []
    for src, _src_type, dst, dst_type in mappings:
        c = F.col(f"`{src}`")
        t = _spark_type(dst_type)
        cols.append((c.cast(t) if strict else c.try_cast(t)).alias(dst))
    return df.select(*cols)


def conform_to_table(
    df: DataFrame,
    target: T.StructType,
    varchar: dict[str, int] | None = None,
    not_null: Sequence[str] = (),
    generated: Sequence[str] = (),
) -> DataFrame:
    """Fit ``df`` to a table definition and add a ``_reject`` reason (NULL when loadable).

    Columns are matched by name and cast to the target types; target columns the
    frame lacks are NULL; ``generated`` columns (identity keys) are left out.
    Over-long text (``varchar`` limits, counted in characters) and NULLs in
    ``not_null`` columns are reasons to reject, listed in column order.
    """
    varchar = varchar or {}
    fields = [f for f in target.fields if f.name not in generated]
    fitted = df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in fields
    ])
    checks = []
    for f in fields:
        if f.name in varchar:
            checks.append(F.when(F.length(f.name) > varchar[f.name], F.lit(f"{f.name} too long")))
        if f.name in not_null:
            checks.append(F.when(F.col(f.name).isNull(), F.lit(f"{f.name} is null")))
    if not checks:
        return fitted.withColumn("_reject", F.lit(None).cast("string"))
    reasons = F.array_compact(F.array(*checks))
    return fitted.withColumn("_reject", F.when(F.size(reasons) > 0, F.array_join(reasons, ",")))
