"""Repeatable random draws for generated data.

A draw is a seeded hash of (seed, column tag, row id) scaled to [0, 1), so a row's
values depend only on its id and the seed, never on partitioning, task order or
retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, tag: str, row_id: Column) -> Column:
    """A uniform value in [0, 1) for this row, seed and column tag."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), row_id)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def rounded(seed: int, tag: str, row_id: Column, k: int) -> Column:
    """round(U * k): integers 0..k, the two end values with half the weight of the others."""
    return F.floor(uniform(seed, tag, row_id) * F.lit(k) + F.lit(0.5)).cast("bigint")


def pick(seed: int, tag: str, row_id: Column, values: list[str]) -> Column:
    """values[round(U * (len - 1))]."""
    idx = rounded(seed, tag, row_id, len(values) - 1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), (idx + 1).cast("int"))


def uuid4(seed: int, row_id: Column) -> Column:
    """A version-4 UUID, lower-case 8-4-4-4-12 hex, distinct for distinct ids below 2^60.

    Most digits come from a seeded hash; the last fifteen are the row id mixed
    with a seed-derived mask by XOR, which is one-to-one, so no two rows share a
    value.
    """
    h = F.xxhash64(F.lit(seed), F.lit("uuid"), row_id)
    hi = F.lpad(F.lower(F.hex(h)), 16, "0")
    mask = (seed * 0x9E3779B97F4A7C15) & ((1 << 60) - 1)
    lo = F.lpad(F.lower(F.hex(row_id.bitwiseXOR(F.lit(mask)))), 15, "0")
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (h.bitwiseAND(F.lit(3)) + 1).cast("int"))
    return F.concat(
        F.substring(hi, 1, 8), F.lit("-"), F.substring(hi, 9, 4), F.lit("-4"), F.substring(hi, 13, 3),
        F.lit("-"), variant, F.substring(lo, 1, 3), F.lit("-"), F.substring(lo, 4, 12),
    )


def key_uuid(*cols: Column) -> Column:
    """A UUID-formatted key derived from source columns (md5 of their text).

    The same source key always gives the same value, so reloading the same lines
    replaces their items instead of adding new ones. Version and variant digits
    are set as in a version-4 UUID.
    """
    # Parts are joined with the ASCII unit separator, which key text does not contain.
    h = F.md5(F.concat_ws("\x1f", *[c.cast("string") for c in cols]))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 1))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3),
        F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )
