"""Operators that depend on row order: positions and forward fill.

A DataFrame has no order, and a window without a partition runs in one task. These
operators therefore require a non-NULL order column (unique within each group) and
work in blocks:

1. Rows are cut into blocks of consecutive order values; a block holds a bounded
   number of rows, whatever the data size.
2. Each block is summarised by one row (its row count, each column's last
   non-NULL value).
3. A window over the small summary gives every block its starting position and
   the values carried into it from earlier blocks.
4. The summary is joined back and a window runs inside each block only.

No task ever holds more than one block of rows, so a file (or a group) holding a
third of all rows is spread over many tasks like any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1 << 18
MOST_BLOCKS = 10_000  # beyond, blocks grow instead of their number


def with_blocks(df: DataFrame, order: str, rows_per_block: int) -> DataFrame:
    """Add ``_block``: consecutive ranges of ``order`` holding about ``rows_per_block`` rows each.

    The borders are quantiles of ``order``, so far-off values, gaps, and many groups that all
    count from 1 make no block larger. Rows equal in ``order`` share a block. Only the row count
    and the borders reach the driver.
    """
    blocks = min(-(-df.count() // rows_per_block), MOST_BLOCKS)
    borders = df.approxQuantile(order, [i / blocks for i in range(1, blocks)], 0.25 / blocks) if blocks > 1 else []
    # One border is the least there can be; a table that fits in one block is cut at 0.
    splits = [-math.inf, *sorted(set(borders or [0.0])), math.inf]
    return Bucketizer(splits=splits, inputCol=order, outputCol="_block").transform(df)


def _join_on(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a per-block summary back to its rows on ``keys``; NULL group values match each other."""
    renamed = summary.select(*[F.col(c).alias(f"_s_{c}") if c in keys else F.col(c) for c in summary.columns])
    cond = None
    for k in keys:
        term = rows[k].eqNullSafe(renamed[f"_s_{k}"])
        cond = term if cond is None else cond & term
    return rows.join(renamed, cond).drop(*[f"_s_{k}" for k in keys])


def positions(
    df: DataFrame,
    order: str,
    name: str = "row_index",
    groups: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the 0-based rank of each row by ``order`` (within ``groups``), consecutive, no gaps."""
    groups = list(groups)
    blocked = with_blocks(df, order, rows_per_block)
    summary = blocked.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    inner = Window.partitionBy(*groups, "_block").orderBy(order)
    joined = _join_on(blocked, summary.select(*groups, "_block", "_offset"), [*groups, "_block"])
    pos = (F.col("_offset") + F.row_number().over(inner) - 1).cast("bigint")
    return joined.withColumn(name, pos).drop("_block", "_offset")


def positions_across(df: DataFrame, group: str, order: str, name: str = "pos", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add the 0-based position of each row by ``group``, then ``order``, without sorting the whole table.

    Rows are numbered within their group (a file, say); the groups' row counts, added up in
    order, say where each group starts. Rows equal in both columns get successive positions.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)  # over one row per group
    starts = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    numbered = _join_on(positions(df, order, "_within", [group], rows_per_block), starts, [group])
    return numbered.withColumn(name, F.col("_start") + F.col("_within")).drop("_start", "_within")


def rows_at_positions(
    df: DataFrame, order: str, wanted: Sequence[int], rows_per_block: int = DEFAULT_ROWS_PER_BLOCK
) -> DataFrame:
    """The rows at the given 0-based positions by ``order``, with a ``position`` column.

    Only the blocks that contain a wanted position are numbered; positions past
    the end give no row. Each wanted position finds its block by an ordered pass
    over the block summary (block starts and wanted positions interleaved), so
    the lookup needs no range join.
    """
    spark = df.sparkSession
    blocked = with_blocks(df, order, rows_per_block)
    summary = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    targets = spark.createDataFrame(sorted({int(p) for p in wanted}), "bigint").toDF("position")
    starts = summary.select(F.col("_offset").alias("_key"), F.lit(0).alias("_kind"), "_block", "_offset")
    asks = targets.select(
        F.col("position").alias("_key"), F.lit(1).alias("_kind"),
        F.lit(None).alias("_block"), F.lit(None).cast("bigint").alias("_offset"),
    )
    upto = Window.orderBy("_key", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        starts.unionByName(asks)
        .select("_kind", F.last("_block", True).over(upto).alias("_block"),
                F.last("_offset", True).over(upto).alias("_offset"))
        .where((F.col("_kind") == 1) & F.col("_block").isNotNull())
        .select("_block", "_offset").distinct()
    )
    # located has at most len(wanted) rows: a proven bound for broadcasting.
    inner = Window.partitionBy("_block").orderBy(order)
    numbered = blocked.join(F.broadcast(located), "_block").withColumn(
        "position", (F.col("_offset") + F.row_number().over(inner) - 1).cast("bigint")
    )
    return numbered.join(F.broadcast(targets), "position", "left_semi").drop("_block", "_offset")


def _last_value(value: Column, order: str) -> Column:
    """Aggregate: the value at the greatest order among rows where ``value`` is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), F.col(order)))


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: str,
    groups: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    index_as: str | None = None,
) -> DataFrame:
    """Replace each NULL in ``columns`` with the nearest earlier non-NULL value of its group.

    Leading NULLs of a group stay NULL. The fill runs in blocks (see the module
    notes), so it matches a single ordered pass without one task per group.
    With ``index_as`` the row's 0-based position in its group is added from the
    same blocks, in the same pass.
    """
    groups = list(groups)
    blocked = with_blocks(df, order, rows_per_block)
    aggs = [_last_value(F.col(c), order).alias(f"_last_{c}") for c in columns]
    if index_as:
        aggs.append(F.count(F.lit(1)).alias("_n"))
    summary = blocked.groupBy(*groups, "_block").agg(*aggs)
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried_cols = [F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns]
    if index_as:
        carried_cols.append(F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    carried = summary.select(*groups, "_block", *carried_cols)
    joined = _join_on(blocked, carried, [*groups, "_block"])
    inner = Window.partitionBy(*groups, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(inner), F.col(f"_in_{c}")) for c in columns}
    if index_as:
        numbering = Window.partitionBy(*groups, "_block").orderBy(order)
        filled[index_as] = (F.col("_offset") + F.row_number().over(numbering) - 1).cast("bigint")
    out = joined.withColumns(filled)
    return out.drop("_block", "_offset", *[f"_in_{c}" for c in columns])


def sorted_positions(df: DataFrame, order: Sequence[str], name: str = "pos") -> DataFrame:
    """Add the 0-based position of each row in ``order`` (any sortable columns).

    The frame is range-partitioned and sorted, and checkpointed so partition
    membership is fixed; each partition's row count (one row per partition, a
    proven bound) gives its starting offset, and rows inside a partition are
    numbered by their generated id. No step holds more than one partition.
    """
    from ledgerflow.session import shared_root

    shared_root(df.sparkSession)
    ranked = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id(),
    }).checkpoint()
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranked.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    pos = (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_offset", "_first")


def next_in_group(df: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``key`` in ``order`` (NULL for the last).

    Rows are numbered by a global range sort on (key, order), so a key holding a
    third of the rows is still spread over many sorted partitions; each row then
    meets its successor through an equi-join on the unique position, which has
    no hot key. No window holds a whole group.
    """
    return _neighbour_in_group(df, key, order, value, name, 1)


def previous_in_group(df: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same ``key`` in ``order`` (NULL for the first).

    The mirror of :func:`next_in_group`, with the same skew-safe numbering and join.
    """
    return _neighbour_in_group(df, key, order, value, name, -1)


def _neighbour_in_group(df: DataFrame, key: str, order: Sequence[str], value: str, name: str, step: int) -> DataFrame:
    numbered = sorted_positions(df, [key, *order], name="_pos")
    neighbour = numbered.select(
        F.col(key).alias("_nb_key"), (F.col("_pos") - step).alias("_pos"), F.col(value).alias(name)
    )
    joined = numbered.join(neighbour, "_pos", "left")
    same_key = F.col("_nb_key").eqNullSafe(F.col(key))
    return joined.withColumn(name, F.when(same_key, F.col(name))).drop("_pos", "_nb_key")


def running_total(
    df: DataFrame, value: str, order: Sequence[str], groups: Sequence[str], name: str,
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` (NULL as 0) within ``groups`` in ``order``.

    Rows get dense global positions by (groups, order); positions are cut into
    blocks of ``rows_per_block`` rows, each block's sum is taken, a window over
    the block sums of a group gives each block its starting total, and a window
    inside each block adds the rest. A group holding a third of the rows spans
    many blocks, so no task sums it alone. Also adds ``_pos`` (the position).
    """
    groups = list(groups)
    numbered = sorted_positions(df, [*groups, *order], name="_pos").withColumn(
        "_block", F.expr(f"_pos div {int(rows_per_block)}L")
    )
    v = F.coalesce(F.col(value), F.lit(0))
    sums = numbered.groupBy(*groups, "_block").agg(F.sum(v).alias("_bsum"))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_start", F.coalesce(F.sum("_bsum").over(before), F.lit(0))).drop("_bsum")
    joined = _join_on(numbered, offsets, [*groups, "_block"])
    inner = Window.partitionBy(*groups, "_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn(name, F.col("_start") + F.sum(v).over(inner)).drop("_block", "_start")


def forward_fill_within(
    df: DataFrame,
    columns: Sequence[str],
    order: str,
    restart_on: str,
    groups: Sequence[str] = (),
    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
    segment_as: str = "_segment_start",
) -> DataFrame:
    """Forward-fill ``columns`` only within segments that start where ``restart_on`` is not NULL.

    Each value is filled down its group together with the order value it came
    from, and kept only if it came from the current segment, so the whole job is
    one blocked fill with no window per segment. Rows before a group's first
    segment start keep their values. Adds ``segment_as``: the order value of the
    segment's first row (NULL before the first segment).
    """
    tagged = df.withColumns({
        f"_v_{c}": F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("at"), F.col(c).alias("v")))
        for c in columns
    }).withColumn("_seg", F.when(F.col(restart_on).isNotNull(), F.col(order)))
    filled = forward_fill(tagged, ["_seg", *[f"_v_{c}" for c in columns]], order, groups, rows_per_block)
    start = F.col("_seg")
    values = {
        c: F.when(start.isNull(), F.col(c)).when(F.col(f"_v_{c}.at") >= start, F.col(f"_v_{c}.v"))
        for c in columns
    }
    return filled.withColumns(values).withColumnRenamed("_seg", segment_as).drop(*[f"_v_{c}" for c in columns])
