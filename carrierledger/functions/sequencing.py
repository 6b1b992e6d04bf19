"""Ordered numbering and running totals that never put a whole group in one task.

A window ``partitionBy(group).orderBy(...)`` sends every row of a group to one
task. When one partner or one month can hold a third of a table, that task
holds a third of the table. These helpers split each group's ordering into
blocks of at most ``width`` consecutive ids (``id div width``): a block holds at
most ``width`` rows however skewed the group is, because ids are unique. The
work then runs in three levels:

1. per (group, coarse order, branch): a branch is ``FAN_OUT`` consecutive blocks;
   a window over one row per branch gives each the total of everything before it;
2. per branch: a window over its blocks, at most ``FAN_OUT`` of them, however
   thinly the ids of a group are spread;
3. per block: a window over at most ``width`` rows finishes the job.

The block is addressed by one struct column, so NULL group values match each
other, and the join that brings block offsets back and the in-block window are
partitioned the same way: the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16
FAN_OUT = 1 << 16
_BLOCK = "_block"
_KEY = "_block_key"
_BRANCH = "_branch"


def _field(name: str) -> Column:
    return F.col(_KEY)[name]


def _offsets(sums: DataFrame, group_cols: list[str], order_cols: list[str], ascending=Column.asc) -> DataFrame:
    """Per block of ``sums`` (the block key, ``_sum``): ``_offset``, the sum of the group's blocks before it."""
    fields = group_cols + order_cols
    branch = F.struct(*[_field(c).alias(c) for c in fields], F.floor(_field(_BLOCK) / F.lit(FAN_OUT)).alias(_BLOCK))
    in_branch = Window.partitionBy(_BRANCH).orderBy(_field(_BLOCK)).rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.withColumn(_BRANCH, branch).withColumn("_inner", F.coalesce(F.sum("_sum").over(in_branch), F.lit(0)))
    total = blocks.schema["_inner"].dataType
    before = (
        Window.partitionBy(*[F.col(_BRANCH)[c] for c in group_cols])
        .orderBy(*[ascending(F.col(_BRANCH)[c]) for c in order_cols + [_BLOCK]])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    branches = (
        blocks.groupBy(_BRANCH)
        .agg(F.sum("_sum").alias("_sum"))
        .select(_BRANCH, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_outer"))
    )
    return blocks.join(branches, _BRANCH).select(_KEY, (F.col("_outer") + F.col("_inner")).cast(total).alias("_offset"))


def sequence_numbers(
    df: DataFrame,
    order_cols: list[str],
    id_col: str,
    out_col: str = "sequence",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Number all rows 1..n by (order_cols, id_col) with no gaps, NULL order values last.

    ``id_col`` must be unique and non-NULL. Only the counts per order value and
    branch (one per order value while ids stay below width * FAN_OUT) pass
    through a single ordered window.
    """
    key_cols = order_cols + [_BLOCK]
    keyed = df.withColumn(_BLOCK, F.floor(F.col(id_col) / F.lit(width))).withColumn(
        _KEY, F.struct(*key_cols)
    )
    counts = keyed.groupBy(_KEY).agg(F.count(F.lit(1)).alias("_sum"))
    offsets = _offsets(counts, [], order_cols, Column.asc_nulls_last)
    in_block = Window.partitionBy(_KEY).orderBy(F.col(id_col))
    return (
        keyed.join(offsets, _KEY)
        .withColumn(out_col, F.col("_offset") + F.row_number().over(in_block))
        .drop(_BLOCK, _KEY, "_offset")
    )


def running_total_before(
    df: DataFrame,
    group_cols: list[str],
    coarse_order_cols: list[str],
    id_col: str,
    value_col: str,
    out_col: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the group's rows ordered before each row.

    Rows are ordered by ``coarse_order_cols`` then ``id_col`` (unique, non-NULL)
    within each group of ``group_cols``; NULL group values form groups of their
    own. The sum excludes the row itself and is 0 for the first row.
    """
    key_cols = group_cols + coarse_order_cols + [_BLOCK]
    keyed = df.withColumn(_BLOCK, F.floor(F.col(id_col) / F.lit(width))).withColumn(
        _KEY, F.struct(*key_cols)
    )
    block_sums = keyed.groupBy(_KEY).agg(F.sum(value_col).alias("_sum"))
    offsets = _offsets(block_sums, group_cols, coarse_order_cols)
    in_block = Window.partitionBy(_KEY).orderBy(F.col(id_col)).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value_col).over(in_block), F.lit(0))
    return keyed.join(offsets, _KEY).withColumn(out_col, F.col("_offset") + within).drop(_BLOCK, _KEY, "_offset")
