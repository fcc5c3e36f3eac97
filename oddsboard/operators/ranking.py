"""Average ranks and capture-order numbering, computed over aggregates so that no task has
to hold a whole run.

A plain window partitioned by run sorts each run in one task, which caps parallelism at the
number of runs and puts a hot run on a single executor. Here the rows are first counted per
distinct value (a map-side combined aggregate), the running totals are taken over those
counts, and the ranks are joined back to the rows. Values that are nearly all distinct, such as
scores, are also split into ranges, so that the totals of one group are taken in many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.session import cut_lineage, in_place


def range_splits(df: DataFrame, value: str) -> list:
    """Values that cut the rows of ``df`` into ranges of about equal size, one per shuffle partition."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n < 2:
        return []
    found = df.agg(F.percentile_approx(value, [i / n for i in range(1, n)], 20 * n)).first()[0]
    return sorted(set(found or []))


def running_counts(counts: DataFrame, by: Sequence[str], value: str, splits: Sequence, out: str,
                   descending: bool = False) -> DataFrame:
    """``counts`` (``_c`` rows per ``by`` and distinct ``value``, none NULL) with ``out``: how many rows of
    the group come up to and with each value.

    The values of a group are dealt out into the ranges between ``splits``. They are summed inside their
    range, and each range is shifted by the rows of the ranges before it, so no task sees a whole group."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    below = F.size(F.filter(F.array(*map(F.lit, splits)), lambda s: s < F.col(value))) if splits else F.lit(0)
    ranged = counts.withColumn("_range", -below if descending else below)
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*by, "_range").agg(F.sum("_c").alias("_n")).select(
        *by, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_in", F.sum("_c").over(inside))
    return local.join(offsets, [*by, "_range"]).select(*counts.columns, (F.col("_off") + F.col("_in")).alias(out))


def value_ranks(df: DataFrame, by: Sequence[str], value: str, out: str,
                descending: bool = False) -> DataFrame:
    """One row per distinct ``by`` and non-NULL ``value`` with its average rank ``out``.

    A value with ``c`` rows and ``t`` rows up to and including it (in rank order) spans the
    ranks ``t - c + 1 .. t``; their mean is ``t - (c - 1) / 2``. Rows whose value or group key
    is NULL are not ranked."""
    keep = F.col(value).isNotNull()
    for c in by:
        keep = keep & F.col(c).isNotNull()
    counts = df.where(keep).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = running_counts(counts, by, value, range_splits(df, value), "_t", descending)
    return upto.select(*by, value, (F.col("_t") - (F.col("_c") - 1) / 2.0).alias(out))


def join_back(df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left",
              not_null: Sequence[str] = ()) -> DataFrame:
    """``df`` with the non-key columns of ``table`` (derived from ``df``), matched on ``keys``
    with NULL equal to NULL. Keys listed in ``not_null`` never hold NULL and are compared
    plainly, so an existing hash partitioning on them can serve the join. The key columns of
    ``table`` are renamed first, because both sides stem from the same plan."""
    renamed = table.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in table.columns])
    cond = None
    for c in keys:
        term = (F.col(c) == F.col(f"_k_{c}")) if c in not_null else F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, how)
    extra = [c for c in table.columns if c not in keys]
    return joined.select(*df.columns, *extra)


def average_rank(df: DataFrame, by: Sequence[str], value: str, out: str,
                 descending: bool = False) -> DataFrame:
    """``df`` with ``out``: the rank of ``value`` among rows of the same ``by`` groups, tied
    values sharing the mean of the ranks they span; NULL value or group key gives NULL."""
    return join_back(df, value_ranks(df, by, value, out, descending), [*by, value])


#: Consecutive buckets (capture pages) that are numbered together.
BLOCK = 64


def with_block(df: DataFrame, bucket: str) -> DataFrame:
    """``df`` with ``_block``, which joins ``BLOCK`` consecutive integer buckets."""
    return df if "_block" in df.columns else df.withColumn("_block", F.floor(F.col(bucket) / BLOCK))


def ordinal_within(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str],
                   out: str, keep: Callable = in_place) -> DataFrame:
    """``df`` with ``out``: the 0-based position of each row within its ``group`` in order of
    ``bucket`` and then ``order``, numbered without gaps.

    Rows are numbered inside blocks of consecutive buckets - capture pages, so a block is bounded by the
    page size - and each block is shifted by the row count of the blocks before it. There are so few
    blocks that these offsets go to every task and the rows stay where they are. ``keep`` holds the rows
    numbered inside their blocks, which are also counted. The group and bucket columns must not be NULL."""
    inside = Window.partitionBy(*group, "_block").orderBy(bucket, *order)
    local = keep(with_block(df, bucket).withColumn("_pos", F.row_number().over(inside) - 1), "numbered-rows")
    offsets = prefix_sums(local.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n")), group, "_block", "_n", "_off")
    keys = [*group, "_block"]
    joined = join_back(local, F.broadcast(offsets), keys, "inner", not_null=keys)
    return joined.select(*[c for c in df.columns if c != "_block"], (F.col("_off") + F.col("_pos")).cast("bigint").alias(out))


def prefix_sums(sizes: DataFrame, group: Sequence[str], bucket: str, size: str, out: str,
                block: int = 1024) -> DataFrame:
    """Per ``group`` and integer ``bucket``, the sum of ``size`` over the group's smaller
    buckets (an exclusive running total), in two levels: totals of blocks of ``block``
    consecutive buckets are summed over the group, and buckets are summed inside their block.
    No window then sees more than one block's buckets or one group's block totals."""
    blocked = sizes.withColumn("_blk", F.floor(F.col(bucket) / block))
    totals = blocked.groupBy(*group, "_blk").agg(F.sum(size).alias("_blk_n"))
    before_block = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = totals.select(*group, "_blk", F.coalesce(F.sum("_blk_n").over(before_block), F.lit(0))
                                  .alias("_blk_off"))
    inside = Window.partitionBy(*group, "_blk").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.select(*group, "_blk", bucket, F.coalesce(F.sum(size).over(inside), F.lit(0)).alias("_in"))
    return local.join(block_offsets, [*group, "_blk"], "inner").select(
        *group, bucket, (F.col("_blk_off") + F.col("_in")).alias(out))


def run_ranks(df: DataFrame, value: str = "adp") -> DataFrame:
    """Per run, position and value: ``position_rank`` (within run and position) and
    ``overall_rank`` (within run), as one small table keyed by (run_id, position, value).

    The table has one row per distinct value, so its size follows the runs and the value
    resolution, not the number of rows. Its three windows are all clustered by run_id and
    share one exchange."""
    counts = (df.where(F.col(value).isNotNull()).groupBy("run_id", "position", value)
              .agg(F.count(F.lit(1)).alias("_c")))
    in_position = Window.partitionBy("run_id", "position").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    up_to_value = Window.partitionBy("run_id").orderBy(value).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_value = Window.partitionBy("run_id", value)
    return counts.select(
        "run_id", "position", value,
        F.when(F.col("position").isNotNull(), F.sum("_c").over(in_position) - (F.col("_c") - 1) / 2.0)
        .alias("position_rank"),
        (F.sum("_c").over(up_to_value) - (F.sum("_c").over(same_value) - 1) / 2.0).alias("overall_rank"))


def with_run_ranks(df: DataFrame, value: str = "adp", keep: Callable = cut_lineage) -> DataFrame:
    """``df`` with ``position_rank`` and ``overall_rank`` of ``value``, in one join back to the
    rank table, which ``keep`` writes first (broadcast when the planner finds it small)."""
    return join_back(df, keep(run_ranks(df, value), "ranks"), ["run_id", "position", value],
                     not_null=["run_id"])
