"""Dashboard views over the histories: newest snapshot, column choice, search, paging,
per-player trends and the player picker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.session import cut_lineage


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Rows of a history whose date equals the table's greatest date (all runs of it).

    On a stored history partitioned by date the scalar subquery becomes a partition filter."""
    return history.where(F.col("date") == history.agg(F.max("date")).scalar())


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exactly the chosen columns, in the chosen order."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; choose among {df.columns}")
    return df.select(*[F.col(f"`{c}`") for c in cols])


def search_words(text: str | None) -> list[str]:
    """The words of a search text: its pieces split on Unicode white space, lower-cased."""
    import re
    return [w.lower() for w in re.findall(r"\S+", text or "")]


def search_table(df: DataFrame, text: str | None, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where every word of ``text`` occurs, ignoring case, inside the text of at least one
    of ``cols``; numbers are matched in their shortest exact decimal text. An empty text
    keeps every row."""
    cols = list(cols or df.columns)
    cond: Column | None = None
    for word in search_words(text):
        any_col = None
        for c in cols:
            hit = F.coalesce(F.lower(F.col(c).cast("string")).contains(F.lit(word)), F.lit(False))
            any_col = hit if any_col is None else any_col | hit
        cond = any_col if cond is None else cond & any_col
    return df if cond is None else df.where(cond)


def sort_page(df: DataFrame, order: Sequence[Column], offset: int = 0, n: int = 10,
              number_col: str = "row_no") -> DataFrame:
    """Rows ``offset + 1 .. offset + n`` of ``df`` in ``order``, numbered from 1.

    The sort and limit plan as one top-k (TakeOrderedAndProject), so only ``offset + n`` rows
    ever leave the tasks; the numbering runs over that bounded result."""
    if offset < 0 or n < 0:
        raise ValueError("offset and page size must not be negative")
    top = df.orderBy(*order).limit(offset + n)
    numbered = top.withColumn(number_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(number_col) > offset).select(number_col, *df.columns)


def sort_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` written once in ranges of ``order``, numbered in ``_range``, for :func:`far_page`.

    Rows that tie in ``order`` are dealt out by their content, so a common value spreads over many ranges."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order, F.xxhash64(*df.columns)).withColumn("_range", F.spark_partition_id())
    return cut_lineage(ranged, "sort-ranges")


def far_page(ranges: DataFrame, order: Sequence[Column], offset: int = 0, n: int = 10, number_col: str = "row_no") -> DataFrame:
    """The page that :func:`sort_page` gives, at any offset: the rows of each range are counted, and only
    the ranges that hold the page are read and sorted. An offset beyond the last row gives no rows."""
    if offset < 0 or n < 0:
        raise ValueError("offset and page size must not be negative")
    before, seen, held = 0, 0, []
    for part, size in ranges.groupBy("_range").count().orderBy("_range").collect():  # one row per range
        if seen + size <= offset:
            before = seen + size
        elif seen < offset + n:
            held.append(part)
        seen += size
    rows = ranges.where(F.col("_range").isin(held)).drop("_range")
    page = sort_page(rows, [*order, F.xxhash64(*rows.columns)], offset - before, n, number_col)
    return page.withColumn(number_col, F.col(number_col) + before)


def player_trend(summary: DataFrame, player: str) -> DataFrame:
    """One player's draft-position history: player, adp, date, overall and position rank."""
    return summary.where(F.col("player") == F.lit(player)).select(
        "player", "adp", "date", "overall_rank", "position_rank")


def trend_series(trend: DataFrame, metric: str) -> DataFrame:
    """A player's trend points for one metric, numbered by date then value (NULLs last)."""
    if metric not in ("adp", "position_rank", "overall_rank"):
        raise ValueError(f"metric must be adp, position_rank or overall_rank, not {metric}")
    points = trend.select("player", "date", F.col(metric).alias("value"))
    w = Window.partitionBy("player").orderBy(F.col("date").asc(), F.col("value").asc_nulls_last())
    return points.select(F.row_number().over(w).cast("bigint").alias("point_no"), "player", "date", "value")


def player_choices(directory: DataFrame) -> DataFrame:
    """The picker's names in display order (date, run_id, index, then gsis_id, NULL first).

    Names are numbered inside blocks of 1,024 capture positions of a run, and each block is shifted by
    the names before it, so that only the block counts meet in one task."""
    block = ["date", "run_id", "_block"]
    names = directory.select("date", "run_id", F.floor(F.col("index") / 1024).alias("_block"), "index", "gsis_id", "player")
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = names.groupBy(*block).agg(F.count(F.lit(1)).alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*block).orderBy(F.col("index").asc(), F.col("gsis_id").asc_nulls_first())
    return names.withColumn("_no", F.row_number().over(inside)).join(offsets, block).select(
        (F.col("_before") + F.col("_no")).cast("bigint").alias("choice_no"), "player")


def lookup_player_id(directory: DataFrame, player: str) -> DataFrame:
    """The ids of directory rows whose player equals the chosen name exactly."""
    return directory.where(F.col("player") == F.lit(player)).select("gsis_id")


def top_k_by_group(df: DataFrame, by: str, value: str, k: int, out: str = "pos_rank") -> DataFrame:
    """Rows whose competition rank (1 + rows of the group with a greater value) is at most
    ``k``; ties at the edge are all kept. NULL group is a group of its own.

    Every task passes on only the rows that can still be among the first, so no group is sorted
    whole in one task. Rows without a value are not ranked."""
    place = F.rank().over(Window.partitionBy(by).orderBy(F.col(value).desc()))
    return df.where(F.col(value).isNotNull()).withColumn(out, place.cast("bigint")).where(F.col(out) <= k)


def draft_board(history: DataFrame, cols: Sequence[str], search: str | None = None,
                order: Sequence[Column] | None = None, offset: int = 0, n: int | None = None) -> DataFrame:
    """The newest snapshot of a stored history in the chosen columns, optionally filtered by a
    search text over those columns and cut to one sorted page."""
    board = select_columns(latest_snapshot(history), cols)
    board = search_table(board, search, cols)
    if n is not None:
        board = sort_page(board, list(order or [F.col(c).asc_nulls_last() for c in cols]), offset, n)
    return board
