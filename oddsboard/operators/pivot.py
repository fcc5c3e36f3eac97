"""Long sportsbook lines to one wide row per run and player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.operators.cleaning import drop_runs, line_values
from oddsboard.presets import BLEND_STAT_ORDER, STATS


def pivot_with_counts(values: DataFrame, stats=STATS) -> DataFrame:
    """Conditional aggregates over (run_id, player): per stat the line value (0 when NULL or
    absent) and the number of lines, in one shuffle with map-side partial aggregation."""
    aggs = [F.max("date").alias("date")]
    for s in stats:
        hit = F.col("stat") == s
        aggs.append(F.coalesce(F.max(F.when(hit, F.coalesce(F.col("value"), F.lit(0.0)))), F.lit(0.0)).alias(s))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_n_{s}"))
    return values.groupBy("run_id", "player").agg(*aggs)


def refused_repeat_runs(wide: DataFrame, stats=STATS) -> DataFrame:
    """Runs where one player has two distinct lines for one stat."""
    repeated = None
    for s in stats:
        term = F.col(f"_n_{s}") > 1
        repeated = term if repeated is None else repeated | term
    return (wide.where(repeated).groupBy("run_id").agg(F.max("date").alias("date"))
            .select("run_id", "date", F.lit("repeated_line").alias("reason")))


def repeated_line_runs(values: DataFrame, stats=STATS) -> DataFrame:
    """The runs that :func:`refused_repeat_runs` finds, from the long lines and without a pivot."""
    return (values.where(F.col("stat").isin(*stats)).groupBy("run_id", "player", "stat")
            .agg(F.max("date").alias("date"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .groupBy("run_id").agg(F.max("date").alias("date"))
            .select("run_id", "date", F.lit("repeated_line").alias("reason")))


def pivot_values(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(wide rows of accepted runs, refused runs) from typed long lines."""
    wide = pivot_with_counts(values)
    refused = refused_repeat_runs(wide)
    kept = drop_runs(wide, refused, "repeated-line").select(
        "run_id", "player", "date", *[F.col(s) for s in BLEND_STAT_ORDER])
    return kept, refused


def pivot_stats(lines: DataFrame) -> DataFrame:
    """One wide row per run and player with the eight stat lines (0 when missing or
    unreadable); runs with a repeated player-and-stat cell give no rows."""
    return pivot_values(line_values(lines))[0]
