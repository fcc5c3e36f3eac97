"""Filling what a capture run failed to read with the latest earlier values that could be read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.functions.text import nth_token, read_decimal, stat_name
from oddsboard.operators.blending import with_name
from oddsboard.operators.cleaning import drop_redeliveries
from oddsboard.operators.names import SITE_KEYS
from oddsboard.presets import SITE_STAT_ORDER, STATS
from oddsboard.session import cut_lineage


def repair_lines(lines: DataFrame, players: DataFrame) -> DataFrame:
    """Wide lines per run and player (those of ``players``: ``run_id, player``, and of ``lines``), 0 where there
    is no line, with ``carried_lines``: how many come from an earlier run. Players without any line are left out.

    A player's line for a stat fails if the run has no line of that stat at all, or if the player's lines for it
    are unreadable or differ. It is then what the latest earlier run had that did not fail, which may be no line.

    Whether a run in between had the stat but no line for the player is told by counting: between a line and
    a failure that takes it, every run with the stat is one that failed for the player."""
    # Players without lines come as rows without a stat, so that all of a player's rows are dealt out once.
    none = [F.lit(None).cast(t).alias(c) for c, t in (("line_id", "long"), ("stat", "string"), ("label", "string"))]
    listed = lines.select("run_id", "player", "line_id", "stat", "label").unionByName(players.select("run_id", "player", *none))
    values = drop_redeliveries(with_name(listed), "line_id", ["run_id", "player", "stat", "label", "_name"], ["_name"]).select(
        "run_id", "player", "_name", stat_name(F.col("stat")).alias("stat"), read_decimal(nth_token(F.col("label"), 1)).alias("value"))
    cells = []
    for s in STATS:
        value = F.when(F.col("stat") == s, F.col("value"))
        found = F.count(F.when(F.col("stat") == s, 1))
        agreed = (F.count(value) == found) & (F.min(value) == F.max(value))
        cells += [(found > 0).alias(f"_listed_{s}"), F.when(agreed, F.max(value)).alias(s)]
    held = values.groupBy("run_id", "player", "_name").agg(*cells)

    # One row per run of the calendar, with how many runs so far had each stat.
    has = {s: F.coalesce(F.max(stat_name(F.col("stat")) == s), F.lit(False)) for s in STATS}
    runs = cut_lineage(listed.groupBy("run_id").agg(*[has[s].alias(f"_has_{s}") for s in STATS]), "runs")
    so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.select("*", *[F.sum(F.col(f"_has_{s}").cast("int")).over(so_far).alias(f"_runs_{s}") for s in STATS])

    rows = held.join(F.broadcast(runs), "run_id")
    upto = Window.partitionBy("_name").orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_name").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    unread = {s: F.col(f"_listed_{s}") & F.col(s).isNull() for s in STATS}
    rows = rows.select("run_id", "player", "_name", *STATS, *[(~F.col(f"_has_{s}") | unread[s]).alias(f"_failed_{s}") for s in STATS], *[
        (F.col(f"_runs_{s}") - F.sum(unread[s].cast("int")).over(upto)).alias(f"_good_{s}") for s in STATS])
    rows = rows.select("*", *[F.last(F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("line"), F.col(f"_good_{s}").alias("good"))),
                                     ignorenulls=True).over(before).alias(f"_last_{s}") for s in STATS])
    earlier = {s: F.when(F.col(f"_failed_{s}") & (F.col(f"_last_{s}.good") == F.col(f"_good_{s}")), F.col(f"_last_{s}.line"))
               for s in STATS}
    carried = sum((earlier[s].isNotNull().cast("bigint") for s in STATS), F.lit(0).cast("bigint"))
    filled = rows.select("run_id", "player", carried.alias("carried_lines"), *[F.coalesce(s, earlier[s]).alias(s) for s in STATS])
    return filled.where(F.coalesce(*STATS).isNotNull()).fillna(0.0, list(STATS))


def repair_projections(projection_rows: DataFrame) -> DataFrame:
    """Typed projection rows of every run. An unreadable stat is the latest earlier readable one of the same
    player, team and position, in order of capture, or 0; ``carried_stats`` counts those taken from earlier.

    Rows are dealt out by ``_name``, once for all that follows; a player has few in each run."""
    columns = ["run_id", "date", "page_no", "row_no", *SITE_KEYS, "_name"]
    rows = drop_redeliveries(with_name(projection_rows), "proj_row_id", [*columns, *SITE_STAT_ORDER], ["_name"]).select(
        "proj_row_id", *columns, *[read_decimal(F.col(s)).alias(s) for s in SITE_STAT_ORDER])
    before = Window.partitionBy("_name", "team", "position").orderBy("run_id", "page_no", "row_no", "proj_row_id").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.select("*", *[F.last(s, ignorenulls=True).over(before).alias(f"_earlier_{s}") for s in SITE_STAT_ORDER])
    carried = sum(((F.col(s).isNull() & F.col(f"_earlier_{s}").isNotNull()).cast("bigint") for s in SITE_STAT_ORDER),
                  F.lit(0).cast("bigint"))
    return rows.select("proj_row_id", "run_id", "date", *SITE_KEYS, "_name", carried.alias("carried_stats"),
                       *[F.coalesce(s, f"_earlier_{s}", F.lit(0.0)).alias(s) for s in SITE_STAT_ORDER])
