"""Building the two histories (projections and ADP) and the dashboard's player summary."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.text import read_decimal, strip_periods, upper_team
from oddsboard.operators.blending import MATCH_KEYS, attach_blend, with_name
from oddsboard.operators.cleaning import (drop_redeliveries, drop_runs, line_values,
                                          refused_adp_value_runs, refused_projection_value_runs,
                                          typed_adp)
from oddsboard.operators.pivot import pivot_with_counts, refused_repeat_runs
from oddsboard.operators.ranking import ordinal_within, with_block, with_run_ranks
from oddsboard.operators.repair import repair_lines, repair_projections
from oddsboard.presets import ADP_HISTORY, BLEND_STAT_ORDER, PROJECTION_HISTORY, SITE_STAT_ORDER
from oddsboard.schemas import ADP_HISTORY_COLUMNS, PROJECTION_HISTORY_COLUMNS
from oddsboard.session import cut_lineage


class Build:
    """A history build: the runs it refused (``run_id, history, reason, date``) and its rows.

    The rows are planned on first use, so a caller that only reports refusals never pays for
    materialising the accepted rows."""

    def __init__(self, rows: Callable[[], DataFrame] | DataFrame, refused: DataFrame):
        self._rows = rows
        self.refused = refused

    @cached_property
    def rows(self) -> DataFrame:
        return self._rows() if callable(self._rows) else self._rows


def _with_history(refused: DataFrame, history: str) -> DataFrame:
    return refused.select("run_id", F.lit(history).alias("history"), "reason", "date")


def adp_history_from_typed(typed: DataFrame, keep: Callable = cut_lineage) -> DataFrame:
    """ADP history rows from typed ADP rows of accepted runs (with ``page_no``, ``row_no`` and
    a row id column ``adp_row_id`` giving the capture order)."""
    numbered = ordinal_within(typed, ["run_id"], "page_no", ["row_no", "adp_row_id"], "index", keep)
    ranked = with_run_ranks(numbered, "adp", keep)
    return ranked.select(*ADP_HISTORY_COLUMNS)


def build_adp_history(adp_rows: DataFrame, keep: Callable = cut_lineage) -> Build:
    """Every ADP row of every accepted run, numbered in capture order (``index``) and ranked
    by ADP within its position and within its run, ties sharing their average rank.

    ``keep`` holds results that several branches read: written once by default, or planned
    :func:`~oddsboard.session.in_place` for a small selection of rows."""
    refused = keep(refused_adp_value_runs(adp_rows), "refused-runs")
    return Build(lambda: adp_history_from_typed(typed_adp(with_block(adp_rows, "page_no"), refused, ["run_id", "_block"]), keep),
                 _with_history(refused, ADP_HISTORY))


def projection_history_from(values: DataFrame, projections: DataFrame, refused: DataFrame,
                            keep: Callable = cut_lineage) -> Build:
    """Projection history from typed long lines (``run_id, date, player, stat, value``) and
    typed projection rows (``run_id, date, player, team, position`` and the eight stats),
    leaving out ``refused`` runs and runs where a player has two lines for one stat."""
    # The lines are the largest input: pivot them once; refusal checks and the blend read it.
    wide = keep(pivot_with_counts(values), "wide-lines")
    refused = keep(refused_repeat_runs(wide).unionByName(refused.select("run_id", "date", "reason")), "refused-runs")

    def rows() -> DataFrame:
        wide_ok = drop_runs(wide, refused, "projection").select("run_id", "player", "date", *BLEND_STAT_ORDER)
        return attach_blend(wide_ok, drop_runs(projections, refused)).select(*PROJECTION_HISTORY_COLUMNS)

    return Build(rows, _with_history(refused, PROJECTION_HISTORY))


def build_projection_history(book_lines: DataFrame, projection_rows: DataFrame, keep: Callable = cut_lineage) -> Build:
    """Each site projection row of an accepted run with its own two league scores and, where
    the book has lines for the player in that run, the blended stats and vegas scores.

    A run is refused when one player has two lines for one stat, or when a projection stat
    is not a plain decimal number. ``keep`` is that of :func:`build_adp_history`."""
    # Stats are read before the rows are dealt out: numbers take less room than their text.
    typed = with_name(projection_rows).select("proj_row_id", "run_id", "_name", "date", "player", "team", "position",
                                              *[read_decimal(F.col(s)).alias(s) for s in SITE_STAT_ORDER])
    projections = drop_redeliveries(typed, "proj_row_id", together=MATCH_KEYS)
    return projection_history_from(line_values(book_lines), projections,
                                   refused_projection_value_runs(projection_rows), keep)


def repair_projection_history(book_lines: DataFrame, projection_rows: DataFrame) -> DataFrame:
    """The projection history without refused runs: what a run failed to read is taken from the latest earlier
    run that could read it. ``carried_lines`` and ``carried_stats`` count those values in each row. Rows of
    runs that read everything equal those of :func:`build_projection_history`."""
    lines = cut_lineage(repair_lines(book_lines, projection_rows.select("run_id", "player")), "repaired-lines")
    counts = ["carried_lines", "carried_stats"]
    return attach_blend(lines, repair_projections(projection_rows), counts).select(*PROJECTION_HISTORY_COLUMNS, *counts).fillna(0, ["carried_lines"])


def join_adp_projections(adp: DataFrame, projections: DataFrame, team: str = "team") -> DataFrame:
    """Every ADP history row paired with each projection history row of equal period-free
    player, team, position and date (NULL equals NULL, any run of that date), or NULLs. ``team`` is the column
    of ``adp`` that holds the team as the site writes it."""
    a = adp.withColumn("player", strip_periods(F.col("player"))).alias("a")
    p = projections.withColumn("player", strip_periods(F.col("player"))).alias("p")
    cond = (F.col("a.player").eqNullSafe(F.col("p.player")) & F.col(f"a.{team}").eqNullSafe(F.col("p.team"))
            & F.col("a.position").eqNullSafe(F.col("p.position")) & (F.col("a.date") == F.col("p.date")))
    value_cols = [c for c in PROJECTION_HISTORY_COLUMNS if c not in ("run_id", "player", "team", "position", "date")]
    return a.join(p, cond, "left").select(
        *[F.col(f"a.{c}").alias(c) for c in ADP_HISTORY_COLUMNS],
        F.col("p.run_id").alias("proj_run_id"), *[F.col(f"p.{c}").alias(c) for c in value_cols],
        *[F.col(f"a.{c}") for c in adp.columns if c not in (*ADP_HISTORY_COLUMNS, team)])


def enrich_with_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """``df`` (period-free player) with ``gsis_id`` of every roster row whose period-free
    display name, team code and position equal its player, upper-cased team and position
    (NULL equals NULL), or NULL when none. Team codes are not translated."""
    left = df.withColumn("team", upper_team(F.col("team"))).alias("d")
    right = roster.select(strip_periods(F.col("display_name")).alias("_name"), F.col("team_abbr").alias("_team"),
                          F.col("position").alias("_pos"), "gsis_id").alias("r")
    cond = (F.col("d.player").eqNullSafe(F.col("r._name")) & F.col("d.team").eqNullSafe(F.col("r._team"))
            & F.col("d.position").eqNullSafe(F.col("r._pos")))
    return left.join(right, cond, "left").select(*[F.col(f"d.{c}") for c in df.columns], F.col("r.gsis_id"))


def build_summary(adp: DataFrame, projections: DataFrame, roster: DataFrame) -> DataFrame:
    """The dashboard's player summary: ADP history joined to the projection history and to
    the roster by period-free name, team, position (and date for projections).

    Roster ids are found first, for the narrow ADP rows: joined to projections the rows are more and wide, and
    a roster too large to go to every task would have all of them shuffled once more."""
    known = enrich_with_roster(adp.select("*", F.col("team").alias("_site_team")).withColumn("player", strip_periods(F.col("player"))), roster)
    return join_adp_projections(known, projections, "_site_team")


def first_adp_rows(adp: DataFrame, roster: DataFrame) -> DataFrame:
    """The ADP history rows that come first, by date, run and index, for some roster id or for none."""
    read = adp.select("*", F.col("player").alias("_player"), F.col("team").alias("_site_team"))  # matching changes both
    known = enrich_with_roster(read.withColumn("player", strip_periods(F.col("player"))), roster)
    row = ["date", "run_id", "index", F.col("_player").alias("player"), F.col("_site_team").alias("team"),
           *[c for c in adp.columns if c not in ("date", "run_id", "index", "player", "team")]]
    return known.groupBy("gsis_id").agg(F.min(F.struct(*row)).alias("f")).select("f.*").distinct().select(*adp.columns)


def known_players(adp: DataFrame, roster: DataFrame) -> DataFrame:
    """The directory without projections: its first ADP row per roster id, which projections never change."""
    return player_directory(enrich_with_roster(adp.withColumn("player", strip_periods(F.col("player"))), roster))


def player_directory(summary: DataFrame, daily: bool = False) -> DataFrame:
    """The first summary row per ``gsis_id``, or with ``daily`` per date and ``gsis_id`` (all rows without an id collapse to one), first in
    order of date, run_id, index, then the other columns ascending with NULLs first.

    A ``min`` over a struct of the ordering columns is a combinable aggregate, so even the
    large group of rows without an id is reduced map-side instead of being sorted in one task."""
    cols = summary.columns
    order = ["date", "run_id", "index"] + [c for c in cols if c not in ("date", "run_id", "index", "gsis_id")]
    first = summary.groupBy(*(["date"] if daily else []), "gsis_id").agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    return first.select(*[F.col(f"_first.{c}").alias(c) if c != "gsis_id" else F.col("gsis_id") for c in cols])

