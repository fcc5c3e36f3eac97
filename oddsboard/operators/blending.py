"""Matching sportsbook lines to site projections, blending them, and attaching the blend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.operators.scoring import score_leagues
from oddsboard.presets import BLEND_STAT_ORDER, SITE_STAT_ORDER

KEYS = ("run_id", "player", "team", "position")
#: What rows are matched by, as columns without NULL: rows already dealt out by them are joined where they are.
MATCH_KEYS = ("run_id", "_name")


def with_name(df: DataFrame) -> DataFrame:
    """``df`` with ``_name``: the player as text that is never NULL and differs for different players."""
    return df if "_name" in df.columns else df.withColumn("_name", F.coalesce(F.concat(F.lit("="), "player"), F.lit("")))


def match_lines(wide: DataFrame, projections: DataFrame, unlisted: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Inner join of wide lines and typed projections on run and raw player text.

    Team is ignored, so namesakes on different teams share a line. ``*_vegas`` are the line
    values, ``*_espn`` the projection's. With ``unlisted``, projections without lines stay too; ``_listed``
    tells them apart. The columns ``keep``, of the projections or else of the lines, come last."""
    w, p = with_name(wide).alias("w"), with_name(projections).alias("p")
    same = (F.col("p.run_id") == F.col("w.run_id")) & (F.col("p._name") == F.col("w._name"))
    joined = p.join(w, same, "left" if unlisted else "inner")
    row_id = [F.col("p.proj_row_id")] if "proj_row_id" in projections.columns else []
    extra = [F.col("p._name").alias("_name"), F.col("w._name").isNotNull().alias("_listed")] if unlisted else []
    return joined.select(
        F.col("p.run_id").alias("run_id"), F.col("p.player").alias("player"), F.col("p.team").alias("team"),
        F.col("p.position").alias("position"), F.col("p.date").alias("date"), *row_id,
        *[F.col(f"w.{s}").alias(f"{s}_vegas") for s in BLEND_STAT_ORDER],
        *[F.col(f"p.{s}").alias(f"{s}_espn") for s in SITE_STAT_ORDER], *extra,
        *[F.col(f"p.{c}" if c in projections.columns else f"w.{c}") for c in keep])


def blend_matched(matched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per stat, the line unless it is 0, otherwise the projection; one select, no UDF. The columns ``keep`` come last."""
    row_id = ["proj_row_id"] if "proj_row_id" in matched.columns else []
    return matched.select(
        *row_id, "run_id", "player", "team", "position", "date",
        *[F.when(F.col(f"{s}_vegas") != 0, F.col(f"{s}_vegas")).otherwise(F.col(f"{s}_espn")).alias(s)
          for s in BLEND_STAT_ORDER], *keep)


def blend_sources(wide: DataFrame, projections: DataFrame) -> DataFrame:
    """One blended row per projection row whose run has lines for the same player text."""
    return blend_matched(match_lines(wide, projections)).select(
        "proj_row_id", "run_id", *BLEND_STAT_ORDER)


def attach_blend(wide: DataFrame, projections: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every projection with its site scores and, from the blended rows of the same run, player, team and
    position (NULL equals NULL), ``*_dk`` and the vegas scores.

    k projection rows sharing those keys in one run give k times k rows, as the keys define; players without
    lines keep NULL ``*_dk`` and vegas scores. The columns ``keep`` come last, as in :func:`match_lines`.

    A projection's line is found by run and player, and the rows it shares its keys with have the same run and
    player, so both steps work on rows that were dealt out once."""
    site = [f"{s}_espn" for s in SITE_STAT_ORDER]
    matched = match_lines(wide, projections, unlisted=True, keep=keep)
    rows = score_leagues(blend_matched(matched, [*site, "_name", "_listed", *keep]), "vegas_projections")
    rows = score_leagues(rows, "espn_projections", lambda s: f"{s}_espn")
    scores = ["vegas_projections_l1", "vegas_projections_l2"]
    blend = F.struct(*[F.col(s).alias(f"{s}_dk") for s in BLEND_STAT_ORDER], *scores)
    sharing = Window.partitionBy(*MATCH_KEYS, "team", "position").orderBy("_listed").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    paired = rows.withColumn("_blends", F.collect_list(F.when(F.col("_listed"), blend)).over(sharing))
    return paired.select(*KEYS, *site, "date", "espn_projections_l1", "espn_projections_l2", *keep,
                         F.explode_outer("_blends").alias("_b")).select(
        *KEYS, *site, "date", "espn_projections_l1", "espn_projections_l2",
        *[F.col(f"_b.{s}_dk") for s in BLEND_STAT_ORDER], *[F.col(f"_b.{c}") for c in scores], *keep)
