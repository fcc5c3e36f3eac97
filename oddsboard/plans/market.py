"""Jobs that compare sources: player links, line movement, draft sheets, the sportsbook's lead over
the draft market, and draft-position forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.functions.text import nth_token, read_decimal
from oddsboard.operators import drafts, movement, names, tiers
from oddsboard.operators.cleaning import (drop_redeliveries, drop_runs, line_values, refused_adp_value_runs,
                                          refused_projection_value_runs, small_table, typed_adp, typed_projections)
from oddsboard.operators.pivot import repeated_line_runs
from oddsboard.operators.ranking import average_rank
from oddsboard.operators.scoring import score_by_league_rules
from oddsboard.plans.histories import build_projection_history
from oddsboard.presets import STATS
from oddsboard.session import cut_lineage
from oddsboard.sources.tables import read_table, scan_roster


def linked_players(spark: SparkSession, base: str) -> DataFrame:
    """Every site player with the sportsbook's spellings of the name and the roster id."""
    site = read_table(spark, base, "projection_rows").select(*names.SITE_KEYS).unionByName(
        read_table(spark, base, "adp_rows").select(*names.SITE_KEYS))
    return names.link_players(site, read_table(spark, base, "book_lines"), scan_roster(spark, base))


def line_movement(spark: SparkSession, base: str) -> DataFrame:
    """The season's sportsbook lines as periods of unchanged value per player and stat."""
    lines = read_table(spark, base, "book_lines")
    refused = small_table(repeated_line_runs(line_values(lines)))
    values = drop_redeliveries(lines, "line_id", ["run_id", "date", "player", "stat", "label"], ["player", "stat"]).select(
        "run_id", "date", "player", "stat", read_decimal(nth_token(F.col("label"), 1)).alias("value"))
    return movement.line_periods(drop_runs(values, refused, "repeated-line"))


def newest_projection_run(lines: DataFrame, projections: DataFrame, refused: DataFrame) -> int | None:
    """The greatest accepted run id. ``refused`` holds the runs with unreadable values; lines are
    checked for repeats one candidate run at a time, newest first, so few of them are read."""
    runs = drop_runs(projections.select("run_id"), refused)
    newest = runs.agg(F.max("run_id")).first()[0]
    while newest is not None and repeated_line_runs(line_values(lines.where(F.col("run_id") == newest))).take(1):
        newest = runs.where(F.col("run_id") < newest).agg(F.max("run_id")).first()[0]
    return newest


def draft_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Each player's points under every league's scoring in the newest capture. A stat is the
    sportsbook's line where all spellings of the name agree on one, else the site's number."""
    lines, projections = read_table(spark, base, "book_lines"), read_table(spark, base, "projection_rows")
    refused = small_table(refused_projection_value_runs(projections))
    run = newest_projection_run(lines, projections, refused)
    keys = list(names.SITE_KEYS)
    rows = typed_projections(projections.where(F.col("run_id") == F.lit(run)), refused)
    first = F.min(F.struct("page_no", "row_no", "proj_row_id", *STATS)).alias("_first")
    players = rows.groupBy(*keys).agg(first).select(*keys, "_first.proj_row_id", *[f"_first.{s}" for s in STATS])
    players = players.join(names.keyed_names(players), F.col("player").eqNullSafe(F.col("name")), "left").drop("name")

    book = line_values(lines.where(F.col("run_id") == F.lit(run))).where(F.col("value") != 0)
    book = book.join(names.keyed_names(book), F.col("player") == F.col("name"))
    agreed = []
    for s in STATS:
        value = F.when(F.col("stat") == s, F.col("value"))
        agreed.append(F.when(F.min(value) == F.max(value), F.max(value)).alias(f"_line_{s}"))
    blended = players.join(book.groupBy("name_key").agg(*agreed), "name_key", "left")
    taken = sum((F.col(f"_line_{s}").isNotNull().cast("bigint") for s in STATS), F.lit(0).cast("bigint"))
    blended = blended.select(*keys, taken.alias("book_stats"),
                             *[F.coalesce(f"_line_{s}", s).alias(s) for s in STATS])

    adp_rows = read_table(spark, base, "adp_rows")
    bad_adp = small_table(refused_adp_value_runs(adp_rows))
    adp_run = drop_runs(adp_rows.select("run_id"), bad_adp).agg(F.max("run_id")).first()[0]
    picks = typed_adp(adp_rows.where(F.col("run_id") == F.lit(adp_run)), bad_adp).groupBy(
        *[F.col(c).alias(f"_k_{c}") for c in keys]).agg(F.min("adp").alias("adp"))
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    sheet = cut_lineage(blended.join(picks, same, "left").select(*blended.columns, "adp"), "draft-sheet")

    scored = score_by_league_rules(sheet, read_table(spark, base, "league_rules"), [*keys, "book_stats", "adp"])
    ranked = average_rank(scored.withColumn("_points", F.round("score", 6)), ["league_id", "position"], "_points",
                          "position_rank", descending=True)
    return ranked.select("league_id", *keys, "score", "position_rank", "book_stats", "adp")


def draft_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Every league's draft sheet in tiers of similar players per position."""
    sheet = cut_lineage(draft_sheets(spark, base).select("league_id", *names.SITE_KEYS, "score"), "draft-sheets")
    return tiers.score_tiers(sheet, ["league_id", "position"], "score")


def simulated_drafts(spark: SparkSession, base: str) -> DataFrame:
    """Every league's draft from every seat, by the sportsbook's numbers against draft positions."""
    sheet = draft_sheets(spark, base).select("league_id", *names.SITE_KEYS, "score", "adp")
    return drafts.simulate_drafts(cut_lineage(sheet, "draft-sheets"))


def book_leads_market(spark: SparkSession, base: str) -> DataFrame:
    """Whether changes of the sportsbook-blended points come before changes of draft position."""
    history = build_projection_history(read_table(spark, base, "book_lines"),
                                       read_table(spark, base, "projection_rows")).rows
    points = history.withColumn("points", F.col("vegas_projections_l1")).where(F.col("points").isNotNull())
    return movement.lead_lag(points, typed_adp(read_table(spark, base, "adp_rows")))


def forecast_adp(spark: SparkSession, base: str, horizon: int = 7) -> DataFrame:
    """Draft positions a week after the newest date, and a week after the date a week before it, where
    the outcome is known and shows how far to trust the forecast."""
    adp = cut_lineage(movement.daily_positions(typed_adp(read_table(spark, base, "adp_rows"))), "daily-positions")
    newest = adp.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    backtest = movement.forecast_positions(adp, newest - dt.timedelta(days=horizon), horizon)
    return backtest.unionByName(movement.forecast_positions(adp, newest, horizon))
