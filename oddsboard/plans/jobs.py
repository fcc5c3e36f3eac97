"""The query set: each job reads the input tables from a folder and returns a DataFrame.

Jobs that only need the newest snapshot first find the newest accepted date with a cheap
scan of a few columns, then build the history for that date alone; the date becomes a
literal filter that reaches the Parquet scans, and per-run results never depend on other
runs, so this equals filtering a full build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsboard.functions.text import nth_token, read_decimal, strip_periods, upper_team
from oddsboard.operators import matches, views
from oddsboard.operators.blending import blend_sources as blend_rows
from oddsboard.operators.blending import match_lines as match_rows
from oddsboard.operators.cleaning import (cast_lenient_lines, cast_strict_adp, cast_strict_projections,
                                          drop_redeliveries, drop_runs, line_value_token, line_values,
                                          refused_adp_value_runs, refused_projection_value_runs, small_table,
                                          typed_adp, typed_projections)
from oddsboard.operators.pivot import pivot_stats as pivot_rows
from oddsboard.operators.pivot import pivot_with_counts, refused_repeat_runs, repeated_line_runs
from oddsboard.operators.ranking import average_rank, ordinal_within, with_run_ranks
from oddsboard.operators.scoring import score_by_league_rules as league_scores
from oddsboard.operators.scoring import score_leagues as builtin_scores
from oddsboard.operators.scoring import score_one_league
from oddsboard.plans import histories as H
from oddsboard.presets import ADP_BOARD_COLUMNS, BLEND_STAT_ORDER, PROJECTION_BOARD_COLUMNS
from oddsboard.session import cut_lineage, fresh_location, in_place
from oddsboard.sources.tables import read_table, scan_capture_pages, scan_roster


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _on_date(df: DataFrame, day: dt.date | None) -> DataFrame:
    return df.where(F.lit(False)) if day is None else df.where(F.col("date") == F.lit(day))


# ---------------------------------------------------------------- newest accepted dates

def latest_adp_date(adp_rows: DataFrame) -> dt.date | None:
    """The greatest date among runs whose ADP values all read as numbers."""
    refused = refused_adp_value_runs(adp_rows)
    return drop_runs(adp_rows.select("run_id", "date"), refused).agg(F.max("date")).first()[0]


def latest_projection_date(book_lines: DataFrame, projection_rows: DataFrame) -> dt.date | None:
    """The greatest date with an accepted projection run.

    Value refusals are found with one scan of the stat columns; repeated-line refusals are
    checked only for the candidate date's lines (a date-filtered scan), stepping back a date
    only when every run of the candidate was refused."""
    excluded = [r[0] for r in refused_projection_value_runs(projection_rows).select("run_id").collect()]
    keys = projection_rows.select("run_id", "date")
    while True:
        candidates = keys.where(~F.col("run_id").isin(excluded)) if excluded else keys
        day = candidates.agg(F.max("date")).first()[0]
        if day is None:
            return None
        runs = {r[0] for r in _on_date(candidates, day).select("run_id").distinct().collect()}
        repeated = {r[0] for r in repeated_line_runs(line_values(_on_date(book_lines, day))).select("run_id").collect()}
        if runs - repeated:
            return day
        excluded.extend(runs)


def latest_adp_history(spark: SparkSession, base: str) -> DataFrame:
    adp_rows = _read(spark, base, "adp_rows")
    return H.build_adp_history(_on_date(adp_rows, latest_adp_date(adp_rows)), in_place).rows


def latest_projection_history(spark: SparkSession, base: str) -> DataFrame:
    lines, proj = _read(spark, base, "book_lines"), _read(spark, base, "projection_rows")
    day = latest_projection_date(lines, proj)
    return H.build_projection_history(_on_date(lines, day), _on_date(proj, day), in_place).rows


# ---------------------------------------------------------------- histories and summary

def adp_history(spark: SparkSession, base: str) -> DataFrame:
    return H.build_adp_history(_read(spark, base, "adp_rows")).rows


def projection_history(spark: SparkSession, base: str) -> DataFrame:
    return H.build_projection_history(_read(spark, base, "book_lines"), _read(spark, base, "projection_rows")).rows


def written_adp_history(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Builds the ADP history and appends it, partitioned by date, to the table at ``location`` (a new
    shared folder when omitted); returns the rows written."""
    from oddsboard.sources.history import append_snapshot
    return append_snapshot(adp_history(spark, base), location or fresh_location(spark, "histories"), "nfl_adp")


def written_projection_history(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Builds the projection history and appends it like :func:`written_adp_history`."""
    from oddsboard.sources.history import append_snapshot
    return append_snapshot(projection_history(spark, base), location or fresh_location(spark, "histories"), "nfl_projections")


def summary(spark: SparkSession, base: str) -> DataFrame:
    return H.build_summary(adp_history(spark, base), projection_history(spark, base), scan_roster(spark, base))


def adp_projection_join(spark: SparkSession, base: str) -> DataFrame:
    return H.join_adp_projections(adp_history(spark, base), projection_history(spark, base))


def adp_roster_ids(spark: SparkSession, base: str) -> DataFrame:
    adp = adp_history(spark, base).withColumn("player", strip_periods(F.col("player")))
    return H.enrich_with_roster(adp, scan_roster(spark, base)).select(
        "run_id", "index", "player", "team", "position", "gsis_id")


def directory(spark: SparkSession, base: str) -> DataFrame:
    """The first summary row per roster id. The summary is built only for the ADP rows that come
    first for some id, as a match with the roster does not depend on the projections."""
    adp, roster = adp_history(spark, base), scan_roster(spark, base)
    first = cut_lineage(H.first_adp_rows(adp, roster), "first-rows")
    days = [r[0] for r in first.select("date").distinct().collect()]  # at most one per day of the season
    lines, proj = _read(spark, base, "book_lines"), _read(spark, base, "projection_rows")
    history = H.build_projection_history(lines.where(F.col("date").isin(days)), proj.where(F.col("date").isin(days))).rows
    return H.player_directory(H.build_summary(first, history, roster))


def roster_columns(spark: SparkSession, base: str) -> DataFrame:
    return scan_roster(spark, base)


def capture_page_table(spark: SparkSession, base: str) -> DataFrame:
    return scan_capture_pages(spark, base)


# ---------------------------------------------------------------- typing, pivot, blend

def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    return line_value_token(_read(spark, base, "book_lines"))


def lenient_lines(spark: SparkSession, base: str) -> DataFrame:
    return cast_lenient_lines(_read(spark, base, "book_lines"))


def wide_lines(spark: SparkSession, base: str) -> DataFrame:
    return pivot_rows(_read(spark, base, "book_lines"))


def strict_projections(spark: SparkSession, base: str) -> DataFrame:
    return cast_strict_projections(_read(spark, base, "projection_rows"))


def strict_adp(spark: SparkSession, base: str) -> DataFrame:
    return cast_strict_adp(_read(spark, base, "adp_rows"))


def _accepted_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Wide lines and typed projections restricted to runs neither side refuses."""
    lines, proj = _read(spark, base, "book_lines"), _read(spark, base, "projection_rows")
    wide = pivot_with_counts(line_values(lines))
    refused = small_table(refused_repeat_runs(wide).unionByName(refused_projection_value_runs(proj)))
    wide_ok = drop_runs(wide, refused).drop(*[c for c in wide.columns if c.startswith("_n_")])
    return wide_ok, typed_projections(proj, refused).drop("page_no", "row_no")


def matched_lines(spark: SparkSession, base: str) -> DataFrame:
    wide, proj = _accepted_inputs(spark, base)
    return match_rows(wide, proj)


def blended(spark: SparkSession, base: str) -> DataFrame:
    wide, proj = _accepted_inputs(spark, base)
    return blend_rows(wide, proj)


def builtin_league_scores(spark: SparkSession, base: str) -> DataFrame:
    return builtin_scores(strict_projections(spark, base)).select(
        "proj_row_id", "espn_projections_l1", "espn_projections_l2")


def rule_league_scores(spark: SparkSession, base: str) -> DataFrame:
    return league_scores(strict_projections(spark, base), _read(spark, base, "league_rules"))


def name_keys(spark: SparkSession, base: str) -> DataFrame:
    return scan_roster(spark, base).select("gsis_id", strip_periods(F.col("display_name")).alias("clean_name"))


# ---------------------------------------------------------------- ordinals and ranks

def capture_order(spark: SparkSession, base: str) -> DataFrame:
    rows = drop_redeliveries(_read(spark, base, "adp_rows"), "adp_row_id", ["run_id", "page_no", "row_no"])
    return ordinal_within(rows, ["run_id"], "page_no", ["row_no", "adp_row_id"], "index").select(
        "adp_row_id", "run_id", "index")


def adp_position_ranks(spark: SparkSession, base: str) -> DataFrame:
    return with_run_ranks(strict_adp(spark, base)).select("adp_row_id", "position_rank")


def adp_overall_ranks(spark: SparkSession, base: str) -> DataFrame:
    return with_run_ranks(strict_adp(spark, base)).select("adp_row_id", "overall_rank")


def first_pages(spark: SparkSession, base: str, rows: int = 50, pages: int = 3) -> DataFrame:
    """ADP rows a capture limited to the first ``pages`` pages of ``rows`` rows would see."""
    adp = drop_redeliveries(_read(spark, base, "adp_rows"), "adp_row_id",
                            ["run_id", "page_no", "row_no", "player", "adp"])
    page_keys = adp.select("run_id", "page_no").distinct()
    w = Window.partitionBy("run_id").orderBy("page_no")
    kept = page_keys.select("run_id", "page_no", F.dense_rank().over(w).alias("_p")).where(F.col("_p") <= pages)
    return adp.where(F.col("row_no") < rows).join(kept.drop("_p"), ["run_id", "page_no"], "left_semi").select(
        "adp_row_id", "run_id", "page_no", "row_no", "player", "adp")


# ---------------------------------------------------------------- boards and views

def newest_dates(spark: SparkSession, base: str) -> DataFrame:
    """Each history's newest accepted date; of the lines, only those of candidate dates are read."""
    adp = latest_adp_date(_read(spark, base, "adp_rows"))
    projections = latest_projection_date(_read(spark, base, "book_lines"), _read(spark, base, "projection_rows"))
    return spark.createDataFrame([("nfl_adp", adp), ("nfl_projections", projections)],
                                 "history string, latest_date date")


def newest_adp_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return latest_adp_history(spark, base)


def adp_board(spark: SparkSession, base: str) -> DataFrame:
    """The newest ADP rows in the board's columns, which need neither numbering nor ranks."""
    adp_rows = _read(spark, base, "adp_rows")
    return typed_adp(_on_date(adp_rows, latest_adp_date(adp_rows))).select(*ADP_BOARD_COLUMNS)


def projection_board(spark: SparkSession, base: str) -> DataFrame:
    return latest_projection_history(spark, base).select(*PROJECTION_BOARD_COLUMNS)


def chosen_adp_columns(spark: SparkSession, base: str,
                       cols: Sequence[str] = ("player", "overall_rank", "position_rank", "index")) -> DataFrame:
    return views.select_columns(latest_adp_history(spark, base), cols)


def searched_board(spark: SparkSession, base: str, text: str = "qb") -> DataFrame:
    return views.search_table(projection_board(spark, base), text, PROJECTION_BOARD_COLUMNS)


def board_order() -> list:
    """Sportsbook L1 score, then site L1 score, descending; then player, team, position."""
    return [F.col("vegas_projections_l1").desc_nulls_last(), F.col("espn_projections_l1").desc_nulls_last(),
            F.col("player").asc_nulls_last(), F.col("team").asc_nulls_last(), F.col("position").asc_nulls_last()]


def projection_board_page(spark: SparkSession, base: str, offset: int = 0, n: int = 10) -> DataFrame:
    board = projection_board(spark, base)
    return views.sort_page(board, board_order(), offset, n).select(
        "row_no", "player", "team", "position", "espn_projections_l1", "vegas_projections_l1")


def season_page(spark: SparkSession, base: str, offset: int | None = None, n: int = 50) -> DataFrame:
    """One page of all draft positions of the season, earliest picks first; without an offset, the page that
    starts in the middle. Only the part of the history that holds the page is sorted."""
    order = [F.col(c).asc_nulls_last() for c in ("adp", "player", "team", "position", "date", "run_id", "index")]
    ranges = views.sort_ranges(adp_history(spark, base), order)
    return views.far_page(ranges, order, ranges.count() // 2 if offset is None else offset, n)


def top_players_by_position(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    board = projection_board(spark, base).where(F.col("vegas_projections_l1").isNotNull())
    return views.top_k_by_group(board, "position", "vegas_projections_l1", k).select(
        "position", "player", "team", "vegas_projections_l1", "pos_rank")


def _projection_counts(spark: SparkSession, base: str, chosen: Column | None = None) -> DataFrame:
    """Rows of the projection history per name, team, position and date, of the ``chosen`` players only.
    Whole runs decide refusals."""
    lines, proj = _read(spark, base, "book_lines"), _read(spark, base, "projection_rows")
    refused = small_table(repeated_line_runs(line_values(lines)).unionByName(refused_projection_value_runs(proj)))
    if chosen is not None:
        lines, proj = lines.where(chosen), proj.where(chosen)
    rows = drop_redeliveries(proj, "proj_row_id", ["run_id", *matches.KEY])  # stats don't matter to a count
    return matches.projection_counts(lines, drop_runs(rows, refused, "projection"))


def compact_summary(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Writes the player summary with one row per draft position, what it meets beside it, to a new table
    in the shared folder (or at ``location``), partitioned by date; returns that table."""
    adp = adp_history(spark, base).withColumn("player", strip_periods(F.col("player")))
    rows = matches.with_matches(adp, _projection_counts(spark, base), scan_roster(spark, base)).withColumn("summary_rows", matches.summary_rows())
    path = location or fresh_location(spark, "compact-summary")
    rows.write.partitionBy("date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _summary_for_player(spark: SparkSession, base: str, player: str) -> DataFrame:
    """The draft positions of one cleaned name, as often as the summary holds them; projections are only counted."""
    named = strip_periods(F.col("player")) == F.lit(player)
    adp = adp_history(spark, base).where(named).withColumn("player", strip_periods(F.col("player")))
    return matches.repeated(matches.with_matches(adp, _projection_counts(spark, base, named), scan_roster(spark, base)))


def default_trend_player(spark: SparkSession, base: str) -> str:
    """A name to show when none is chosen: the top pick of the newest ADP board."""
    top = latest_adp_history(spark, base).orderBy("overall_rank", "run_id", "index").select("player").first()
    return "" if top is None else top[0].replace(".", "")


def trend(spark: SparkSession, base: str, player: str | None = None) -> DataFrame:
    player = default_trend_player(spark, base) if player is None else player
    return views.player_trend(_summary_for_player(spark, base, player), player)


def trend_points(spark: SparkSession, base: str, player: str | None = None,
                 metric: str = "overall_rank") -> DataFrame:
    return views.trend_series(trend(spark, base, player), metric)


def picker_names(spark: SparkSession, base: str) -> DataFrame:
    """The picker's names. Draft positions and the roster decide them, so nothing else is read."""
    return views.player_choices(_known_players(spark, base))


def _known_players(spark: SparkSession, base: str) -> DataFrame:
    return cut_lineage(H.known_players(adp_history(spark, base), scan_roster(spark, base)), "known-players")


def player_id_lookup(spark: SparkSession, base: str, player: str | None = None) -> DataFrame:
    """The roster ids behind a picker name; without a name, the picker's first choice.

    The table of known players holds one row per roster id; it is written once and read by both steps."""
    names = _known_players(spark, base)
    if player is None:
        first = views.player_choices(names).orderBy("choice_no").select("player").first()
        player = "" if first is None else first[0]
    return views.lookup_player_id(names, player)


# ---------------------------------------------------------------- reports

def draft_value(spark: SparkSession, base: str) -> DataFrame:
    """Newest-date summary rows with the rank of the sportsbook L1 score within position and
    its gap to the ADP position rank."""
    adp_rows = _read(spark, base, "adp_rows")
    day = latest_adp_date(adp_rows)
    adp = H.build_adp_history(_on_date(adp_rows, day), in_place).rows
    proj = H.build_projection_history(_on_date(_read(spark, base, "book_lines"), day),
                                      _on_date(_read(spark, base, "projection_rows"), day), in_place).rows
    rows = cut_lineage(H.build_summary(adp, proj, scan_roster(spark, base)), "newest-summary")
    ranked = average_rank(rows, ["position"], "vegas_projections_l1", "value_rank", descending=True)
    return ranked.select("run_id", "index", "player", "team", "position", "adp", "position_rank", "proj_run_id",
                         "vegas_projections_l1", "value_rank",
                         (F.col("position_rank") - F.col("value_rank")).alias("rank_gap"))


def line_projection_gap(spark: SparkSession, base: str) -> DataFrame:
    rows = latest_projection_history(spark, base).where(F.col("vegas_projections_l1").isNotNull()).withColumn(
        "gap_l1", F.col("vegas_projections_l1") - F.col("espn_projections_l1"))
    ranked = average_rank(rows, ["run_id", "position"], "gap_l1", "gap_rank", descending=True)
    return ranked.select("run_id", "player", "team", "position", "espn_projections_l1", "vegas_projections_l1",
                         "gap_l1", "gap_rank")


def _accepted_adp(spark: SparkSession, base: str) -> DataFrame:
    """ADP history rows without numbering or ranks (enough for per-date aggregates)."""
    return typed_adp(_read(spark, base, "adp_rows"))


def adp_movement(spark: SparkSession, base: str) -> DataFrame:
    keys = ["player", "team", "position"]
    daily = _accepted_adp(spark, base).groupBy(*keys, "date").agg(F.avg("adp").alias("mean_adp"))
    per_player = daily.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.min_by("mean_adp", "date").alias("adp_first"), F.max_by("mean_adp", "date").alias("adp_last"))
    return per_player.select(*keys, "first_date", "last_date", "adp_first", "adp_last",
                             (F.col("adp_last") - F.col("adp_first")).alias("adp_change"))


def daily_consensus_adp(spark: SparkSession, base: str) -> DataFrame:
    keys = ["player", "team", "position", "date"]
    return typed_adp(_read(spark, base, "adp_rows"), together=keys).groupBy(*keys).agg(
        F.countDistinct("run_id").alias("runs"), F.avg("adp").alias("mean_adp"), F.min("adp").alias("best_adp"))


def repeated_capture_dates(spark: SparkSession, base: str) -> DataFrame:
    return (_accepted_adp(spark, base).groupBy("date")
            .agg(F.countDistinct("run_id").alias("runs"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("runs") >= 2))


def dropped_players(spark: SparkSession, base: str) -> DataFrame:
    """Players on the previous accepted ADP date that are missing from the newest one."""
    adp_rows = _read(spark, base, "adp_rows")
    refused = refused_adp_value_runs(adp_rows)
    dates = [r[0] for r in drop_runs(adp_rows.select("run_id", "date"), refused).select("date").distinct()
             .orderBy(F.col("date").desc()).limit(2).collect()]
    keys = ["player", "team", "position"]
    if len(dates) < 2:
        return typed_adp(_on_date(adp_rows, None)).select(*keys, F.col("date").alias("last_seen"))
    newest, previous = dates
    before = typed_adp(_on_date(adp_rows, previous)).select(*keys).distinct()
    after = typed_adp(_on_date(adp_rows, newest)).select(*keys).distinct()
    cond = [before[c].eqNullSafe(after[c]) for c in keys]
    return before.join(after, cond, "left_anti").select(*keys, F.lit(previous).alias("last_seen"))


def unmatched_players(spark: SparkSession, base: str) -> DataFrame:
    """ADP rows per player without a roster id; rows are counted before they are matched."""
    players = (_accepted_adp(spark, base).groupBy(strip_periods(F.col("player")).alias("player"), "team", "position")
               .agg(F.count(F.lit(1)).alias("_rows")))
    missing = H.enrich_with_roster(players, scan_roster(spark, base)).where(F.col("gsis_id").isNull())
    return missing.groupBy("player", "team", "position").agg(F.sum("_rows").alias("adp_rows"))


def match_rates(spark: SparkSession, base: str) -> DataFrame:
    """Summary rows per date, and those without a projection or a roster id. Draft positions are counted per
    join key and multiplied by what they meet, so no pair is built."""
    adp = _accepted_adp(spark, base).groupBy(strip_periods(F.col("player")).alias("player"), *matches.KEY[1:]).agg(F.count(F.lit(1)).alias("_adp"))
    met = matches.with_matches(adp, _projection_counts(spark, base), scan_roster(spark, base))
    rows = F.col("_adp") * matches.summary_rows()
    return met.groupBy("date").agg(
        F.sum(rows).alias("rows"),
        F.sum(F.when(F.col("projections") == 0, rows).otherwise(0)).alias("without_projection"),
        F.sum(F.col("_adp") * matches.rows_without_id()).alias("without_gsis_id"))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    values = drop_redeliveries(_read(spark, base, "book_lines"), "line_id",
                               ["run_id", "stat", "date", "player", "label"]).select(
        "run_id", "stat", "date", "player", read_decimal(nth_token(F.col("label"), 1)).alias("value"))
    per_player = values.groupBy("run_id", "stat", "player").agg(
        F.max("date").alias("date"), F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("_bad"),
        F.count(F.when(F.col("value") == 0, 1)).alias("_zero"))
    return per_player.groupBy("run_id", "stat").agg(
        F.max("date").alias("date"), F.sum("_n").alias("cards"), F.sum("_bad").alias("unreadable"),
        F.sum("_zero").alias("zeros"), F.count(F.when(F.col("_n") >= 2, 1)).alias("repeated_players"))


def namesakes(spark: SparkSession, base: str) -> DataFrame:
    names = name_keys(spark, base).where(F.col("clean_name").isNotNull())
    return (names.groupBy("clean_name")
            .agg(F.countDistinct("gsis_id").alias("ids"), F.sort_array(F.collect_set("gsis_id")).alias("gsis_ids"))
            .where(F.col("ids") >= 2))


def unknown_team_codes(spark: SparkSession, base: str) -> DataFrame:
    teams = (drop_redeliveries(_read(spark, base, "adp_rows"), "adp_row_id", ["team"])
             .select(upper_team(F.col("team")).alias("team_code")).where(F.col("team_code").isNotNull())
             .groupBy("team_code").agg(F.count(F.lit(1)).alias("adp_rows")))
    roster_codes = scan_roster(spark, base).select(F.col("team_abbr").alias("team_code")).where(
        F.col("team_code").isNotNull()).distinct()
    return teams.join(roster_codes, "team_code", "left_anti")


def one_league_board(spark: SparkSession, base: str, league_id: str = "lg007") -> DataFrame:
    """Newest-date projections scored under one league and ranked (descending) within run
    and position; an unknown league gives no rows."""
    proj_rows = _read(spark, base, "projection_rows")
    refused = refused_projection_value_runs(proj_rows)
    day = drop_runs(proj_rows.select("run_id", "date"), refused).agg(F.max("date")).first()[0]
    proj = typed_projections(_on_date(proj_rows, day))
    scored = score_one_league(proj, _read(spark, base, "league_rules"), league_id)
    if scored is None:
        scored = proj.withColumn("score", F.lit(None).cast("double")).where(F.lit(False))
    ranked = average_rank(scored, ["run_id", "position"], "score", "position_rank", descending=True)
    return ranked.select("proj_row_id", "player", "team", "position", "score", "position_rank")


# ---------------------------------------------------------------- pages, refusals, sinks

def page_line_cards(spark: SparkSession, base: str) -> DataFrame:
    from oddsboard.operators.extraction import extract_line_cards
    return extract_line_cards(read_table(spark, base, "capture_pages", strict=True))


def page_adp_rows(spark: SparkSession, base: str) -> DataFrame:
    from oddsboard.operators.extraction import extract_adp_rows
    return extract_adp_rows(read_table(spark, base, "capture_pages", strict=True))[0]


def page_projection_rows(spark: SparkSession, base: str) -> DataFrame:
    from oddsboard.operators.extraction import extract_projection_rows
    return extract_projection_rows(read_table(spark, base, "capture_pages", strict=True))[0]


def page_element_text(spark: SparkSession, base: str, tag: str = "span",
                      cls: str | None = "playerinfo__playerpos ttu", title: str | None = None) -> DataFrame:
    from oddsboard.operators.extraction import element_text
    return element_text(read_table(spark, base, "capture_pages", strict=True), tag, cls, title)


def refused_capture_runs(spark: SparkSession, base: str) -> DataFrame:
    """Every run a history build refuses, with the history and the reason."""
    from oddsboard.plans.refresh import adp_history_from_pages, projection_history_from_pages
    pages = read_table(spark, base, "capture_pages", strict=True)
    lines, proj = _read(spark, base, "book_lines"), _read(spark, base, "projection_rows")
    adp_rows = _read(spark, base, "adp_rows")
    of_rows = repeated_line_runs(line_values(lines)).unionByName(refused_projection_value_runs(proj))
    parts = [
        of_rows.withColumn("history", F.lit("nfl_projections")),
        refused_adp_value_runs(adp_rows).withColumn("history", F.lit("nfl_adp")),
        projection_history_from_pages(pages).refused,
        adp_history_from_pages(pages).refused,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("run_id", "history", "reason", "date").distinct()


def refreshed_adp(spark: SparkSession, base: str, history_location: str | None = None) -> DataFrame:
    """ADP snapshots refreshed from the captured pages and appended to a history."""
    from oddsboard.plans.refresh import refresh_adp
    return refresh_adp(spark, base, history_location or fresh_location(spark, "histories"))


def refreshed_projections(spark: SparkSession, base: str, history_location: str | None = None) -> DataFrame:
    """Projection snapshots refreshed from the captured pages and appended to a history."""
    from oddsboard.plans.refresh import refresh_projections
    return refresh_projections(spark, base, history_location or fresh_location(spark, "histories"))


def _built(spark: SparkSession, base: str):
    return (("nfl_projections", projection_history(spark, base)), ("nfl_adp", adp_history(spark, base)))


def appended_snapshots(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Append both built histories to ``location`` (a fresh shared folder when omitted);
    one row per history and run with the rows written."""
    from oddsboard.sources.history import append_snapshot, rows_per_run
    location = location or fresh_location(spark, "histories")
    out = None
    for name, rows in _built(spark, base):
        part = rows_per_run(append_snapshot(rows, location, name), name, "rows_written")
        out = part if out is None else out.unionByName(part)
    return out


def replaced_snapshot_dates(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Write both histories replacing the dates present; rows stored per history and date."""
    from oddsboard.sources.history import read_history, replace_snapshot_dates, rows_per_date
    location = location or fresh_location(spark, "histories")
    out = None
    for name, rows in _built(spark, base):
        replace_snapshot_dates(rows, location, name)
        part = rows_per_date(read_history(spark, location, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def merged_snapshot_runs(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Upsert both histories by run; rows stored per history and run afterwards."""
    from oddsboard.sources.history import merge_snapshot_runs, read_history, rows_per_run
    location = location or fresh_location(spark, "histories")
    out = None
    for name, rows in _built(spark, base):
        merge_snapshot_runs(rows, location, name)
        part = rows_per_run(read_history(spark, location, name), name, "rows_stored")
        out = part if out is None else out.unionByName(part)
    return out


def resumed_adp_history(spark: SparkSession, base: str, location: str | None = None,
                        batch_rows: int = 50_000) -> DataFrame:
    """Load the ADP history incrementally in landing order, stopping after every two slices and
    resuming from the recorded progress, then return the stored history."""
    from oddsboard.sources.history import read_history
    from oddsboard.streaming.resume import load_adp_increments
    adp_rows = _read(spark, base, "adp_rows")
    location = location or fresh_location(spark, "resume")
    while not load_adp_increments(adp_rows, location, batch_rows, max_slices=2):
        pass
    return read_history(spark, location, "nfl_adp")


def attached_blend(spark: SparkSession, base: str) -> DataFrame:
    """Every projection row with the blended stats and sportsbook scores attached (NULL for
    players without lines); this is the last step of the projection history build."""
    return H.build_projection_history(_read(spark, base, "book_lines"), _read(spark, base, "projection_rows")).rows


def draft_value_over_replacement(spark: SparkSession, base: str) -> DataFrame:
    """Newest projection snapshot ranked by value over replacement: the best available score
    (sportsbook-blended where lines exist, else the site's) minus the score of the first player
    beyond the starters of a 12-team league at that position."""
    from oddsboard.operators.draft_value import best_projection, value_over_replacement
    board = latest_projection_history(spark, base).select(
        "run_id", "player", "team", "position", best_projection().alias("score"))
    return value_over_replacement(board).select(
        "run_id", "player", "team", "position", "score", "replacement_score", "vor", "vor_rank")


def blend_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per accepted run and stat: how many site projection rows the book matched by player,
    how many of them took the sportsbook line, and how many fell back to the site's number
    because the line was 0 or missing; with the run's projection rows for the match rate."""
    wide, proj = _accepted_inputs(spark, base)
    matched = match_rows(wide, proj)
    stats = F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(f"{s}_vegas").alias("line"))
                                for s in BLEND_STAT_ORDER])).alias("s")
    per_stat = (matched.select("run_id", "date", stats)
                .groupBy("run_id", "s.stat").agg(
                    F.max("date").alias("date"), F.count(F.lit(1)).alias("matched_rows"),
                    F.count(F.when(F.col("s.line") != 0, 1)).alias("line_used"),
                    F.count(F.when(F.col("s.line") == 0, 1)).alias("fell_back")))
    totals = proj.groupBy("run_id").agg(F.max("date").alias("date"), F.count(F.lit(1)).alias("projection_rows"))
    every = totals.select("*", F.explode(F.array(*map(F.lit, BLEND_STAT_ORDER))).alias("stat"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("matched_rows", "line_used", "fell_back")]
    return every.join(per_stat.drop("date"), ["run_id", "stat"], "left").select("run_id", "date", "stat", "projection_rows", *counts)
