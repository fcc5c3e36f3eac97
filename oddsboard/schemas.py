"""Declared schemas of the input tables and the two history tables."""

from __future__ import annotations

from pyspark.sql import types as T

from oddsboard.presets import BLEND_STAT_ORDER, SITE_STAT_ORDER




BOOK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("stat", T.StringType()),
    T.StructField("card_no", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("label", T.StringType()),
])

_SITE_HEAD = [
    T.StructField("run_id", T.LongType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("position", T.StringType()),
]

PROJECTION_ROWS = T.StructType(
    [T.StructField("proj_row_id", T.LongType())] + _SITE_HEAD
    + [T.StructField(s, T.StringType()) for s in SITE_STAT_ORDER]
)

ADP_ROWS = T.StructType(
    [T.StructField("adp_row_id", T.LongType())] + _SITE_HEAD + [T.StructField("adp", T.StringType())]
)

ROSTER = T.StructType([
    T.StructField("gsis_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("team_abbr", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("college", T.StringType()),
    T.StructField("jersey_number", T.IntegerType()),
    T.StructField("years_exp", T.IntegerType()),
    T.StructField("headshot_url", T.StringType()),
])

CAPTURE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("stat", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

LEAGUE_RULES = T.StructType([
    T.StructField("league_id", T.StringType()),
    T.StructField("league_name", T.StringType()),
    T.StructField("stat", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

TABLES = {
    "book_lines": BOOK_LINES,
    "projection_rows": PROJECTION_ROWS,
    "adp_rows": ADP_ROWS,
    "roster": ROSTER,
    "capture_pages": CAPTURE_PAGES,
    "league_rules": LEAGUE_RULES,
}

# Column order of the projection history (nfl_projections).
PROJECTION_HISTORY_COLUMNS = (
    ["run_id", "player", "team", "position"]
    + [f"{s}_espn" for s in SITE_STAT_ORDER]
    + ["date", "espn_projections_l1", "espn_projections_l2"]
    + [f"{s}_dk" for s in BLEND_STAT_ORDER]
    + ["vegas_projections_l1", "vegas_projections_l2"]
)

PROJECTION_HISTORY_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("player", "team", "position")]
    + [T.StructField(c, T.DateType() if c == "date" else T.DoubleType())
       for c in PROJECTION_HISTORY_COLUMNS[4:]]
)

# Column order of the ADP history (nfl_adp).
ADP_HISTORY_COLUMNS = ["run_id", "index", "player", "team", "position", "adp", "date",
                       "position_rank", "overall_rank"]

ADP_HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("index", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("adp", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("position_rank", T.DoubleType()),
    T.StructField("overall_rank", T.DoubleType()),
])

HISTORY_SCHEMAS = {"nfl_projections": PROJECTION_HISTORY_SCHEMA, "nfl_adp": ADP_HISTORY_SCHEMA}
