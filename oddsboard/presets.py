"""Domain constants: stat names, league weights, page selectors and default columns."""

from __future__ import annotations

# The eight projected stats, in the order scores add them up.
STATS = ("ints", "pass_tds", "pass_yards", "rec_tds", "rec_yards", "receptions", "rush_tds", "rush_yards")

# Order of the stat columns on the fantasy site's projection page (the *_espn columns).
SITE_STAT_ORDER = ("pass_tds", "pass_yards", "ints", "rush_yards", "rush_tds", "receptions", "rec_yards", "rec_tds")

# Order of the blended stat columns (the *_dk columns).
BLEND_STAT_ORDER = ("pass_tds", "pass_yards", "ints", "rec_tds", "rec_yards", "receptions", "rush_tds", "rush_yards")

# Sportsbook tab labels; the lower-cased label names the stat.
TAB_LABELS = ("Pass_Yards", "Pass_TDs", "Rush_Yards", "Rush_TDs", "Rec_Yards", "Rec_TDs", "Receptions", "Ints")

# Fantasy scoring weights of the two built-in leagues, per stat.
LEAGUE_WEIGHTS = {
    "l1": {"ints": -2.0, "pass_tds": 6.0, "pass_yards": 0.04, "rec_tds": 6.0,
           "rec_yards": 0.1, "receptions": 0.5, "rush_tds": 6.0, "rush_yards": 0.1},
    "l2": {"ints": -2.0, "pass_tds": 4.0, "pass_yards": 0.04, "rec_tds": 6.0,
           "rec_yards": 0.1, "receptions": 1.0, "rush_tds": 6.0, "rush_yards": 0.1},
}

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Page selectors, as (tag, class, title). A one-word class matches any class token of an
# element; a class of several words must equal the element's whole class attribute.
SITE_CELL = "jsx-5150417326 table--cell"
LINE_CARD = ("div", "sportsbook-event-accordion__wrapper expanded", None)
LINE_PLAYER = ("a", None, None)
LINE_LABEL = ("div", "sportsbook-outcome-cell__label-line-container", None)
BOARD_PLAYER = ("a", "AnchorLink link clr-link pointer", None)
BOARD_TEAM = ("span", "playerinfo__playerteam", None)
BOARD_POSITION = ("span", "playerinfo__playerpos ttu", None)
ADP_CELL = ("div", f"{SITE_CELL} sortedAscending adp tar sortable", None)
PROJECTION_CELLS = {
    "pass_tds": ("div", f"{SITE_CELL} stat-td tar sortable", "TD Pass"),
    "pass_yards": ("div", f"{SITE_CELL} stat-yds tar sortable", "Passing Yards"),
    "ints": ("div", f"{SITE_CELL} stat-int tar sortable", "Interceptions Thrown"),
    "rush_yards": ("div", f"{SITE_CELL} stat-yds tar sortable", "Rushing Yards"),
    "rush_tds": ("div", f"{SITE_CELL} stat-td tar sortable", "TD Rush"),
    "receptions": ("div", f"{SITE_CELL} stat-rec tar sortable", "Each reception"),
    "rec_yards": ("div", f"{SITE_CELL} stat-yds tar sortable", "Receiving Yards"),
    "rec_tds": ("div", f"{SITE_CELL} stat-td tar sortable", "TD Reception"),
}

# Rows a fantasy-site board page shows.
ROWS_PER_PAGE = 50

# Default columns of the two dashboard boards.
PROJECTION_BOARD_COLUMNS = ("player", "team", "position", "espn_projections_l1", "vegas_projections_l1")
ADP_BOARD_COLUMNS = ("player", "team", "position", "adp")

# History table names.
PROJECTION_HISTORY = "nfl_projections"
ADP_HISTORY = "nfl_adp"
