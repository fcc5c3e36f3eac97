"""SQL statements that state what the jobs in :mod:`oddsboard.plans.jobs` return, written for
DuckDB over views named like the input tables. Tests run both and compare the rows.

Each statement is self-contained; shared steps are written once as CTE fragments below.
"""

from __future__ import annotations

from oddsboard.presets import BLEND_STAT_ORDER, LEAGUE_WEIGHTS, SITE_STAT_ORDER, STATS

# A plain decimal number, and one run of non-white-space characters (Unicode white space).
_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_TOKEN = r"'[^\s\x{000B}\x{0085}\p{Z}]+'"


def _ok(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, {_DECIMAL}), false)"


def _score(alias: str, weights: dict, suffix: str = "") -> str:
    return " + ".join(f"{alias}.{s}{suffix} * CAST({weights[s]!r} AS DOUBLE)" for s in STATS if s in weights)


def _avg_rank(part: str, order: str) -> str:
    return (f"(CAST(rank() OVER (PARTITION BY {part} ORDER BY {order}) AS DOUBLE) + "
            f"count({order.split()[0]}) OVER (PARTITION BY {part} ORDER BY {order} "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2")


L1, L2 = LEAGUE_WEIGHTS["l1"], LEAGUE_WEIGHTS["l2"]

ADP_CTES = f"""
adp_d AS (SELECT * FROM adp_rows QUALIFY row_number() OVER (PARTITION BY adp_row_id) = 1),
adp_bad AS (SELECT DISTINCT run_id FROM adp_rows WHERE NOT {_ok('adp')}),
adp_t AS (SELECT adp_row_id, run_id, date, page_no, row_no, player, team, position, CAST(adp AS DOUBLE) AS adp
          FROM adp_d WHERE run_id NOT IN (SELECT run_id FROM adp_bad)),
adp_h AS (SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_no, row_no, adp_row_id) - 1 AS "index",
                 player, team, position, adp, date,
                 CASE WHEN position IS NOT NULL THEN {_avg_rank('run_id, position', 'adp ASC')} END AS position_rank,
                 {_avg_rank('run_id', 'adp ASC')} AS overall_rank
          FROM adp_t)"""

_WIDE = ",\n       ".join(
    f"coalesce(max(CASE WHEN stat = '{s}' THEN coalesce(value, 0) END), 0) AS {s}, "
    f"count(CASE WHEN stat = '{s}' THEN 1 END) AS n_{s}" for s in STATS)
_REPEAT = " OR ".join(f"n_{s} > 1" for s in STATS)
_ALL_OK = " AND ".join(_ok(s) for s in SITE_STAT_ORDER)

LINE_CTES = f"""
l_d AS (SELECT * FROM book_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1),
l_tok AS (SELECT *, regexp_extract_all(label, {_TOKEN})[2] AS token FROM l_d),
l_v AS (SELECT line_id, run_id, date, player, stat AS tab, lower(stat) AS stat,
               CASE WHEN {_ok('token')} THEN CAST(token AS DOUBLE) END AS value FROM l_tok),
wide_all AS (SELECT run_id, player, max(date) AS date,
       {_WIDE}
       FROM l_v GROUP BY run_id, player),
rep_bad AS (SELECT DISTINCT run_id FROM wide_all WHERE {_REPEAT})"""

PROJ_CTES = f"""
proj_bad AS (SELECT DISTINCT run_id FROM projection_rows WHERE NOT ({_ALL_OK})),
p_d AS (SELECT * FROM projection_rows QUALIFY row_number() OVER (PARTITION BY proj_row_id) = 1),
p_t AS (SELECT proj_row_id, run_id, date, player, team, position,
               {', '.join(f'CAST({s} AS DOUBLE) AS {s}' for s in SITE_STAT_ORDER)}
        FROM p_d WHERE run_id NOT IN (SELECT run_id FROM proj_bad))"""

BLEND_CTES = f"""{LINE_CTES},{PROJ_CTES},
all_bad AS (SELECT run_id FROM rep_bad UNION SELECT run_id FROM proj_bad),
w_ok AS (SELECT * FROM wide_all WHERE run_id NOT IN (SELECT run_id FROM all_bad)),
p_ok AS (SELECT * FROM p_t WHERE run_id NOT IN (SELECT run_id FROM all_bad)),
matched AS (SELECT p.run_id, p.player, p.team, p.position, p.date, p.proj_row_id,
                   {', '.join(f'w.{s} AS {s}_vegas' for s in BLEND_STAT_ORDER)},
                   {', '.join(f'p.{s} AS {s}_espn' for s in SITE_STAT_ORDER)}
            FROM w_ok w JOIN p_ok p ON w.run_id = p.run_id AND w.player IS NOT DISTINCT FROM p.player),
blend AS (SELECT proj_row_id, run_id, player, team, position, date,
                 {', '.join(f'CASE WHEN {s}_vegas <> 0 THEN {s}_vegas ELSE {s}_espn END AS {s}' for s in BLEND_STAT_ORDER)}
          FROM matched),
proj_h AS (SELECT l.run_id, l.player, l.team, l.position,
                  {', '.join(f'l.{s} AS {s}_espn' for s in SITE_STAT_ORDER)}, l.date,
                  {_score('l', L1)} AS espn_projections_l1, {_score('l', L2)} AS espn_projections_l2,
                  {', '.join(f'r.{s} AS {s}_dk' for s in BLEND_STAT_ORDER)},
                  {_score('r', L1)} AS vegas_projections_l1, {_score('r', L2)} AS vegas_projections_l2
           FROM p_ok l LEFT JOIN blend r
             ON l.run_id = r.run_id AND l.player IS NOT DISTINCT FROM r.player
            AND l.team IS NOT DISTINCT FROM r.team AND l.position IS NOT DISTINCT FROM r.position)"""

_VALUE_COLS = ([f"{s}_espn" for s in SITE_STAT_ORDER] + ["espn_projections_l1", "espn_projections_l2"]
               + [f"{s}_dk" for s in BLEND_STAT_ORDER] + ["vegas_projections_l1", "vegas_projections_l2"])
_ADP_COLS = ["run_id", '"index"', "player", "team", "position", "adp", "date", "position_rank", "overall_rank"]

SUMMARY_CTES = f"""{ADP_CTES},{BLEND_CTES},
adp_c AS (SELECT run_id, "index", replace(player, '.', '') AS player, team, position, adp, date,
                 position_rank, overall_rank FROM adp_h),
proj_c AS (SELECT *, replace(player, '.', '') AS cplayer FROM proj_h),
ap AS (SELECT {', '.join('a.' + c for c in _ADP_COLS)}, p.run_id AS proj_run_id,
              {', '.join('p.' + c for c in _VALUE_COLS)}
       FROM adp_c a LEFT JOIN proj_c p
         ON a.player IS NOT DISTINCT FROM p.cplayer AND a.team IS NOT DISTINCT FROM p.team
        AND a.position IS NOT DISTINCT FROM p.position AND a.date = p.date),
ros AS (SELECT replace(display_name, '.', '') AS name, team_abbr, position, gsis_id FROM roster),
summary AS (SELECT ap.run_id, ap."index", ap.player, upper(ap.team) AS team, ap.position, ap.adp, ap.date,
                   ap.position_rank, ap.overall_rank, ap.proj_run_id, {', '.join('ap.' + c for c in _VALUE_COLS)},
                   r.gsis_id
            FROM ap LEFT JOIN ros r
              ON ap.player IS NOT DISTINCT FROM r.name AND upper(ap.team) IS NOT DISTINCT FROM r.team_abbr
             AND ap.position IS NOT DISTINCT FROM r.position)"""

ADP_HISTORY = f"WITH {ADP_CTES}\nSELECT * FROM adp_h"
PROJECTION_HISTORY = f"WITH {BLEND_CTES}\nSELECT * FROM proj_h"
SUMMARY = f"WITH {SUMMARY_CTES}\nSELECT * FROM summary"

STRICT_ADP = f"WITH {ADP_CTES}\nSELECT adp_row_id, run_id, date, player, team, position, adp FROM adp_t"
STRICT_PROJECTIONS = f"""WITH {PROJ_CTES}
SELECT proj_row_id, run_id, date, player, team, position, {', '.join(SITE_STAT_ORDER)} FROM p_t"""
LINE_TOKENS = f"WITH {LINE_CTES}\nSELECT line_id, token FROM l_tok"
LENIENT_LINES = f"WITH {LINE_CTES}\nSELECT line_id, run_id, player, tab AS stat, value FROM l_v"
WIDE_LINES = f"""WITH {LINE_CTES}
SELECT run_id, player, date, {', '.join(BLEND_STAT_ORDER)} FROM wide_all
WHERE run_id NOT IN (SELECT run_id FROM rep_bad)"""
CAPTURE_ORDER = f"""WITH {ADP_CTES}
SELECT adp_row_id, run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_no, row_no, adp_row_id) - 1 AS "index"
FROM adp_d"""
POSITION_RANKS = f"""WITH {ADP_CTES}
SELECT adp_row_id, CASE WHEN position IS NOT NULL THEN {_avg_rank('run_id, position', 'adp ASC')} END AS position_rank
FROM adp_t"""
OVERALL_RANKS = f"WITH {ADP_CTES}\nSELECT adp_row_id, {_avg_rank('run_id', 'adp ASC')} AS overall_rank FROM adp_t"
BUILTIN_LEAGUE_SCORES = f"""WITH {PROJ_CTES}
SELECT proj_row_id, {_score('p_t', L1)} AS espn_projections_l1, {_score('p_t', L2)} AS espn_projections_l2 FROM p_t"""

_RULE_WEIGHTS = ", ".join(f"coalesce(max(CASE WHEN stat = '{s}' THEN weight END), 0) AS w_{s}" for s in STATS)
_RULE_SCORE = " + ".join(f"p.{s} * r.w_{s}" for s in STATS)
RULES_CTE = f"rules AS (SELECT league_id, {_RULE_WEIGHTS} FROM league_rules GROUP BY league_id)"
RULE_LEAGUE_SCORES = f"""WITH {PROJ_CTES}, {RULES_CTE}
SELECT p.proj_row_id, r.league_id, {_RULE_SCORE} AS score FROM p_t p CROSS JOIN rules r"""

NAME_KEYS = "SELECT gsis_id, replace(display_name, '.', '') AS clean_name FROM roster"
ROSTER_COLUMNS = "SELECT gsis_id, display_name, team_abbr, position FROM roster"
CAPTURE_PAGE_TABLE = """SELECT page_id, run_id, date, source,
       CASE WHEN source = 'lines' THEN stat ELSE 'page ' || CAST(page_no AS VARCHAR) END AS label, html
FROM capture_pages"""

NEWEST_ADP_SNAPSHOT = f"WITH {ADP_CTES}\nSELECT * FROM adp_h WHERE date = (SELECT max(date) FROM adp_h)"
ADP_BOARD = f"""WITH {ADP_CTES}
SELECT player, team, position, adp FROM adp_h WHERE date = (SELECT max(date) FROM adp_h)"""
PROJECTION_BOARD_CTES = f"""{BLEND_CTES},
board AS (SELECT player, team, position, espn_projections_l1, vegas_projections_l1 FROM proj_h
          WHERE date = (SELECT max(date) FROM proj_h))"""
PROJECTION_BOARD = f"WITH {PROJECTION_BOARD_CTES}\nSELECT * FROM board"
NEWEST_DATES = f"""WITH {ADP_CTES},{BLEND_CTES}
SELECT 'nfl_adp' AS history, max(date) AS latest_date FROM adp_h
UNION ALL SELECT 'nfl_projections', max(date) FROM proj_h"""

MATCHED_LINES = f"WITH {BLEND_CTES}\nSELECT * FROM matched"
BLENDED = f"WITH {BLEND_CTES}\nSELECT proj_row_id, run_id, {', '.join(BLEND_STAT_ORDER)} FROM blend"
ADP_PROJECTION_JOIN = f"WITH {SUMMARY_CTES}\nSELECT * FROM ap"
ADP_ROSTER_CTES = f"""{ADP_CTES},
ros AS (SELECT replace(display_name, '.', '') AS name, team_abbr, position, gsis_id FROM roster),
enriched AS (SELECT a.run_id, a."index", replace(a.player, '.', '') AS player, upper(a.team) AS team, a.position,
                    r.gsis_id
             FROM adp_h a LEFT JOIN ros r
               ON replace(a.player, '.', '') IS NOT DISTINCT FROM r.name
              AND upper(a.team) IS NOT DISTINCT FROM r.team_abbr AND a.position IS NOT DISTINCT FROM r.position)"""
ADP_ROSTER_IDS = f"WITH {ADP_ROSTER_CTES}\nSELECT * FROM enriched"
UNMATCHED_PLAYERS = f"""WITH {ADP_ROSTER_CTES}
SELECT player, team, position, count(*) AS adp_rows FROM enriched WHERE gsis_id IS NULL GROUP BY ALL"""

DAILY_CONSENSUS_ADP = f"""WITH {ADP_CTES}
SELECT player, team, position, date, count(DISTINCT run_id) AS runs, avg(adp) AS mean_adp, min(adp) AS best_adp
FROM adp_t GROUP BY ALL"""
REPEATED_CAPTURE_DATES = f"""WITH {ADP_CTES}
SELECT date, count(DISTINCT run_id) AS runs, count(*) AS rows FROM adp_t GROUP BY date
HAVING count(DISTINCT run_id) >= 2"""
ADP_MOVEMENT = f"""WITH {ADP_CTES},
daily AS (SELECT player, team, position, date, avg(adp) AS m FROM adp_t GROUP BY ALL)
SELECT player, team, position, min(date) AS first_date, max(date) AS last_date,
       arg_min(m, date) AS adp_first, arg_max(m, date) AS adp_last,
       arg_max(m, date) - arg_min(m, date) AS adp_change
FROM daily GROUP BY ALL"""
UNKNOWN_TEAM_CODES = f"""WITH {ADP_CTES}
SELECT upper(team) AS team_code, count(*) AS adp_rows FROM adp_d
WHERE team IS NOT NULL AND upper(team) NOT IN (SELECT team_abbr FROM roster WHERE team_abbr IS NOT NULL)
GROUP BY 1"""
NAMESAKES = """SELECT clean_name, count(DISTINCT gsis_id) AS ids, list_sort(list(DISTINCT gsis_id)) AS gsis_ids
FROM (SELECT replace(display_name, '.', '') AS clean_name, gsis_id FROM roster WHERE display_name IS NOT NULL)
GROUP BY clean_name HAVING count(DISTINCT gsis_id) >= 2"""
LINE_QUALITY = f"""WITH {LINE_CTES},
per_player AS (SELECT run_id, tab, player, max(date) AS date, count(*) AS n,
                      count(CASE WHEN value IS NULL THEN 1 END) AS bad, count(CASE WHEN value = 0 THEN 1 END) AS zero
               FROM l_v GROUP BY run_id, tab, player)
SELECT run_id, tab AS stat, max(date) AS date, sum(n) AS cards, sum(bad) AS unreadable, sum(zero) AS zeros,
       count(CASE WHEN n >= 2 THEN 1 END) AS repeated_players
FROM per_player GROUP BY run_id, tab"""
FIRST_PAGES = f"""WITH {ADP_CTES},
paged AS (SELECT *, dense_rank() OVER (PARTITION BY run_id ORDER BY page_no) AS p FROM adp_d)
SELECT adp_row_id, run_id, page_no, row_no, player, adp FROM paged WHERE p <= 3 AND row_no < 50"""
MATCH_RATES = f"""WITH {SUMMARY_CTES}
SELECT date, count(*) AS rows, count(CASE WHEN proj_run_id IS NULL THEN 1 END) AS without_projection,
       count(CASE WHEN gsis_id IS NULL THEN 1 END) AS without_gsis_id
FROM summary GROUP BY date"""
LINE_PROJECTION_GAP = f"""WITH {BLEND_CTES},
newest AS (SELECT *, vegas_projections_l1 - espn_projections_l1 AS gap_l1 FROM proj_h
           WHERE date = (SELECT max(date) FROM proj_h) AND vegas_projections_l1 IS NOT NULL)
SELECT run_id, player, team, position, espn_projections_l1, vegas_projections_l1, gap_l1,
       CASE WHEN position IS NOT NULL THEN {_avg_rank('run_id, position', 'gap_l1 DESC NULLS LAST')} END AS gap_rank
FROM newest"""
DRAFT_VALUE = f"""WITH {SUMMARY_CTES},
newest AS (SELECT * FROM summary WHERE date = (SELECT max(date) FROM summary)),
ranked AS (SELECT *, CASE WHEN vegas_projections_l1 IS NOT NULL AND position IS NOT NULL
                     THEN {_avg_rank('position', 'vegas_projections_l1 DESC NULLS LAST')} END AS value_rank
           FROM newest)
SELECT run_id, "index", player, team, position, adp, position_rank, proj_run_id, vegas_projections_l1, value_rank,
       position_rank - value_rank AS rank_gap
FROM ranked"""
DROPPED_PLAYERS = f"""WITH {ADP_CTES},
d1 AS (SELECT max(date) AS d FROM adp_h),
d0 AS (SELECT max(date) AS d FROM adp_h WHERE date < (SELECT d FROM d1))
SELECT player, team, position, (SELECT d FROM d0) AS last_seen FROM (
  SELECT player, team, position FROM adp_h WHERE date = (SELECT d FROM d0)
  EXCEPT SELECT player, team, position FROM adp_h WHERE date = (SELECT d FROM d1))"""
TOP_PLAYERS_BY_POSITION = f"""WITH {PROJECTION_BOARD_CTES},
ranked AS (SELECT position, player, team, vegas_projections_l1,
                  rank() OVER (PARTITION BY position ORDER BY vegas_projections_l1 DESC) AS pos_rank
           FROM board WHERE vegas_projections_l1 IS NOT NULL)
SELECT * FROM ranked WHERE pos_rank <= 12"""
PROJECTION_BOARD_PAGE = f"""WITH {PROJECTION_BOARD_CTES},
numbered AS (SELECT row_number() OVER (ORDER BY vegas_projections_l1 DESC NULLS LAST,
                    espn_projections_l1 DESC NULLS LAST, player ASC NULLS LAST, team ASC NULLS LAST,
                    position ASC NULLS LAST) AS row_no, * FROM board)
SELECT row_no, player, team, position, espn_projections_l1, vegas_projections_l1 FROM numbered
WHERE row_no BETWEEN 1 AND 10"""
SEARCHED_BOARD = f"""WITH {PROJECTION_BOARD_CTES}
SELECT * FROM board WHERE
  coalesce(contains(lower(player), 'qb'), false) OR coalesce(contains(lower(team), 'qb'), false)
  OR coalesce(contains(lower(position), 'qb'), false)
  OR coalesce(contains(lower(CAST(espn_projections_l1 AS VARCHAR)), 'qb'), false)
  OR coalesce(contains(lower(CAST(vegas_projections_l1 AS VARCHAR)), 'qb'), false)"""
ONE_LEAGUE_BOARD = f"""WITH {PROJ_CTES}, {RULES_CTE},
newest AS (SELECT p.proj_row_id, p.run_id, p.player, p.team, p.position, {_RULE_SCORE} AS score
           FROM p_t p JOIN rules r ON r.league_id = 'lg007' WHERE p.date = (SELECT max(date) FROM p_t))
SELECT proj_row_id, player, team, position, score,
       CASE WHEN position IS NOT NULL THEN {_avg_rank('run_id, position', 'score DESC NULLS LAST')} END AS position_rank
FROM newest"""
