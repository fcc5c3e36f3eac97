"""Each job against the SQL statement of what it returns, on the small and the odd tables."""

import pytest

from oddsboard.plans import equivalent_sql as sql
from oddsboard.plans import jobs
from tests.compare import assert_same, duck

CASES = {
    "adp_history": (jobs.adp_history, sql.ADP_HISTORY),
    "projection_history": (jobs.projection_history, sql.PROJECTION_HISTORY),
    "attached_blend": (jobs.attached_blend, sql.PROJECTION_HISTORY),
    "strict_adp": (jobs.strict_adp, sql.STRICT_ADP),
    "strict_projections": (jobs.strict_projections, sql.STRICT_PROJECTIONS),
    "line_tokens": (jobs.line_tokens, sql.LINE_TOKENS),
    "lenient_lines": (jobs.lenient_lines, sql.LENIENT_LINES),
    "wide_lines": (jobs.wide_lines, sql.WIDE_LINES),
    "capture_order": (jobs.capture_order, sql.CAPTURE_ORDER),
    "position_ranks": (jobs.adp_position_ranks, sql.POSITION_RANKS),
    "overall_ranks": (jobs.adp_overall_ranks, sql.OVERALL_RANKS),
    "builtin_league_scores": (jobs.builtin_league_scores, sql.BUILTIN_LEAGUE_SCORES),
    "rule_league_scores": (jobs.rule_league_scores, sql.RULE_LEAGUE_SCORES),
    "name_keys": (jobs.name_keys, sql.NAME_KEYS),
    "roster_columns": (jobs.roster_columns, sql.ROSTER_COLUMNS),
    "capture_page_table": (jobs.capture_page_table, sql.CAPTURE_PAGE_TABLE),
    "adp_board": (jobs.adp_board, sql.ADP_BOARD),
    "newest_adp_snapshot": (jobs.newest_adp_snapshot, sql.NEWEST_ADP_SNAPSHOT),
    "projection_board": (jobs.projection_board, sql.PROJECTION_BOARD),
    "newest_dates": (jobs.newest_dates, sql.NEWEST_DATES),
    "matched_lines": (jobs.matched_lines, sql.MATCHED_LINES),
    "blended": (jobs.blended, sql.BLENDED),
    "summary": (jobs.summary, sql.SUMMARY),
    "adp_projection_join": (jobs.adp_projection_join, sql.ADP_PROJECTION_JOIN),
    "adp_roster_ids": (jobs.adp_roster_ids, sql.ADP_ROSTER_IDS),
    "daily_consensus_adp": (jobs.daily_consensus_adp, sql.DAILY_CONSENSUS_ADP),
    "repeated_capture_dates": (jobs.repeated_capture_dates, sql.REPEATED_CAPTURE_DATES),
    "adp_movement": (jobs.adp_movement, sql.ADP_MOVEMENT),
    "unknown_team_codes": (jobs.unknown_team_codes, sql.UNKNOWN_TEAM_CODES),
    "namesakes": (jobs.namesakes, sql.NAMESAKES),
    "line_quality": (jobs.line_quality, sql.LINE_QUALITY),
    "first_pages": (jobs.first_pages, sql.FIRST_PAGES),
    "unmatched_players": (jobs.unmatched_players, sql.UNMATCHED_PLAYERS),
    "match_rates": (jobs.match_rates, sql.MATCH_RATES),
    "line_projection_gap": (jobs.line_projection_gap, sql.LINE_PROJECTION_GAP),
    "draft_value": (jobs.draft_value, sql.DRAFT_VALUE),
    "dropped_players": (jobs.dropped_players, sql.DROPPED_PLAYERS),
    "top_players_by_position": (jobs.top_players_by_position, sql.TOP_PLAYERS_BY_POSITION),
    "projection_board_page": (jobs.projection_board_page, sql.PROJECTION_BOARD_PAGE),
    "searched_board": (jobs.searched_board, sql.SEARCHED_BOARD),
    "one_league_board": (jobs.one_league_board, sql.ONE_LEAGUE_BOARD),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, scale, name):
    job, statement = CASES[name]
    base = f"{data_dir}/{scale}"
    got = job(spark, base)
    want = duck(base).execute(statement)
    want_cols = [d[0] for d in want.description]
    assert [c.lower() for c in got.columns] == [c.lower() for c in want_cols], name
    assert_same(got.collect(), want.fetchall(), f"{name} at {scale}")


@pytest.mark.parametrize("name", ["adp_history", "projection_history", "summary", "draft_value", "first_pages"])
def test_sort_merge_paths_match_sql(spark, data_dir, name):
    """The same results when no side may be broadcast (the path large inputs take)."""
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        test_job_matches_sql(spark, data_dir, "odd", name)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
