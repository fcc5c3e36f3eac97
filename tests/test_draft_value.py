"""Value over replacement against a direct computation on the collected board."""

import pandas as pd

from oddsboard.operators.draft_value import STARTERS_PER_POSITION, value_over_replacement
from oddsboard.plans import jobs


def brute_force(board: pd.DataFrame, levels) -> dict:
    out = {}
    for (run, pos), group in board.groupby(["run_id", "position"], dropna=False):
        scores = sorted(group["score"].dropna(), reverse=True)
        k = levels.get(pos)
        if k is None or not scores:
            level = None
        else:
            level = scores[k] if len(scores) > k else scores[-1]
        out[(run, pos)] = level
    return out


def test_matches_direct_computation(spark):
    # made-up board with ties, a short position, an unknown position and a NULL score
    rows = [(1, f"Q{i}", "T", "QB", float(30 - i // 2)) for i in range(15)]
    rows += [(1, f"K{i}", "T", "K", float(i)) for i in range(3)]
    rows += [(1, "X", "T", "FB", 5.0), (1, "N", "T", "QB", None), (2, "Q0", "T", "QB", 10.0)]
    board = spark.createDataFrame(rows, "run_id long, player string, team string, position string, score double")
    got = value_over_replacement(board).collect()
    levels = brute_force(pd.DataFrame(rows, columns=["run_id", "player", "team", "position", "score"]),
                         STARTERS_PER_POSITION)
    for r in got:
        want = levels.get((r["run_id"], r["position"]))
        assert r["replacement_score"] == want, r
        if want is not None and r["score"] is not None:
            assert r["vor"] == r["score"] - want
    run1 = sorted(r["vor"] for r in got if r["run_id"] == 1 and r["vor"] is not None)
    ranks = [r["vor_rank"] for r in got if r["run_id"] == 1 and r["vor"] is not None]
    assert sum(ranks) == len(run1) * (len(run1) + 1) / 2


def test_newest_board_runs(spark, data_dir):
    df = jobs.draft_value_over_replacement(spark, f"{data_dir}/sf0.001")
    assert df.count() == jobs.projection_board(spark, f"{data_dir}/sf0.001").count()


def test_replacement_is_the_next_player_on_ties_and_repeats(spark):
    # made-up board: 12 starters, two players tied at the edge, and one player listed twice
    rows = [(1, f"Q{i}", "T", "QB", 100.0 - i) for i in range(11)] + [(1, "A", "T", "QB", 50.0), (1, "B", "T", "QB", 50.0), (1, "C", "T", "QB", 10.0)]
    schema = "run_id long, player string, team string, position string, score double"
    level = lambda r: {x["replacement_score"] for x in value_over_replacement(spark.createDataFrame(r, schema)).collect()}
    assert level(rows) == {50.0}
    assert level([*rows[:12], (1, "Q0", "T", "QB", 99.5), rows[-1]]) == {10.0}
