"""Hand-sized cases for the semantics that are easy to get wrong."""

import pytest
from pyspark.sql import functions as F

from oddsboard.operators.cleaning import cast_strict_adp, line_value_token
from oddsboard.operators.views import player_choices, sort_page, top_k_by_group
from oddsboard.operators.pivot import pivot_stats
from oddsboard.plans.histories import build_adp_history, build_projection_history, build_summary, player_directory
from tests import builders as b

ABLE = {"ints": 10, "pass_tds": 30, "pass_yards": 4000, "rush_tds": 2, "rush_yards": 300}
BAKER = {"rec_tds": 8, "rec_yards": 1200, "receptions": 90, "rush_yards": 20}
COLE = {"rec_tds": 2, "rec_yards": 400, "receptions": 50, "rush_tds": 10, "rush_yards": 1000}


def golden_projection(spark, extra_lines=(), proj_rows=None):
    lines = b.lines(spark, [
        ("Quinn Able", "Pass_Yards", "O 4200.5"),
        ("Quinn Able", "Pass_TDs", "Over 32.5"),
        ("Quinn Able", "Ints", "O 0"),          # a true 0 line falls back to the projection
        ("W.R. Baker", "Rec_Yards", "O 1100.5"),
        ("RB Cole", "Rush_Yards", "O 900.5"),   # spelled differently from the projection
        *extra_lines,
    ])
    proj = b.projections(spark, proj_rows or [
        ("Quinn Able", "Buf", "QB", ABLE), ("W.R. Baker", "Phi", "WR", BAKER), ("R.B. Cole", "Wsh", "RB", COLE)])
    return build_projection_history(lines, proj).rows


def test_blend_and_scores(spark):
    rows = {r["player"]: r for r in golden_projection(spark).collect()}
    assert set(rows) == {"Quinn Able", "W.R. Baker", "R.B. Cole"}
    expected = {"Quinn Able": (362.0, 302.0, 385.02, 320.02), "W.R. Baker": (215.0, 260.0, 205.05, 250.05),
                "R.B. Cole": (237.0, 262.0, None, None)}
    for player, (e1, e2, v1, v2) in expected.items():
        r = rows[player]
        assert r["espn_projections_l1"] == pytest.approx(e1, abs=1e-9)
        assert r["espn_projections_l2"] == pytest.approx(e2, abs=1e-9)
        if v1 is None:
            assert r["vegas_projections_l1"] is None and r["pass_tds_dk"] is None
        else:
            assert r["vegas_projections_l1"] == pytest.approx(v1, abs=1e-9)
            assert r["vegas_projections_l2"] == pytest.approx(v2, abs=1e-9)
    able = rows["Quinn Able"]
    assert able["ints_dk"] == 10.0 and able["pass_yards_dk"] == 4200.5 and able["rush_yards_dk"] == 300.0


def test_repeated_line_refuses_the_run(spark):
    rows = golden_projection(spark, extra_lines=[("Quinn Able", "Pass_Yards", "O 4100.5")])
    assert rows.count() == 0


def test_unreadable_line_falls_back(spark):
    rows = golden_projection(spark, extra_lines=[("W.R. Baker", "Receptions", "O --")])
    baker = rows.where(F.col("player") == "W.R. Baker").first()
    assert baker["receptions_dk"] == 90.0


def test_unreadable_projection_refuses_the_run(spark):
    bad = dict(BAKER, receptions="--")
    rows = golden_projection(spark, proj_rows=[("Quinn Able", "Buf", "QB", ABLE), ("W.R. Baker", "Phi", "WR", bad)])
    assert rows.count() == 0


def test_duplicate_projection_rows_pair_up(spark):
    twice = [("Quinn Able", None, "QB", ABLE), ("Quinn Able", None, "QB", ABLE)]
    rows = golden_projection(spark, proj_rows=twice)
    assert rows.count() == 4  # k projection rows with equal keys give k * k rows (NULL team equals NULL)


def test_line_tokens(spark):
    labels = ["O 245.5", "Over 245.5", "O 245.5", "O", "", "O 1,234.5", "  U 2.5 (alt) "]
    lines = b.lines(spark, [("P", "Ints", label) for label in labels])
    got = [r["token"] for r in line_value_token(lines).orderBy("line_id").collect()]
    assert got == ["245.5", "245.5", "245.5", None, None, "1,234.5", "2.5"]


def test_pivot_zero_fills_missing_stats(spark):
    lines = b.lines(spark, [("P", "Ints", "O 3.5"), ("P", "Rec_TDs", "O x")])
    row = pivot_stats(lines).first()
    assert row["ints"] == 3.5 and row["rec_tds"] == 0.0 and row["pass_yards"] == 0.0


def test_average_ranks_with_ties(spark):
    rows = b.adp(spark, [("A", "T1", "RB", "1.5"), ("B", "T2", "WR", "3.0"), ("C", "T3", "WR", "3.0"),
                         ("D", "T4", "QB", "20.1"), ("E", None, None, "4")])
    got = {r["player"]: (r["index"], r["position_rank"], r["overall_rank"])
           for r in build_adp_history(rows).rows.collect()}
    assert got == {"A": (0, 1.0, 1.0), "B": (1, 1.5, 2.5), "C": (2, 1.5, 2.5), "D": (3, 1.0, 5.0),
                   "E": (4, None, 4.0)}


def test_bad_adp_refuses_only_its_run(spark):
    one = b.adp(spark, [("A", "T", "RB", "1"), ("B", "T", "RB", "--")], run_id=1)
    two = b.adp(spark, [("A", "T", "RB", "2")], run_id=2, start_id=4000)
    hist = build_adp_history(one.unionByName(two))
    assert [r["run_id"] for r in hist.rows.collect()] == [2]
    assert [(r["run_id"], r["reason"]) for r in hist.refused.collect()] == [(1, "bad_adp_value")]
    assert cast_strict_adp(one).count() == 0


def test_index_spans_pages_without_gaps(spark):
    p1 = b.adp(spark, [(f"P{i}", "T", "RB", str(i)) for i in range(3)], page_no=2)
    p2 = b.adp(spark, [(f"Q{i}", "T", "RB", str(10 + i)) for i in range(2)], page_no=1, start_id=5000)
    got = sorted((r["index"], r["player"]) for r in build_adp_history(p1.unionByName(p2)).rows.collect())
    assert got == [(0, "Q0"), (1, "Q1"), (2, "P0"), (3, "P1"), (4, "P2")]


def summary_case(spark):
    adp_rows = b.adp(spark, [("R.B. Cole", "Wsh", "RB", "1.5"), ("W.R. Baker", "Phi", "WR", "3.0"),
                             ("Dee Eng", "Mia", "WR", "3.0"), ("Quinn Able", "Buf", "QB", "20.1")])
    roster = b.roster(spark, [("WR Baker", "PHI", "WR", "00-1"), ("Quinn Able", "BUF", "QB", "00-2"),
                              ("R.B. Cole", "WAS", "RB", "00-3")])
    adp_hist = build_adp_history(adp_rows).rows
    return build_summary(adp_hist, golden_projection(spark), roster)


def test_summary_joins_by_clean_name(spark):
    rows = {r["player"]: r for r in summary_case(spark).collect()}
    assert rows["WR Baker"]["gsis_id"] == "00-1" and rows["WR Baker"]["team"] == "PHI"
    assert rows["RB Cole"]["gsis_id"] is None  # WSH is not WAS
    assert rows["Quinn Able"]["gsis_id"] == "00-2"
    assert rows["RB Cole"]["proj_run_id"] == 1 and rows["Dee Eng"]["proj_run_id"] is None


def test_directory_collapses_missing_ids(spark):
    directory = player_directory(summary_case(spark))
    got = sorted((r["gsis_id"] or "", r["player"]) for r in directory.collect())
    assert got == [("", "RB Cole"), ("00-1", "WR Baker"), ("00-2", "Quinn Able")]
    choices = [r["player"] for r in player_choices(directory).orderBy("choice_no").collect()]
    assert choices == ["RB Cole", "WR Baker", "Quinn Able"]


def test_sort_page_numbers_rows(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(30)], "k int, v double")
    page = sort_page(df, [F.col("v").desc(), F.col("k").asc()], offset=5, n=4).collect()
    assert [r["row_no"] for r in page] == [6, 7, 8, 9]
    everything = sorted(((-r["v"], r["k"]) for r in df.collect()))
    assert [(-r["v"], r["k"]) for r in page] == everything[5:9]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("QB", 10.0), ("QB", 9.0), ("QB", 9.0), ("QB", 8.0), (None, 1.0)],
                               "position string, score double")
    got = sorted((r["position"] or "", r["score"], r["pos_rank"]) for r in top_k_by_group(df, "position", "score", 2).collect())
    assert got == [("", 1.0, 1), ("QB", 9.0, 2), ("QB", 9.0, 2), ("QB", 10.0, 1)]


def test_prefix_sums_in_blocks_match_running_totals(spark):
    from oddsboard.operators.ranking import prefix_sums
    sizes = [(g, p, (g * 7 + p * 3) % 5 + 1) for g in (1, 2) for p in range(0, 23, 2)]
    df = spark.createDataFrame(sizes, "g long, p int, n long")
    got = {(r["g"], r["p"]): r["off"] for r in prefix_sums(df, ["g"], "p", "n", "off", block=3).collect()}
    for g, p, _ in sizes:
        assert got[(g, p)] == sum(n for gg, pp, n in sizes if gg == g and pp < p)


def test_blend_coverage_counts(spark, tmp_path):
    from oddsboard.plans import jobs
    lines = b.lines(spark, [("Quinn Able", "Pass_Yards", "O 4200.5"), ("Quinn Able", "Ints", "O 0"),
                            ("W.R. Baker", "Rec_Yards", "O 1100.5")])
    proj = b.projections(spark, [("Quinn Able", "Buf", "QB", ABLE), ("W.R. Baker", "Phi", "WR", BAKER),
                                 ("R.B. Cole", "Wsh", "RB", COLE)])
    lines.write.parquet(str(tmp_path / "book_lines.parquet"))
    proj.write.parquet(str(tmp_path / "projection_rows.parquet"))
    got = {r["stat"]: (r["projection_rows"], r["matched_rows"], r["line_used"], r["fell_back"])
           for r in jobs.blend_coverage(spark, str(tmp_path)).collect()}
    assert got["pass_yards"] == (3, 2, 1, 1)
    assert got["ints"] == (3, 2, 0, 2)
    assert got["rec_yards"] == (3, 2, 1, 1)
    assert len(got) == 8
