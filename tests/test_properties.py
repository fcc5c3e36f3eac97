"""Laws that hold for any input: rank sums, blending with zero lines, the league score
difference, and independence from partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsboard.operators.ranking import average_rank
from oddsboard.operators.scoring import score_leagues
from oddsboard.plans.histories import build_adp_history, build_projection_history
from oddsboard.presets import SITE_STAT_ORDER, TAB_LABELS
from tests import builders as b

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 6)), min_size=1, max_size=30))
def test_ranks_of_a_group_sum_to_triangle(spark, pairs):
    df = spark.createDataFrame([(g, float(v)) for g, v in pairs], "g string, v double")
    ranked = average_rank(df, ["g"], "v", "r").collect()
    for group in {g for g, _ in pairs if g is not None}:
        ranks = [row["r"] for row in ranked if row["g"] == group]
        n = len(ranks)
        assert math.isclose(sum(ranks), n * (n + 1) / 2)
    assert all(row["r"] is None for row in ranked if row["g"] is None)


@FAST
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 5)), min_size=1, max_size=20))
def test_blending_zero_lines_returns_the_projection(spark, stats):
    rows = [(f"P{i}", "Tm", "WR", {s: f"{a + j}.{c}" for j, s in enumerate(SITE_STAT_ORDER)})
            for i, (a, c) in enumerate(stats)]
    proj = b.projections(spark, rows)
    lines = b.lines(spark, [(f"P{i}", tab, "O 0") for i in range(len(stats)) for tab in TAB_LABELS])
    hist = build_projection_history(lines, proj).rows.collect()
    assert len(hist) == len(stats)
    for r in hist:
        assert r["vegas_projections_l1"] == r["espn_projections_l1"]
        assert all(r[f"{s}_dk"] == r[f"{s}_espn"] for s in SITE_STAT_ORDER)


@FAST
@given(st.lists(st.tuples(st.floats(0, 60, allow_nan=False), st.floats(0, 150, allow_nan=False)), min_size=1,
                max_size=10))
def test_league_difference(spark, values):
    df = spark.createDataFrame([(p, r, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0) for p, r in values],
                               "pass_tds double, receptions double, ints double, pass_yards double, "
                               "rec_tds double, rec_yards double, rush_tds double, rush_yards double")
    for r in score_leagues(df).collect():
        diff = r["espn_projections_l1"] - r["espn_projections_l2"]
        assert math.isclose(diff, 2 * r["pass_tds"] - 0.5 * r["receptions"], abs_tol=1e-6)


def test_repartitioning_changes_nothing(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/adp_rows.parquet")
    a = build_adp_history(rows).rows.collect()
    c = build_adp_history(rows.repartition(13, F.rand(7))).rows.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, c))
