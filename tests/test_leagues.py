"""League scoring from the rules table."""

from pyspark.sql import functions as F

from oddsboard.operators.scoring import score_by_league_rules
from oddsboard.plans import jobs
from oddsboard.presets import STATS
from tests.compare import physical_plan


def test_rule_scores_equal_builtin_leagues(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    builtin = {r["proj_row_id"]: (r["espn_projections_l1"], r["espn_projections_l2"])
               for r in jobs.builtin_league_scores(spark, base).collect()}
    rules = jobs.rule_league_scores(spark, base).where(F.col("league_id").isin("l1", "l2")).collect()
    assert len(rules) == 2 * len(builtin)
    for r in rules:
        assert r["score"] == builtin[r["proj_row_id"]][0 if r["league_id"] == "l1" else 1]


def test_unknown_league_gives_no_rows(spark, data_dir):
    assert jobs.one_league_board(spark, f"{data_dir}/sf0.001", "no-such-league").count() == 0
    l2 = jobs.one_league_board(spark, f"{data_dir}/sf0.001", "l2")
    assert l2.count() > 0 and l2.where(F.col("position_rank").isNull() & F.col("position").isNotNull()).count() == 0


def test_many_leagues_share_one_expression(spark):
    """Leagues, numbers and ids are made up for the test."""
    stats = [(1, *[float(i) for i in range(8)]), (2, 0.0, None, *[1.0] * 6)]
    rows = spark.createDataFrame(stats, ", ".join(["proj_row_id long", *[f"{s} double" for s in STATS]]))

    def scores(weights):
        rules = spark.createDataFrame([(lid, lid, s, w) for lid, ws in weights.items() for s, w in ws.items()],
                                      "league_id string, league_name string, stat string, weight double")
        return score_by_league_rules(rows, rules)

    few = scores({"all": dict.fromkeys(STATS, 2.0), "ints": {"ints": -2.0}, "none": {"sacks": 1.0}})
    found = {(r["proj_row_id"], r["league_id"]): r["score"] for r in few.collect()}
    assert found == {(1, "all"): 56.0, (2, "all"): None, (1, "ints"): 0.0, (2, "ints"): 0.0, (1, "none"): 0.0, (2, "none"): 0.0}
    assert str(found[1, "ints"]) == "-0.0" and str(found[1, "none"]) == "0.0"
    many = scores({f"lg{n}": dict.fromkeys(STATS, float(n)) for n in range(60)})
    assert physical_plan(many).count("rush_yards") == physical_plan(scores({"one": dict.fromkeys(STATS, 1.0)})).count("rush_yards")
    assert many.count() == 120
