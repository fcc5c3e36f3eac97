"""The summary without pairs stands for exactly the rows of the built summary."""

from oddsboard.operators import matches
from oddsboard.functions.text import strip_periods
from oddsboard.plans import histories, jobs
from oddsboard.plans.histories import build_projection_history
from pyspark.sql import functions as F
from tests import builders
from tests.compare import assert_same, plan


def test_expanding_gives_the_summary(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = f"{data_dir}/{folder}"
        projections = jobs.projection_history(spark, base)
        compact = jobs.compact_summary(spark, base)
        want = jobs.summary(spark, base)
        got = matches.expand(compact.drop("summary_rows"), projections).select(*want.columns)
        assert got.dtypes == want.dtypes
        rows = want.collect()
        assert_same(got.collect(), rows, folder)
        assert compact.agg(F.sum("summary_rows")).first()[0] == len(rows)


def test_repeated_projections_ids_and_missing_teams(spark):
    adp = histories.build_adp_history(builders.adp(spark, [("A.J. Korvane", "Brk", "RB", "4"), ("Bo Lant", None, "RB", "5"), ("Cy Dorn", "Oak", "QB", "6")])).rows
    lines = builders.lines(spark, [("A.J. Korvane", "Rush_Yards", "O 200")])
    proj = builders.projections(spark, [("A.J. Korvane", "Brk", "RB", {}), ("A.J. Korvane", "Brk", "RB", {}), ("Bo Lant", None, "RB", {})])
    roster = builders.roster(spark, [("AJ Korvane", "BRK", "RB", "k1"), ("A.J. Korvane", "BRK", "RB", "k2"), ("Cy Dorn", "OAK", "QB", "c")])
    counts = matches.projection_counts(lines, proj)
    clean = adp.withColumn("player", strip_periods(F.col("player")))
    met = matches.with_matches(clean, counts, roster)
    assert {r.player: (r.projections, r.gsis_ids) for r in met.collect()} == {"AJ Korvane": (4, ["k1", "k2"]), "Bo Lant": (1, []), "Cy Dorn": (0, ["c"])}
    want = histories.build_summary(adp, histories.build_projection_history(lines, proj).rows, roster)
    assert_same(matches.repeated(met).select("player", "adp").collect(), want.select("player", "adp").collect())
    assert met.agg(F.sum(matches.rows_without_id())).first()[0] == want.where("gsis_id is null").count() == 1


def test_projections_are_dealt_out_once_to_be_blended(spark):
    book = builders.lines(spark, [("A", "Pass_Yards", "O 10.5")])
    site = builders.projections(spark, [("A", "T", "QB", {"pass_yards": 4})])
    rows = build_projection_history(book, site).rows
    exchanges = [line for line in plan(rows).splitlines() if "Exchange hashpartitioning" in line]
    assert len([line for line in exchanges if "proj_row_id" in line or "_name" in line]) == 1, exchanges


def test_projections_sharing_their_keys_meet_each_others_blend(spark):
    book = builders.lines(spark, [("A", "Pass_Yards", "O 10.5")])
    site = builders.projections(spark, [("A", None, "QB", {"ints": 1}), ("A", None, "QB", {"ints": 2}), ("A", "T", "QB", {"ints": 3}),
                                        ("B", None, "QB", {"ints": 4}), ("B", None, "QB", {"ints": 5})])
    got = sorted(((r["player"], r["ints_espn"], r["ints_dk"], r["pass_yards_dk"]) for r in build_projection_history(book, site).rows.collect()), key=str)
    assert got == [("A", 1.0, 1.0, 10.5), ("A", 1.0, 2.0, 10.5), ("A", 2.0, 1.0, 10.5), ("A", 2.0, 2.0, 10.5), ("A", 3.0, 3.0, 10.5),
                   ("B", 4.0, None, None), ("B", 5.0, None, None)]
