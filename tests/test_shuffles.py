"""What is moved between tasks stays narrow, and no input is read or moved twice for one result."""

from pyspark.sql import functions as F

from oddsboard.operators.cleaning import line_values, typed_adp
from oddsboard.plans import histories, jobs
from oddsboard.schemas import HISTORY_SCHEMAS
from tests import builders
from tests.compare import physical_plan


def test_values_are_read_before_rows_are_dealt_out(spark):
    lines = physical_plan(line_values(builders.lines(spark, [("A", "Ints", "O 1.5")])))
    assert "regexp_extract" in lines.split("Exchange hashpartitioning")[1]
    site = builders.projections(spark, [("A", "T", "QB", {})])
    rows = histories.build_projection_history(builders.lines(spark, [("A", "Ints", "O 1.5")]), site).rows
    assert "RLIKE" in physical_plan(rows).split("REPARTITION_BY")[-1]
    adp = typed_adp(builders.adp(spark, [("A", "T", "QB", "4")]), spark.createDataFrame([], "run_id long"))
    assert "as double" in physical_plan(adp).lower().split("exchange hashpartitioning")[1]
    assert [r["adp"] for r in adp.collect()] == [4.0]


def history_rows(spark, history, **values):
    row = [values.get(f.name) for f in HISTORY_SCHEMAS[history].fields]
    return spark.createDataFrame([row], HISTORY_SCHEMAS[history])


def test_roster_ids_are_found_before_projections_are_joined(spark):
    key = {"player": "A.J. Korvane", "team": "Brk", "position": "RB", "date": builders.DAY, "run_id": 1}
    summary = histories.build_summary(history_rows(spark, "nfl_adp", index=0, **key), history_rows(spark, "nfl_projections", **key),
                                      builders.roster(spark, [("AJ Korvane", "BRK", "RB", "k1"), ("A.J. Korvane", "BRK", "RB", "k2")]))
    last_join = next(line for line in physical_plan(summary).splitlines() if "Join" in line)
    assert "date" in last_join
    assert sorted((r["player"], r["team"], r["proj_run_id"], r["gsis_id"]) for r in summary.collect()) == [
        ("AJ Korvane", "BRK", 1, "k1"), ("AJ Korvane", "BRK", 1, "k2")]


def test_first_positions_are_found_in_one_pass(spark):
    adp = history_rows(spark, "nfl_adp", player="A.J. Korvane", team="Brk", position="RB", date=builders.DAY, run_id=1, index=0)
    first = histories.first_adp_rows(adp, builders.roster(spark, [("AJ Korvane", "BRK", "RB", "k1")]))
    assert physical_plan(first).count("Scan") == 2  # the history and the roster
    assert first.collect() == adp.collect()


def test_projections_are_counted_without_their_stats(spark, tmp_path):
    builders.lines(spark, [("A", "Ints", "O 1.5")]).write.parquet(f"{tmp_path}/book_lines.parquet")
    builders.projections(spark, [("A", "T", "QB", {}), ("A", "T", "QB", {})]).write.parquet(f"{tmp_path}/projection_rows.parquet")
    counts = jobs._projection_counts(spark, str(tmp_path))
    assert "pass_yards" not in physical_plan(counts)
    assert counts.agg(F.sum("projections")).first()[0] == 4
