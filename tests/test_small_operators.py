"""Small column and table operators."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from oddsboard.functions.text import nth_token, read_decimal, strip_periods, upper_team
from oddsboard.operators.cleaning import fill_missing, lowercase_columns, stamp_date, union_batches
from oddsboard.operators.views import draft_board, search_table, select_columns
from oddsboard.plans import jobs
from oddsboard.sources.history import append_snapshot, read_history


def test_column_functions(spark):
    df = spark.createDataFrame([("A.J. Korvane Jr.", "Brk", "O 245.5", "1,234.5"),
                                ("St. Mavo", None, "  U 2.5 (alt) ", "-17"),
                                (None, "fa", "O", "1.")], "name string, team string, label string, num string")
    got = df.select(strip_periods(F.col("name")), upper_team(F.col("team")), nth_token(F.col("label"), 1),
                    read_decimal(F.col("num"))).collect()
    assert [tuple(r) for r in got] == [("AJ Korvane Jr", "BRK", "245.5", None), ("St Mavo", None, "2.5", -17.0),
                                       (None, "FA", None, None)]


def test_table_helpers(spark):
    a = spark.createDataFrame([(1, None)], "Run_ID int, `Position Rank` double")
    b = spark.createDataFrame([(2, 3.0)], "Run_ID int, `Position Rank` double")
    both = lowercase_columns(union_batches(a, b))
    assert both.columns == ["run_id", "position rank"]
    filled = fill_missing(both, ["position rank"]).orderBy("run_id").collect()
    assert [r[1] for r in filled] == [0.0, 3.0]
    stamped = stamp_date(both, dt.date(2026, 9, 5)).select("date").distinct().collect()
    assert stamped[0][0] == dt.date(2026, 9, 5)


def test_draft_board_over_stored_history(spark, data_dir):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    built = jobs.adp_history(spark, f"{data_dir}/sf0.001")
    append_snapshot(built, location, "nfl_adp")
    history = read_history(spark, location, "nfl_adp")
    newest = built.agg(F.max("date")).first()[0]
    board = draft_board(history, ["player", "position", "adp"], search="rb", n=5,
                        order=[F.col("adp").asc(), F.col("player").asc()])
    want = (select_columns(built.where(F.col("date") == newest), ["player", "position", "adp"]))
    want = search_table(want, "rb").orderBy("adp", "player").limit(5).collect()
    assert [tuple(r)[1:] for r in board.collect()] == [tuple(r) for r in want]
