"""Plan shape: builds run without Python, windows are partitioned, and the newest-date
filter prunes date partitions of a stored history."""

import os
import tempfile

from oddsboard.operators.views import latest_snapshot
from oddsboard.plans import jobs
from oddsboard.sources.history import append_snapshot, read_history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_builds_stay_in_the_jvm(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for job in (jobs.adp_history, jobs.projection_history, jobs.summary, jobs.directory):
        plan = _plan(job(spark, base))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_windows_are_partitioned(spark, data_dir):
    for job in (jobs.adp_history, jobs.projection_history, jobs.summary):
        text = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        windows = [line for line in text.splitlines() if "Window [" in line]
        for line in windows:
            partition = line.rsplit("], [", 2)[-2] if line.count("], [") >= 2 else ""
            assert "run_id" in partition, line


def test_latest_snapshot_prunes_partitions(spark, data_dir):
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append_snapshot(jobs.adp_history(spark, f"{data_dir}/sf0.001"), location, "nfl_adp")
    board = latest_snapshot(read_history(spark, location, "nfl_adp"))
    board.collect()
    text = board._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in text.splitlines() if "PartitionFilters" in line]
    assert any("= Subquery" in line and "date" in line for line in filters), filters
    assert board.select("date").distinct().count() == 1


def test_newest_views_leave_no_copies(spark, data_dir):
    folder = spark.conf.get("spark.checkpoint.dir")
    held = lambda: set(os.listdir(folder)) if os.path.isdir(folder) else set()
    before = held()
    for view in (jobs.adp_board, jobs.projection_board, jobs.newest_dates, jobs.newest_adp_snapshot, jobs.chosen_adp_columns, jobs.searched_board,
                 jobs.projection_board_page, jobs.top_players_by_position, jobs.line_projection_gap, jobs.dropped_players, jobs.one_league_board):
        assert view(spark, f"{data_dir}/sf0.001").count() > 0, view.__name__
    assert held() == before
