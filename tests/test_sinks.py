"""History writes: append doubles on a rerun, replacing dates and merging runs are idempotent."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from oddsboard.plans import jobs
from oddsboard.plans.histories import build_adp_history
from oddsboard.sources import history
from oddsboard.sources.history import (append_snapshot, merge_snapshot_runs, read_history,
                                       replace_snapshot_dates)
from tests import builders


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _counts(df):
    return sorted((r[0], r[1]) for r in df.groupBy("run_id").count().collect())


def test_append_twice_doubles(spark, data_dir):
    rows = jobs.adp_history(spark, f"{data_dir}/sf0.001")
    location = _fresh()
    append_snapshot(rows, location, "nfl_adp")
    once = read_history(spark, location, "nfl_adp")
    assert _counts(once) == _counts(rows)
    append_snapshot(rows, location, "nfl_adp")
    twice = read_history(spark, location, "nfl_adp")
    assert twice.count() == 2 * rows.count()
    assert twice.columns == rows.columns


def test_replace_dates_is_idempotent_and_keeps_other_dates(spark, data_dir):
    rows = jobs.adp_history(spark, f"{data_dir}/sf0.001")
    location = _fresh()
    replace_snapshot_dates(rows, location, "nfl_adp")
    replace_snapshot_dates(rows, location, "nfl_adp")
    assert _counts(read_history(spark, location, "nfl_adp")) == _counts(rows)
    newest = rows.agg(F.max("date")).first()[0]
    replace_snapshot_dates(rows.where(F.col("date") == newest).limit(1), location, "nfl_adp")
    stored = read_history(spark, location, "nfl_adp")
    assert stored.where(F.col("date") == newest).count() == 1
    assert stored.where(F.col("date") != newest).count() == rows.where(F.col("date") != newest).count()


def test_merge_runs_replaces_whole_runs_only(spark, data_dir):
    rows = jobs.adp_history(spark, f"{data_dir}/sf0.001")
    location = _fresh()
    merge_snapshot_runs(rows, location, "nfl_adp")
    merge_snapshot_runs(rows, location, "nfl_adp")
    assert _counts(read_history(spark, location, "nfl_adp")) == _counts(rows)
    # a date with two runs: replacing one run leaves the other untouched
    two = rows.groupBy("date").agg(F.countDistinct("run_id").alias("n")).where("n >= 2").first()["date"]
    runs = sorted(r[0] for r in rows.where(F.col("date") == two).select("run_id").distinct().collect())
    first = rows.where(F.col("run_id") == runs[0])
    merge_snapshot_runs(first.limit(2), location, "nfl_adp")
    stored = read_history(spark, location, "nfl_adp")
    assert stored.where(F.col("run_id") == runs[0]).count() == 2
    assert stored.where(F.col("run_id") == runs[1]).count() == rows.where(F.col("run_id") == runs[1]).count()
    # withdrawing every run of a date empties that date
    single = rows.groupBy("date").agg(F.countDistinct("run_id").alias("n")).where("n = 1").first()["date"]
    gone = rows.where(F.col("date") == single).select("run_id", "date").distinct()
    merge_snapshot_runs(rows.limit(0), location, "nfl_adp", remove_runs=gone)
    assert read_history(spark, location, "nfl_adp").where(F.col("date") == single).count() == 0


def test_a_merge_stopped_in_the_overwrite_loses_no_run(spark, monkeypatch):
    keys = ("run_id", "index", "player", "date")
    rows = build_adp_history(builders.adp(spark, [("A", "T", "RB", "1")], run_id=1).unionByName(
        builders.adp(spark, [("B", "T", "RB", "2")], run_id=2, start_id=4000))).rows
    location, overwrite = _fresh(), history._overwrite
    merge_snapshot_runs(rows, location, "nfl_adp")

    def stop(spark, copy, dates, path):
        for day in dates:
            shutil.rmtree(f"{path}/date={day}")  # as Spark does before it moves the new folder in
        raise RuntimeError("stopped")
    monkeypatch.setattr(history, "_overwrite", stop)
    with pytest.raises(RuntimeError):
        merge_snapshot_runs(rows.where("run_id = 1"), location, "nfl_adp")
    monkeypatch.setattr(history, "_overwrite", overwrite)
    for _ in range(2):
        merge_snapshot_runs(rows.where("run_id = 1"), location, "nfl_adp")
        assert sorted(read_history(spark, location, "nfl_adp").select(*keys).collect()) == sorted(rows.select(*keys).collect())


def test_write_histories_merge_is_idempotent(spark, data_dir):
    from oddsboard.plans.refresh import write_histories
    location = _fresh()
    base = f"{data_dir}/sf0.001"
    write_histories(spark, base, location, "merge")
    write_histories(spark, base, location, "merge")
    assert _counts(read_history(spark, location, "nfl_adp")) == _counts(jobs.adp_history(spark, base))
    assert _counts(read_history(spark, location, "nfl_projections")) == _counts(jobs.projection_history(spark, base))
    assert spark.read.parquet(f"{location}/refused_runs").select("run_id").distinct().count() == 3


def test_a_merge_writes_new_rows_to_the_shared_folder_once(spark, monkeypatch):
    rows = build_adp_history(builders.adp(spark, [("A", "T", "RB", "1")])).rows
    copies, overwrite = [], history._overwrite
    monkeypatch.setattr(history, "_overwrite", lambda spark, copy, dates, path: copies.append(copy) or overwrite(spark, copy, dates, path))
    new = merge_snapshot_runs(rows, _fresh(), "nfl_adp")
    assert all(copies[0] in f for f in new.inputFiles())
