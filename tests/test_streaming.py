"""Stream jobs land rows in several deliveries, restarting between them, and must end equal to
one full build. The rows are made up for the tests."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oddsboard.plans.histories import build_adp_history, build_projection_history
from oddsboard.sources.history import read_history
from oddsboard.streaming.resume import _slice_end, load_adp_increments
from tests import builders as b


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _deliver(spark, chunks, schema, start):
    """Land each chunk in a folder and run the stream to completion after each one."""
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(f"{location}/landing")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{location}/landing")
        start(stream, f"{location}/out", f"{location}/checkpoint").awaitTermination()
    return f"{location}/out"


def adp_input(spark):
    day1, day2 = dt.date(2023, 8, 1), dt.date(2023, 8, 2)
    run1 = b.adp(spark, [("A", "T", "RB", "1.5"), ("B", "T", "WR", "3"), ("C", None, "WR", "3")], run_id=1, day=day1)
    run2 = b.adp(spark, [("A", "T", "RB", "2.5"), ("B", "T", "WR", "1")], run_id=2, day=day2, start_id=4000)
    late = b.adp(spark, [("D", "T", "QB", "0.5")], run_id=1, day=day1, start_id=5000)
    bad = b.adp(spark, [("E", "T", "QB", "--")], run_id=2, day=day2, start_id=6000)
    return run1, run2, late, bad


def test_resumed_load_matches_full_build(spark):
    run1, run2, late, bad = adp_input(spark)
    everything = run1.unionByName(run2).unionByName(late).unionByName(bad)
    everything = everything.withColumn("loaded_at", F.col("loaded_at") + F.expr("make_interval(0,0,0,0,0,0,adp_row_id)"))
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert not load_adp_increments(everything, location, batch_rows=2, max_slices=1)
    while not load_adp_increments(everything, location, batch_rows=2, max_slices=1):
        pass
    assert _rows(read_history(spark, location, "nfl_adp")) == _rows(build_adp_history(everything).rows)


def test_resumed_load_takes_rows_of_an_hour_already_loaded(spark):
    run1, run2, late, _ = adp_input(spark)
    soon = lambda df: df.withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 5 minutes"))
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = run1
    for more in (None, soon(late), soon(run2)):  # later in the hour, then within the last instant that was read
        rows = rows if more is None else rows.unionByName(more)
        assert load_adp_increments(rows, location, batch_rows=2)
        assert _rows(read_history(spark, location, "nfl_adp")) == _rows(build_adp_history(rows).rows)
    slices = spark.read.parquet(f"{location}/_progress").count()
    assert load_adp_increments(rows, location, batch_rows=2)  # nothing new, so nothing is done
    assert spark.read.parquet(f"{location}/_progress").count() == slices


def test_a_backlog_is_cut_by_halves(spark):
    rows = adp_input(spark)[0].crossJoin(spark.range(8).withColumnRenamed("id", "hour")).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("make_interval(0,0,0,0,int(hour))"))
    assert _slice_end(rows, 1).hour == rows.agg(F.min("loaded_at")).first()[0].hour + 3
    assert _slice_end(rows, 100).hour == rows.agg(F.max("loaded_at")).first()[0].hour
