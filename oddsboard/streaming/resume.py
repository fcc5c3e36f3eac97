"""Incremental, restartable loading of the ADP history in landing order (without a stream).

Each call takes the rows that landed since the last recorded mark, in slices cut at full hours of
``loaded_at``, and handles each slice like a stream micro-batch: land the raw rows, rebuild the touched runs, merge them
into the history by run. After a slice is merged its mark is appended to the progress
table; a stop between the merge and the mark only repeats an idempotent slice.

A slice has at least ``batch_rows`` rows, and at least half of all that wait. Each slice rebuilds the runs
and rewrites the dates it touches, whatever its size, so a long backlog cut into even small slices would write
the same dates over and over; cut by halves, the slices only grow in number with the logarithm of the backlog.

The mark is the last instant that was read, and how many rows it had. An hour may still be filling,
and more rows may land in the same instant, so the next call reads on from that instant, inclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsboard.sources.history import path_exists
from oddsboard.streaming.maintain import adp_history_batch

PROGRESS = T.StructType([T.StructField("slice_no", T.LongType()), T.StructField("mark", T.TimestampNTZType()),
                         T.StructField("at_mark", T.LongType())])


def _progress(spark: SparkSession, location: str) -> tuple[int, dt.datetime | None, int]:
    """Number of the last slice, the instant up to which it read, and the rows of that instant."""
    path = f"{location.rstrip('/')}/_progress"
    if not path_exists(spark, path):
        return 0, None, 0
    last = spark.read.schema(PROGRESS).parquet(path).orderBy(F.desc("slice_no")).first()
    return last.slice_no, last.mark, last.at_mark or 0


def _slice_end(pending: DataFrame, batch_rows: int) -> dt.datetime | None:
    """The last instant of the hour in which ``batch_rows`` rows, and half of those pending, have landed, from
    counts per hour."""
    hours = pending.groupBy(F.date_trunc("hour", F.col("loaded_at").cast("timestamp_ntz")).cast("timestamp_ntz").alias("hour")).count().orderBy("hour")
    total, last, found = 0, None, hours.collect()
    batch_rows = max(batch_rows, sum(r["count"] for r in found) // 2)
    for r in found:
        total, last = total + r["count"], r["hour"] + dt.timedelta(hours=1, microseconds=-1)
        if total >= batch_rows:
            break
    return last


def load_adp_increments(adp_rows: DataFrame, location: str, batch_rows: int = 50_000,
                        max_slices: int | None = None) -> bool:
    """Advance the ADP history at ``location`` by up to ``max_slices`` slices; True when every
    row has been loaded."""
    spark = adp_rows.sparkSession
    handle = adp_history_batch(location)
    done_slices = 0
    while max_slices is None or done_slices < max_slices:
        slice_no, mark, at_mark = _progress(spark, location)
        landed = F.col("loaded_at").cast("timestamp_ntz")
        pending = adp_rows if mark is None else adp_rows.where(landed >= F.lit(mark))
        if mark is not None and pending.where(landed == F.lit(mark)).count() <= at_mark:
            pending = pending.where(landed > F.lit(mark))
        head = _slice_end(pending, batch_rows)
        if head is None:
            return True
        last = pending.where(landed <= F.lit(head)).agg(F.max(landed)).first()[0]
        seen = pending.where(landed == F.lit(last)).count()  # before reading them: rows that land meanwhile are read again
        handle(pending.where(landed <= F.lit(last)), slice_no + 1)
        spark.createDataFrame([(slice_no + 1, last, seen)], PROGRESS).write.mode("append").parquet(
            f"{location.rstrip('/')}/_progress")
        done_slices += 1
    return False
