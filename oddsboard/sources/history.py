"""Writing built snapshots to the history tables (Parquet, partitioned by date).

Three write modes: append (each capture run adds its rows, reruns included), replace the
dates present in the new rows, and merge by run (a run already stored is replaced whole).
New rows are checkpointed to the shared folder first, so a write never re-runs the build
and a retried task reads the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsboard.schemas import HISTORY_SCHEMAS
from oddsboard.session import cut_lineage, fresh_location


def history_path(location: str, history: str) -> str:
    return f"{location.rstrip('/')}/{history}"


def hadoop_file(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_file(spark, path)
    return fs.exists(hpath)


def read_history(spark: SparkSession, location: str, history: str) -> DataFrame | None:
    """The stored history, or None when it was never written."""
    path = history_path(location, history)
    if not path_exists(spark, path):
        return None
    schema = HISTORY_SCHEMAS[history]
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def _columns(df: DataFrame, history: str) -> DataFrame:
    names = [f.name for f in HISTORY_SCHEMAS[history].fields]
    return df.select(*[F.col(c.lower()).alias(c.lower()) for c in names])


def append_snapshot(df: DataFrame, location: str, history: str) -> DataFrame:
    """Append rows to a history, creating it when absent; returns the appended rows."""
    rows = cut_lineage(_columns(df, history))
    rows.write.mode("append").partitionBy("date").parquet(history_path(location, history))
    return rows


def replace_snapshot_dates(df: DataFrame, location: str, history: str) -> DataFrame:
    """Replace the stored rows of every date present in ``df``; other dates stay.

    Dynamic partition overwrite swaps in only the date partitions this write produces."""
    rows = cut_lineage(_columns(df, history))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(history_path(location, history)))
    return rows


def merge_snapshot_runs(df: DataFrame, location: str, history: str,
                        remove_runs: DataFrame | None = None) -> DataFrame:
    """Upsert by run: every run present in ``df`` (or listed in ``remove_runs``, as
    ``run_id, date``) loses its stored rows and gets the new ones; all other runs stay,
    including other runs of the same dates.

    Only the dates the touched runs belong to are rewritten, each swapped whole. A merge that was
    stopped is finished by the next one."""
    spark, path = df.sparkSession, history_path(location, history)
    rows, copy = _columns(df, history), fresh_location(df.sparkSession, "merge")
    rows.write.parquet(f"{copy}/new")
    new = spark.read.schema(rows.schema).parquet(f"{copy}/new")
    touched = new.select("run_id", "date")
    if remove_runs is not None:
        touched = touched.unionByName(remove_runs.select("run_id", "date"))
    touched = cut_lineage(touched.distinct(), "touched-runs")
    dates = [r[0] for r in touched.select("date").distinct().collect()]
    finish_swaps(spark, path)
    stored = read_history(spark, location, history)
    if stored is None:
        _swap(spark, copy, dates, path)
        return new
    others = stored.where(F.col("date").isin(dates)).join(touched.select("run_id").distinct(), "run_id", "left_anti")
    others.select(*new.columns).write.parquet(f"{copy}/others")
    _swap(spark, copy, dates, path)
    return new


_SWAP = "copy string, dates array<date>"


def swap_dates(rows: DataFrame, dates: list[dt.date], path: str) -> None:
    """Make ``rows`` all that the table at ``path`` holds of ``dates``; rows of other dates must not be among them."""
    copy = fresh_location(rows.sparkSession, "swap")
    rows.write.parquet(copy)
    _swap(rows.sparkSession, copy, dates, path)


def _swap(spark: SparkSession, copy: str, dates: list[dt.date], path: str) -> None:
    """Make the rows written to ``copy``, or to folders in it, all that the table at ``path`` holds of ``dates``.

    An overwrite removes a date's folder before the new one takes its place, so a stop in between would lose
    the date. The copy in the shared folder is therefore noted beside the table until the overwrite has ended;
    :func:`finish_swaps` repeats one that was cut short."""
    note = f"{path}_swaps/{uuid.uuid4().hex}"
    spark.createDataFrame([(copy, dates)], _SWAP).coalesce(1).write.parquet(f"{note}/begun")
    _overwrite(spark, copy, dates, path)
    spark.createDataFrame([(copy, dates)], _SWAP).coalesce(1).write.parquet(f"{note}/ended")
    hadoop_file(spark, note)[0].delete(hadoop_file(spark, note)[1], True)  # the note made above


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Repeat every overwrite of the table at ``path`` that was noted and has not ended."""
    fs, notes = hadoop_file(spark, f"{path}_swaps")
    if not fs.exists(notes):
        return
    for entry in fs.listStatus(notes):
        note = entry.getPath().toString()
        if path_exists(spark, f"{note}/begun/_SUCCESS") and not path_exists(spark, f"{note}/ended/_SUCCESS"):
            swap = spark.read.schema(_SWAP).parquet(f"{note}/begun")
            copy, dates = swap.first()
            _overwrite(spark, copy, dates, path)
            swap.write.mode("overwrite").parquet(f"{note}/ended")


def _overwrite(spark: SparkSession, copy: str, dates: list[dt.date], path: str) -> None:
    """Swap in the dates of a written copy, and empty those of ``dates`` that it has no rows of."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(copy)
    present = {r[0] for r in rows.select("date").distinct().collect()}
    empty = spark.createDataFrame([], T.StructType([f for f in rows.schema.fields if f.name != "date"]))
    for day in dates:
        if day not in present and path_exists(spark, path):
            empty.write.mode("overwrite").parquet(f"{path}/date={day.isoformat()}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def rows_per_run(rows: DataFrame, history: str, count_name: str) -> DataFrame:
    return rows.groupBy("run_id").agg(F.max("date").alias("date"), F.count(F.lit(1)).alias(count_name)).select(
        F.lit(history).alias("history"), "run_id", "date", count_name)


def rows_per_date(rows: DataFrame, history: str) -> DataFrame:
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("rows_stored")).select(
        F.lit(history).alias("history"), "date", "rows_stored")
