"""Shared storage helpers: where jobs put lineage cuts and working tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Checkpoints and working tables must live where every executor can read them, so this
    is taken from the session and never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine: its warehouse is shared by all that runs there.
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_working"
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one job's working tables."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: Rows that a task takes on at a time where :func:`deal_out` deals them out.
ROWS_IN_TASK = 250_000


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one partition, and so many partitions that the rows of a task
    don't grow with the table.

    Left to itself, Spark joins partitions up to a size in their packed form, which for these narrow, repetitive
    rows means millions of rows in a task. ``df`` is counted, so it should come straight from a stored table."""
    spark = df.sparkSession
    n = -(-df.count() // ROWS_IN_TASK)
    if n <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(n, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def in_place(df: DataFrame, name: str = "") -> DataFrame:
    """``df`` itself: the counterpart of :func:`cut_lineage` for views of little data, which
    then leave no copies behind."""
    return df


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Later branches, stages and retried tasks then read these files instead of recomputing the
    lineage; a lost executor costs no recomputation of what was written. Unlike an RDD
    checkpoint this computes ``df`` once, and the copy is columnar, so readers prune columns
    and push filters into it."""
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
