"""Reading input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsboard.schemas import HISTORY_SCHEMAS, TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when the stored file lacks a declared column or stores it with another type.

    Only the file footer is read."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise ValueError(f"{path}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise ValueError(f"{path}: column {field.name} is {stored[field.name].simpleString()}, "
                             f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, base: str, name: str, strict: bool = False) -> DataFrame:
    """Read one input table from ``base`` with its declared schema (no inference)."""
    path = table_path(base, name)
    schema = TABLES[name]
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def scan_roster(spark: SparkSession, base: str) -> DataFrame:
    """The player roster's four join columns, read with the declared schema; a stored column
    of another type or a missing column fails the read."""
    return read_table(spark, base, "roster", strict=True).select(
        "gsis_id", "display_name", "team_abbr", "position")


def scan_capture_pages(spark: SparkSession, base: str) -> DataFrame:
    """Captured pages as a table, each labelled by its stat tab (line pages) or 'page N'."""
    pages = read_table(spark, base, "capture_pages", strict=True)
    label = F.when(F.col("source") == "lines", F.col("stat")).otherwise(
        F.concat(F.lit("page "), F.col("page_no").cast("string")))
    return pages.select("page_id", "run_id", "date", "source", label.alias("label"), "html")


def scan_snapshots(spark: SparkSession, location: str, history: str) -> DataFrame:
    """Read a whole history table written by the sinks (partitioned by date)."""
    schema = HISTORY_SCHEMAS[history]
    stored = spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{history}")
    return stored.select(*[f.name for f in schema.fields])
