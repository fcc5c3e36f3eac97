"""The dashboard served from stored histories: captures go in once, boards and player pages come
from the stored tables alone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.functions.text import strip_periods
from oddsboard.operators.views import latest_snapshot
from oddsboard.plans.histories import build_summary, enrich_with_roster, player_directory, repair_projection_history
from oddsboard.plans.refresh import refresh_adp, refresh_projections, write_histories
from oddsboard.presets import ADP_HISTORY, PROJECTION_HISTORY
from oddsboard.schemas import ADP_HISTORY_COLUMNS
from oddsboard.session import fresh_location
from oddsboard.sources.history import finish_swaps, history_path, read_history, swap_dates
from oddsboard.sources.tables import read_table, scan_roster


def store_captures(spark: SparkSession, base: str, location: str,
                   histories: Sequence[str] = (PROJECTION_HISTORY, ADP_HISTORY)) -> None:
    """Append the extracted rows and the saved pages of ``base`` to the histories at ``location``,
    partitioned by date; refused runs go to the table ``refused_runs`` beside them."""
    write_histories(spark, base, location, histories=histories)
    refresh = {PROJECTION_HISTORY: refresh_projections, ADP_HISTORY: refresh_adp}
    for name in histories:
        refresh[name](spark, base, location)


def stored_boards(spark: SparkSession, location: str) -> DataFrame:
    """Both dashboard boards: the rows of each stored history at its own newest date."""
    none = F.lit(None).cast("double")
    keys = ["date", "run_id", "player", "team", "position"]
    projections = latest_snapshot(read_history(spark, location, PROJECTION_HISTORY)).select(
        F.lit("projections").alias("board"), *keys, "espn_projections_l1", "vegas_projections_l1", none.alias("adp"))
    adp = latest_snapshot(read_history(spark, location, ADP_HISTORY)).select(
        F.lit("adp").alias("board"), *keys, none.alias("espn_projections_l1"), none.alias("vegas_projections_l1"), "adp")
    return projections.unionByName(adp)


def season_boards(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Stores every capture of ``base`` and serves both boards from the stored histories."""
    location = location or fresh_location(spark, "histories")
    store_captures(spark, base, location)
    return stored_boards(spark, location)


def player_pages(history: DataFrame, roster: DataFrame) -> DataFrame:
    """One page per period-free name of a stored ADP history: the roster ids for the headshot and the
    distinct trend points in date order. A page holds at most a few points per capture run."""
    rows = history.withColumn("player", strip_periods(F.col("player")))
    points = rows.groupBy("player").agg(F.sort_array(F.collect_set(
        F.struct("date", "adp", "position_rank", "overall_rank"))).alias("points"))
    ids = enrich_with_roster(rows.select("player", "team", "position").distinct(), roster).groupBy(
        F.col("player").alias("_name")).agg(F.sort_array(F.collect_set("gsis_id")).alias("gsis_ids"))
    return points.join(ids, F.col("player").eqNullSafe(F.col("_name"))).select("player", "gsis_ids", "points")


def published_player_pages(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Stores the draft positions of ``base`` and writes every player's page, built from the stored
    history, to a new table in the shared folder; returns that table."""
    location = location or fresh_location(spark, "histories")
    store_captures(spark, base, location, [ADP_HISTORY])
    pages = player_pages(read_history(spark, location, ADP_HISTORY), scan_roster(spark, base))
    path = fresh_location(spark, "player-pages")
    pages.write.parquet(path)
    return spark.read.schema(pages.schema).parquet(path)


def refresh_directory(spark: SparkSession, location: str, roster: DataFrame, dates: Sequence[dt.date]) -> None:
    """Bring the stored player directory up to date after runs of ``dates`` were added to, replaced in or removed
    from the histories at ``location``.

    Stored are the first summary rows of each date, as rows of a date pair only with each other. Dates may
    therefore come in any order and more than once, and only their own rows are read and rewritten."""
    path = history_path(location, "player_directory")
    finish_swaps(spark, path)
    adp, projections = (read_history(spark, location, h).where(F.col("date").isin(list(dates))) for h in (ADP_HISTORY, PROJECTION_HISTORY))
    swap_dates(player_directory(build_summary(adp, projections, roster), daily=True), list(dates), path)


def stored_directory(spark: SparkSession, location: str) -> DataFrame:
    """The player directory from the stored first rows: the first summary row per roster id."""
    rows = spark.read.parquet(history_path(location, "player_directory"))
    return player_directory(rows.select(*ADP_HISTORY_COLUMNS, *[c for c in rows.columns if c not in ADP_HISTORY_COLUMNS]))


def season_directory(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Stores every capture of ``base`` and serves the player directory from the stored first rows."""
    location = location or fresh_location(spark, "histories")
    store_captures(spark, base, location)
    dates = [r[0] for r in read_history(spark, location, ADP_HISTORY).select("date").distinct().collect()]
    refresh_directory(spark, location, scan_roster(spark, base), dates)
    return stored_directory(spark, location)


def repaired_projection_history(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Writes the season's projection history with failed captures repaired, partitioned by date, to a new
    table in ``location`` (a new shared folder when omitted); returns that table."""
    rows = repair_projection_history(read_table(spark, base, "book_lines"), read_table(spark, base, "projection_rows"))
    path = history_path(location or fresh_location(spark, "histories"), PROJECTION_HISTORY)
    rows.write.partitionBy("date").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
