"""The player summary without its pairs.

Joined by name, a player's draft positions of a day meet all of that day's projections and roster ids, so
captures repeated on one day multiply the summary's rows. Here every draft position stays one row that says
what it meets. Counts, trends and reports follow from that; :func:`expand` gives the pairs where they are needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.text import strip_periods, upper_team
from oddsboard.operators.ranking import join_back
from oddsboard.schemas import PROJECTION_HISTORY_COLUMNS

KEY = ["player", "team", "position", "date"]


def projection_counts(listed: DataFrame, projections: DataFrame) -> DataFrame:
    """``KEY`` (period-free player) and ``projections``, the rows that the projection history holds for it.

    Counted from the typed ``projections`` of accepted runs and the players that the book has lines for
    (``listed``: run_id, player), without building the history. A projection of a listed player is stored once for
    every such projection of its run, player, team and position, hence the square."""
    book = listed.select("run_id", "player").distinct().withColumn("_listed", F.lit(True))
    per_run = projections.groupBy("run_id", *KEY).agg(F.count(F.lit(1)).alias("_n")).join(book, ["run_id", "player"], "left")
    stored = F.when(F.col("_listed"), F.col("_n") * F.col("_n")).otherwise(F.col("_n"))
    return per_run.groupBy(strip_periods(F.col("player")).alias("player"), *KEY[1:]).agg(F.sum(stored).alias("projections"))


def with_matches(rows: DataFrame, counts: DataFrame, roster: DataFrame) -> DataFrame:
    """``rows`` (with ``KEY``, period-free player), each once, with ``projections`` (how many history rows it
    meets, from ``counts``) and ``gsis_ids`` (the ids of all roster rows it meets, sorted). NULL equals NULL."""
    ids = roster.groupBy(strip_periods(F.col("display_name")).alias("player"), F.col("team_abbr").alias("_code"), "position").agg(
        F.sort_array(F.collect_list(F.struct("gsis_id"))).alias("_ids"))
    met = join_back(rows, counts, KEY, not_null=["date"]).withColumn("_code", upper_team(F.col("team")))
    found = join_back(met, ids, ["player", "_code", "position"])
    return found.select(*rows.columns, F.coalesce("projections", F.lit(0)).alias("projections"),
                        F.coalesce(F.col("_ids.gsis_id"), F.array().cast("array<string>")).alias("gsis_ids"))


def summary_rows() -> Column:
    """How many summary rows a row of :func:`with_matches` stands for."""
    return F.greatest("projections", F.lit(1)) * F.greatest(F.size("gsis_ids"), F.lit(1))


def rows_without_id() -> Column:
    """How many of those summary rows have no roster id."""
    nameless = F.when(F.size("gsis_ids") == 0, 1).otherwise(F.size(F.filter("gsis_ids", lambda i: i.isNull())))
    return F.greatest("projections", F.lit(1)) * nameless


def repeated(matched: DataFrame) -> DataFrame:
    """Every row as often as the summary holds it, without the projections' values."""
    times = F.sequence(F.lit(1).cast("long"), summary_rows())
    return matched.withColumn("_copy", F.explode(times)).drop("_copy", "projections", "gsis_ids")


def expand(matched: DataFrame, projections: DataFrame) -> DataFrame:
    """The player summary itself: every pair of a matched draft position with the rows of the projection history
    and the roster ids that it meets. Only rows with a projection take part in the join."""
    values = [c for c in PROJECTION_HISTORY_COLUMNS if c not in ("run_id", *KEY)]
    history = projections.select(strip_periods(F.col("player")).alias("player"), *KEY[1:], F.col("run_id").alias("proj_run_id"), *values)
    own = [c for c in matched.columns if c not in ("projections", "gsis_ids")]
    with_any = join_back(matched.where("projections > 0"), history, KEY, "inner", not_null=["date"])
    alone = matched.where("projections = 0").select("*", *[F.lit(None).cast(history.schema[c].dataType).alias(c) for c in ("proj_run_id", *values)])
    return with_any.unionByName(alone).select(
        *[upper_team(F.col(c)).alias(c) if c == "team" else c for c in own], "proj_run_id", *values, F.explode_outer("gsis_ids").alias("gsis_id"))
