"""Value over replacement: how many points a player projects above the last starter-worthy
player at the same position, the usual way to compare players across positions in a draft."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.operators.ranking import average_rank, join_back, range_splits, running_counts

# Players per position that a 12-team league starts: the replacement player is the next one.
STARTERS_PER_POSITION = {"QB": 12, "RB": 24, "WR": 24, "TE": 12, "K": 12, "D/ST": 12}


def best_projection(vegas: str = "vegas_projections_l1", site: str = "espn_projections_l1") -> Column:
    """The sportsbook-blended score where the book has lines, else the site's own score."""
    return F.coalesce(F.col(vegas), F.col(site))


def replacement_levels(board: DataFrame, levels: Mapping[str, int], value: str = "score") -> DataFrame:
    """Per run and position, the score of the player ranked ``levels[position] + 1`` (the
    first one outside the starters), or the lowest score when the position has fewer players.
    A player listed more than once in a run counts once, with the best score.

    Players are counted per distinct score, and the counts added up in ranges of scores."""
    wanted = F.create_map(*[x for p, k in sorted(levels.items()) for x in (F.lit(p), F.lit(k))])
    counts = (board.where(F.col(value).isNotNull() & F.col("position").isNotNull())
              .groupBy("run_id", "position", "player", "team").agg(F.max(value).alias(value))
              .groupBy("run_id", "position", value).agg(F.count(F.lit(1)).alias("_c")))
    ranked = running_counts(counts, ["run_id", "position"], value, range_splits(board, value), "_so_far",
                            descending=True).withColumn("_k", F.element_at(wanted, F.col("position")))
    # The replacement has the first score at which more players are counted than start; without one, the lowest.
    beyond = ranked.where(F.col("_so_far") > F.col("_k"))
    return (ranked.groupBy("run_id", "position").agg(F.min(value).alias("_lowest"))
            .join(beyond.groupBy("run_id", "position").agg(F.max(value).alias("_next")), ["run_id", "position"], "left")
            .select("run_id", "position", F.coalesce("_next", "_lowest").alias("replacement_score")))


def value_over_replacement(board: DataFrame, levels: Mapping[str, int] = STARTERS_PER_POSITION) -> DataFrame:
    """``board`` (run_id, player, team, position, score) with the position's replacement score,
    ``vor`` (score minus it) and ``vor_rank`` (descending within the run, ties averaged).
    Positions without a level get NULL."""
    known = board.where(F.col("position").isin(list(levels)))
    levels_table = replacement_levels(known, levels)
    with_level = join_back(board, levels_table, ["run_id", "position"], not_null=["run_id"])
    scored = with_level.withColumn("vor", F.col("score") - F.col("replacement_score"))
    return average_rank(scored, ["run_id"], "vor", "vor_rank", descending=True)
