"""Fantasy scores: weighted sums of the eight stats, as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.presets import LEAGUE_WEIGHTS, STATS


def score_expr(weights: Mapping[str, float], column_of=lambda s: s) -> Column:
    """Sum of stat times weight, added left to right in ``STATS`` order with DOUBLE weights.
    A stat missing from ``weights`` counts 0; a NULL stat gives a NULL score."""
    expr = None
    for s in STATS:
        if s not in weights:
            continue
        term = F.col(column_of(s)) * F.lit(float(weights[s]))
        expr = term if expr is None else expr + term
    return F.lit(0.0) if expr is None else expr


def score_leagues(projections: DataFrame, prefix: str = "espn_projections",
                  column_of=lambda s: s) -> DataFrame:
    """``projections`` with one score column per built-in league (``<prefix>_l1``, ``_l2``)."""
    return projections.select(
        "*", *[score_expr(w, column_of).alias(f"{prefix}_{league}") for league, w in LEAGUE_WEIGHTS.items()])


def league_weights(rules: DataFrame) -> dict[str, dict[str, float]]:
    """The league rules table as ``{league_id: {stat: weight}}``.

    The rules are configuration of small size (leagues times eight stats) and are fetched once."""
    rows = rules.select("league_id", "stat", "weight").distinct().collect()
    leagues: dict[str, dict[str, float]] = {}
    for r in rows:
        leagues.setdefault(r["league_id"], {})
        if r["stat"] in STATS:
            leagues[r["league_id"]][r["stat"]] = float(r["weight"])
    return leagues


def score_by_league_rules(projections: DataFrame, rules: DataFrame, keep=("proj_row_id",)) -> DataFrame:
    """One row per projection row and league with the columns ``keep`` and that league's score.

    The leagues go to every task as one row each with their weights. However many there are, they share
    one short expression, and no projection is shuffled for it."""
    leagues = league_weights(rules)
    if not leagues:
        return projections.select(*keep, F.lit(None).cast("string").alias("league_id"),
                                  F.lit(None).cast("double").alias("score")).limit(0)
    weights = projections.sparkSession.createDataFrame(
        [(lid, not w, *[w.get(s) for s in STATS]) for lid, w in sorted(leagues.items())],
        ", ".join(["_league string", "_empty boolean", *[f"_w_{s} double" for s in STATS]]))
    # Adding -0.0 changes no number, 0.0 included, so a stat without a weight leaves the sum as it is.
    terms = [F.when(F.col(f"_w_{s}").isNull(), F.lit(-0.0)).otherwise(F.col(s) * F.col(f"_w_{s}")) for s in STATS]
    score = F.when(F.col("_empty"), F.lit(0.0)).otherwise(reduce(add, terms))
    return projections.crossJoin(F.broadcast(weights)).select(*keep, F.col("_league").alias("league_id"), score.alias("score"))


def score_one_league(projections: DataFrame, rules: DataFrame, league_id: str) -> DataFrame | None:
    """``projections`` with ``score`` under one league's rules, or None for an unknown league."""
    weights = league_weights(rules.where(F.col("league_id") == league_id)).get(league_id)
    if weights is None:
        return None
    return projections.withColumn("score", score_expr(weights))
