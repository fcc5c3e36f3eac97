"""Tiers: the players of a group split by score so that each tier holds players who are close to each other.

The best split of one group depends on all its scores, which may be too many for one task. The scores are
therefore summed up in narrow ranges first, and the split is found over the ranges. How far such a split can
be from the best one follows from the spread inside the ranges; where that is too much, the widest ranges
are cut finer and the split is found again."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsboard.operators.ranking import join_back
from oddsboard.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = 8  # a range that is too wide is cut into this many


def best_split(counts: np.ndarray, means: np.ndarray, tiers: int) -> tuple[list[int], float]:
    """Where each tier begins in a sorted list of points, and the sum of squared distances to the tiers' means.

    The first point of the last tier never moves back when points are added at the end, so each point only
    searches between the answers of its neighbours."""
    n = counts.astype(np.longdouble)
    x = means.astype(np.longdouble) - np.average(means, weights=counts)
    upto = [np.concatenate([[0], np.cumsum(v)]) for v in (n, n * x, n * x * x)]

    def spread(begin: slice, end: int) -> np.ndarray:
        size, total, squares = (v[end] - v[begin] for v in upto)
        return np.maximum(squares - total * total / size, 0)

    m = len(n)
    cost = np.concatenate([[0], [spread(slice(0, 1), end)[0] for end in range(1, m + 1)]])
    begins = []
    for tier in range(2, min(tiers, m) + 1):
        new, begin = np.full(m + 1, np.inf, np.longdouble), np.zeros(m + 1, int)
        open_ = [(tier, m, tier - 1, m - 1)]
        while open_:
            low, high, first, last = open_.pop()
            if low > high:
                continue
            end = (low + high) // 2
            found = slice(first, min(last, end - 1) + 1)
            costs = cost[found] + spread(found, end)
            at = int(np.argmin(costs))
            new[end], begin[end] = costs[at], first + at
            open_ += [(low, end - 1, first, first + at), (end + 1, high, first + at, last)]
        cost = new
        begins.append(begin)
    starts, end = [], m
    for begin in reversed(begins):
        end = int(begin[end])
        starts.append(end)
    return [0, *reversed(starts)] if m else [], float(cost[m])


def _split_group(by: Sequence[str], tiers: int, error: float, ranges: pd.DataFrame) -> pd.DataFrame:
    """The lowest score of each tier of one group, and the ranges to cut finer before that can be trusted."""
    ranges = ranges.sort_values("_low", ignore_index=True)
    starts, between = best_split(ranges["_n"].to_numpy(), ranges["_mean"].to_numpy(), tiers)
    # With r * r = inside / between, the split is at most (1 + r * r) / (1 - r) ** 2 times the best one.
    r = (1 + error - ((1 + error) ** 2 - error ** 2) ** 0.5) / error
    inside = ranges["_inside"].sort_values()
    wide = ranges.loc[inside.index[inside.cumsum() > r * r * between / 2]] if inside.sum() > r * r * between else ranges[:0]
    return pd.DataFrame({**{c: ranges[c][:1] for c in by}, "starts": [ranges["_low"][starts].tolist()],
                         "wide": [wide[["_cell", "_low", "_high"]].to_dict("records")]})


def score_tiers(players: DataFrame, by: Sequence[str], score: str, tiers: int = 8, error: float = 0.01,
                cells: int = 4096) -> DataFrame:
    """``players`` with ``tier``: 1 for the highest scores of the row's ``by`` group, then on without gaps.

    Scores are compared with six decimals and equal ones share a tier; a group of fewer distinct scores than
    ``tiers`` has a tier for each. The sum of squared distances to the tiers' mean scores is at most ``error``
    above the smallest possible one. Each group is first summed up in ``cells`` ranges of equal width."""
    points = players.select(*by, F.round(score, 6).alias("_points"))
    bounds = cut_lineage(points.groupBy(*by).agg(F.min("_points").alias("_low"), F.max("_points").alias("_high")), "bounds")

    def place(n: int):
        width = F.col("_high") - F.col("_low")
        return F.when(width > 0, F.floor((F.col("_points") - F.col("_low")) / width * n)).otherwise(0).cast("bigint")

    open_ = join_back(points, bounds, by).select(*by, "_points", place(cells).alias("_cell"))
    keys = [f for f in players.schema.fields if f.name in by]
    wide = T.ArrayType(T.StructType([T.StructField("_cell", T.LongType()), T.StructField("_low", T.DoubleType()),
                                     T.StructField("_high", T.DoubleType())]))
    schema = T.StructType([*keys, T.StructField("starts", T.ArrayType(T.DoubleType())), T.StructField("wide", wide)])
    found = None
    while True:
        inside = F.when(F.min("_points") < F.max("_points"), F.var_pop("_points") * F.count("*")).otherwise(0.0)
        ranges = open_.groupBy(*by, "_cell").agg(
            F.count("*").alias("_n"), F.avg("_points").alias("_mean"), inside.alias("_inside"),
            F.min("_points").alias("_low"), F.max("_points").alias("_high"))
        split = cut_lineage(ranges.groupBy(*by).applyInPandas(lambda g: _split_group(by, tiers, error, g), schema), "tiers")
        done = split.where(F.size("wide") == 0).select(*by, "starts")
        found = done if found is None else found.unionByName(done)
        coarse = split.where(F.size("wide") > 0)
        if coarse.isEmpty():
            break
        left = open_.join(coarse.select(*by), list(by), "left_semi")
        finer = join_back(left, coarse.select(*by, F.inline("wide")), [*by, "_cell"])
        open_ = cut_lineage(finer.select(*by, "_points", (F.col("_cell") * PIECES + F.coalesce(place(PIECES - 1), F.lit(0)))
                                         .alias("_cell")), "score-ranges")
    higher = F.filter("starts", lambda s: s > F.round(score, 6))
    return join_back(players, found, by).select(*players.columns, (F.size(higher) + 1).alias("tier"))
