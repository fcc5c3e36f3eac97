"""Playing out drafts: what a team gains by drafting for value instead of by average draft position."""

from __future__ import annotations

import sys
from collections.abc import Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Places of a team per position; a draft has as many rounds as a team has places.
PLACES = {"QB": 1, "RB": 2, "WR": 2, "TE": 1}


def draft_pool(players: DataFrame, places: Mapping[str, int] = PLACES, teams: int = 12) -> DataFrame:
    """The players that can matter in a draft: per league and position, the first by score and the first by
    draft position, as many as all teams together have places, and one more. Their number doesn't grow
    with the players."""
    most = teams * max(places.values()) + 1
    ties = [F.round("score", 6).desc(), F.col("player").asc_nulls_last(), F.col("team").asc_nulls_last()]

    def first(*order):
        place = F.row_number().over(Window.partitionBy("league_id", "position").orderBy(*order))
        return players.withColumn("_place", place).where(F.col("_place") <= most).select(
            "league_id", "player", "team", "position", "score", "adp")
    return first(*ties).union(first(F.col("adp").asc_nulls_last(), *ties)).distinct()


def play_draft(orders: list[list[int]], positions: list[str], places: Mapping[str, int]) -> list[list[int]]:
    """The players each team takes in a snake draft. ``orders`` has each team's list of all players by preference."""
    teams, free = range(len(orders)), set(range(len(positions)))
    left, taken = [dict(places) for _ in teams], [[] for _ in teams]
    for n in range(sum(places.values())):
        for team in (teams if n % 2 == 0 else reversed(teams)):
            pick = next((i for i in orders[team] if i in free and left[team].get(positions[i], 0)), None)
            if pick is not None:
                free.remove(pick)
                left[team][positions[pick]] -= 1
                taken[team].append(pick)
    return taken


def _seats(places: Mapping[str, int], teams: int, pool: pd.DataFrame) -> pd.DataFrame:
    """One league's drafts: all teams by draft position, then one team by value from each seat in turn."""
    rows = list(pool[["player", "team", "position", "score", "adp"]].itertuples(index=False, name=None))
    scores, positions = [r[3] for r in rows], [r[2] for r in rows]
    ties = [(-round(score, 6), player, team is None, team or "", position) for player, team, position, score, _ in rows]
    beyond = {}  # the score of the first player at a position whom no team has a place for
    for position, n in places.items():
        ranked = sorted((i for i in range(len(rows)) if positions[i] == position), key=ties.__getitem__)
        beyond[position] = scores[ranked[teams * n]] if len(ranked) > teams * n else 0.0
    everyone = range(len(rows))
    market = sorted(everyone, key=lambda i: (pd.isna(rows[i][4]), 0 if pd.isna(rows[i][4]) else rows[i][4], ties[i]))
    value = sorted(everyone, key=lambda i: (-round(scores[i] - beyond.get(positions[i], 0.0), 6), ties[i]))
    usual = play_draft([market] * teams, positions, places)
    seats = []
    for seat in range(teams):
        picks = play_draft([value if t == seat else market for t in range(teams)], positions, places)[seat]
        seats.append((pool["league_id"].iloc[0], seat + 1, [rows[i][0] for i in picks],
                      float(sum(scores[i] for i in picks)), float(sum(scores[i] for i in usual[seat]))))
    return pd.DataFrame(seats, columns=["league_id", "seat", "picks", "book_points", "market_points"])


def simulate_drafts(players: DataFrame, places: Mapping[str, int] = PLACES, teams: int = 12) -> DataFrame:
    """One row per league and seat: whom a team takes that drafts by value against teams that draft by average
    draft position, its points, and the points of the same seat if it drafted like the others.

    ``players`` has ``league_id, player, team, position, score, adp``. Value is the score above that of the
    first player at the position for whom no team has a place."""
    return draft_pool(players, places, teams).groupBy("league_id").applyInPandas(
        lambda pool: _seats(places, teams, pool),
        "league_id string, seat int, picks array<string>, book_points double, market_points double")
