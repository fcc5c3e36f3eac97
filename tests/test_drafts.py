"""Tiers and simulated drafts against direct computations. All names and numbers are made up for the tests."""

import random

import numpy as np
import pytest

from oddsboard.operators.drafts import PLACES, simulate_drafts
from oddsboard.operators.tiers import best_split, score_tiers


def spread(groups):
    return sum(sum((x - sum(g) / len(g)) ** 2 for x in g) for g in groups)


def smallest_spread(points, tiers):
    """The least spread of sorted ``points`` in ``tiers`` runs, by trying every last run."""
    best = {0: 0.0}
    for _ in range(tiers):
        best = {end: min(best[i] + spread([points[i:end]]) for i in best if i < end)
                for end in range(1, len(points) + 1) if any(i < end for i in best)}
    return best[len(points)]


def test_best_split_against_all_splits():
    rng = random.Random(3)
    for _ in range(40):
        points = sorted(rng.choice([rng.uniform(0, 9), rng.expovariate(0.1)]) for _ in range(rng.randint(1, 25)))
        tiers = min(rng.randint(1, 6), len(points))
        starts, found = best_split(np.ones(len(points)), np.array(points), tiers)
        assert len(starts) == tiers and starts == sorted(set(starts))
        assert found == pytest.approx(smallest_spread(points, tiers), abs=1e-9)
        assert spread([points[a:b] for a, b in zip(starts, [*starts[1:], len(points)])]) == pytest.approx(found, abs=1e-9)


def test_tiers(spark):
    rng = random.Random(4)
    groups = {("x", "QB"): [5.0, 5.0, 5.0000000001, 7.0], ("x", "RB"): [1.0],
              ("y", "QB"): [round(rng.expovariate(0.02), 2) for _ in range(2000)],          # crowded near 0
              ("y", "RB"): [rng.gauss(10 ** rng.randint(0, 4), 0.1) for _ in range(1500)]}  # on very different scales
    rows = [(league, position, f"{i}", score) for (league, position), scores in groups.items() for i, score in enumerate(scores)]
    df = spark.createDataFrame(rows, "league_id string, position string, player string, score double")
    got = {}
    for r in score_tiers(df, ["league_id", "position"], "score", cells=16).collect():
        got.setdefault((r.league_id, r.position), {}).setdefault(r.tier, []).append(r.score)
    assert {k: sum(map(len, t.values())) for k, t in got.items()} == {k: len(v) for k, v in groups.items()}
    assert got["x", "QB"] == {1: [7.0], 2: [5.0, 5.0, 5.0000000001]} and got["x", "RB"] == {1: [1.0]}
    for key in [("y", "QB"), ("y", "RB")]:
        tiers = got[key]
        assert sorted(tiers) == list(range(1, 9))
        assert all(min(tiers[t]) > max(tiers[t + 1]) for t in range(1, 8))
        points = np.sort(np.array(groups[key]))
        assert spread(tiers.values()) <= 1.01 * best_split(np.ones(len(points)), points, 8)[1]


def direct_draft(players, value_seat):
    """Picks per seat, choosing among all free players at every turn."""
    def after(p):
        return (-round(p["score"], 6), p["player"], p["team"] is None, p["team"] or "", p["position"])
    beyond = {}
    for position, n in PLACES.items():
        ranked = sorted((p for p in players if p["position"] == position), key=after)
        beyond[position] = ranked[12 * n]["score"] if len(ranked) > 12 * n else 0
    free, picks = list(players), {seat: [] for seat in range(1, 13)}
    for n in range(6):
        for seat in sorted(picks, reverse=n % 2 == 1):
            have = [p["position"] for p in picks[seat]]
            fits = [p for p in free if have.count(p["position"]) < PLACES.get(p["position"], 0)]
            if fits and seat == value_seat:
                picks[seat].append(min(fits, key=lambda p: (-round(p["score"] - beyond[p["position"]], 6), after(p))))
            elif fits:
                picks[seat].append(min(fits, key=lambda p: (p["adp"] is None, p["adp"] or 0, after(p))))
            free = [p for p in free if not picks[seat] or p is not picks[seat][-1]]
    return picks


def test_simulated_drafts(spark):
    rng = random.Random(6)
    rows = [dict(league_id=league, player=f"P{i % 97}", team=rng.choice([None, "Brk", "Oak"]) if i < 97 else f"T{i}",
                 position=rng.choice(["QB", "RB", "WR", "TE", "K"]), score=float(rng.randint(0, 60)),
                 adp=rng.choice([None, float(rng.randint(1, 90))])) for league, n in (("big", 400), ("few", 30)) for i in range(n)]
    rows.append(dict(league_id="none", player="Kicker", team=None, position="K", score=1.0, adp=1.0))
    df = spark.createDataFrame(rows, "league_id string, player string, team string, position string, score double, adp double")
    got = {(r.league_id, r.seat): (r.picks, r.book_points, r.market_points) for r in simulate_drafts(df).collect()}
    want = {}
    for league in ("big", "few", "none"):
        players = [r for r in rows if r["league_id"] == league]
        usual = direct_draft(players, None)
        for seat in range(1, 13):
            picks = direct_draft(players, seat)[seat]
            want[league, seat] = ([p["player"] for p in picks], sum(p["score"] for p in picks), sum(p["score"] for p in usual[seat]))
    assert got == want
