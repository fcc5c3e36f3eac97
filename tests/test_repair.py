"""Repaired projection histories against a direct computation, and the stored player directory. All names and
numbers are made up for the tests."""

import datetime as dt
import random
from functools import reduce

from pyspark.sql import functions as F

from oddsboard.plans import season
from oddsboard.plans.histories import build_projection_history, build_summary, player_directory, repair_projection_history
from oddsboard.presets import ADP_HISTORY, PROJECTION_HISTORY, STATS
from oddsboard.sources.history import read_history
from oddsboard.sources.tables import scan_roster
from tests import builders
from tests.compare import assert_same, physical_plan

TABS = {"Ints": "ints", "Rush_TDs": "rush_tds", "Rec_TDs": "rec_tds"}


def captures(rng, runs=9):
    """Per run: lines as (player, tab, label) and projections as (player, team, position, stats)."""
    lines, rows = {}, {}
    for run in range(1, runs + 1):
        tabs = [t for t in TABS if rng.random() < 0.7]
        lines[run] = [(p, t, rng.choice(["O 0", "O 1.5", "O 2.5", "O 3", "O", "O x"])) for t in tabs for p in "ABCD"
                      for _ in range(rng.choice([0, 1, 1, 1, 2]))]
        rows[run] = [(p, rng.choice([None, "Brk"]), "RB", {s: rng.choice(["--", "4", "5", "6"]) for s in TABS.values()})
                     for p in "ABCE" for _ in range(rng.choice([0, 1, 2]))]
    return lines, rows


def repaired(lines, rows):
    """(run, player, team, ints, rush_tds, rec_tds, and the same of the book, carried lines, carried stats)"""
    def cell(run, player, stat):
        if all(TABS[t] != stat for _, t, _ in lines[run]):
            return "failed"
        found = [label.split()[1:] for p, t, label in lines[run] if p == player and TABS[t] == stat]
        if not found:
            return None
        return float(found[0][0]) if all(f == found[0] for f in found) and found[0] not in ([], ["x"]) else "failed"
    out, seen = [], {}
    for run in sorted(rows):
        typed = []
        for player, team, _, stats in rows[run]:
            carried, values = 0, []
            for s in TABS.values():
                key = (player, team, s)
                carried += stats[s] == "--" and key in seen
                if stats[s] != "--":
                    seen[key] = float(stats[s])
                values.append(seen.get(key, 0.0))
            typed.append((player, team, values, carried))
        for player, team, values, carried in typed:
            book, taken = [], 0
            for s in TABS.values():
                past = [c for c in (cell(r, player, s) for r in range(run, 0, -1)) if c != "failed"]
                book.append(past[0] if past else None)
                taken += cell(run, player, s) == "failed" and book[-1] is not None
            if all(b is None for b in book):
                out.append((run, player, team, *values, None, None, None, 0, carried))
                continue
            for other, its_team, theirs, _ in typed:
                if (other, its_team) == (player, team):
                    out.append((run, player, team, *values, *[b or v for b, v in zip(book, theirs)], taken, carried))
    return out


def tables(spark, lines, rows):
    day = lambda run: builders.DAY + dt.timedelta(days=run)
    book = [builders.lines(spark, lines[r], r, day(r)).withColumn("line_id", F.col("line_id") + 1000 * r) for r in lines if lines[r]]
    site = [builders.projections(spark, rows[r], r, day(r), 1000 * r) for r in rows if rows[r]]
    return reduce(lambda a, b: a.union(b), book), reduce(lambda a, b: a.union(b), site)


def test_repair_against_direct_computation(spark):
    columns = ["run_id", "player", "team", *[f"{s}_espn" for s in TABS.values()], *[f"{s}_dk" for s in TABS.values()],
               "carried_lines", "carried_stats"]
    for seed in (1, 2):
        lines, rows = captures(random.Random(seed))
        got = repair_projection_history(*tables(spark, lines, rows)).select(columns).collect()
        assert_same(got, repaired(lines, rows), f"seed {seed}")


def test_runs_without_failures_stay(spark):
    stats = {s: "3" for s in STATS}
    tabs = ["Pass_Yards", "Pass_TDs", "Rush_Yards", "Rush_TDs", "Rec_Yards", "Rec_TDs", "Receptions", "Ints"]
    lines = {r: [("A", t, f"O {r}") for t in tabs] + [("B", "Ints", "O 0")] for r in (1, 2)}
    rows = {r: [("A", None, "RB", stats), ("A", None, "RB", {**stats, "ints": "9"}), ("B", "Brk", "QB", stats), ("C", "Brk", "QB", stats)] for r in (1, 2)}
    book, site = tables(spark, lines, rows)
    plain = build_projection_history(book, site).rows
    assert plain.count() == 12
    assert_same(repair_projection_history(book, site).select(plain.columns).collect(), plain.collect())


def test_directory_kept_current(spark, data_dir, tmp_path):
    base, location = f"{data_dir}/sf0.001", str(tmp_path)
    season.store_captures(spark, base, location)
    roster = scan_roster(spark, base)
    adp, projections = (read_history(spark, location, h) for h in (ADP_HISTORY, PROJECTION_HISTORY))
    days = [r[0] for r in adp.select("date").distinct().collect()]
    random.Random(1).shuffle(days)
    for part in (days[:40], days[30:], days[:3]):  # some dates come again
        season.refresh_directory(spark, location, roster, part)
    want = player_directory(build_summary(adp, projections, roster))
    got = season.stored_directory(spark, location)
    assert got.columns == want.columns
    assert_same(got.collect(), want.collect())


def test_repair_deals_projections_out_once(spark):
    lines, rows = captures(random.Random(3))
    plan = physical_plan(repair_projection_history(*tables(spark, lines, rows)))
    assert plan.count("Exchange hashpartitioning") == 1  # the few lines go to every task
