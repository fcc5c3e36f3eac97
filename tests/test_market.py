"""Player links, line periods, lead and lag, forecasts and draft sheets on hand-written rows. All names
and numbers are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from oddsboard.operators.movement import forecast_positions, lead_lag, line_periods
from oddsboard.operators.names import link_players, link_typed_names, name_key
from oddsboard.plans import market
from tests import builders
from tests.compare import physical_plan

START = dt.date(2023, 8, 1)


def day(n):
    return START + dt.timedelta(days=n)


def test_name_key(spark):
    names = ["A.J. Korvané Jr.", "aj  korvane", "D’Ann O'Neil III", "Jr.", "  .' ", None, "Ivo V V", "IV"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r[0] for r in df.select(name_key(F.col("n"))).collect()] == [
        "aj korvane", "aj korvane", "dann oneil", "jr", None, None, "ivo v", "iv"]


def test_links_prefer_position_then_team(spark):
    site = builders.adp(spark, [("A.J. Korvané", "Brk", "RB", "1"), ("Bo Lant", "FA", "WR", "2"),
                                ("Cy Dorn", None, "TE", "3"), ("No One", "Brk", "QB", "4"), ("..", "Brk", "QB", "5")])
    book = builders.lines(spark, [("AJ Korvane", "Ints", "O 1"), ("AJ KORVANE Jr", "Ints", "O 1"), ("'", "Ints", "O 1")])
    roster = builders.roster(spark, [
        ("AJ Korvane", "BRK", "WR", "w"), ("AJ Korvane", "OKV", "RB", "r"),     # position wins over team
        ("Bo Lant", None, "WR", "free"), ("Bo Lant Jr.", "BRK", "WR", "busy"),  # a free agent has no team
        ("Cy Dorn", "BRK", "TE", "c1"), ("Cy Dorn", "OKV", "TE", "c2"), (".", "BRK", "QB", "dot")])
    got = {r["player"]: (r["book_names"], r["gsis_id"], r["candidates"]) for r in link_players(site, book, roster).collect()}
    assert got == {"A.J. Korvané": (["AJ KORVANE Jr", "AJ Korvane"], "r", 1), "Bo Lant": ([], "free", 1),
                   "Cy Dorn": ([], None, 2), "No One": ([], None, 0), "..": ([], None, 0)}


def test_typed_names_against_all_pairs(spark):
    rng = random.Random(9)
    names = sorted({"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(60)})
    roster = builders.roster(spark, [(n, "BRK", "WR", f"id-{n}") for n in names] + [("aabbc", "OKV", "RB", "twin"), ("aabbc", "OKV", "WR", "twin2")])
    known = [(n, f"id-{n}") for n in names] + [("aabbc", "twin"), ("aabbc", "twin2")]

    def edits(name):
        cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
        yield from (a + b[1:] for a, b in cuts if b)
        yield from (a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1)
        yield from (a + c + rest for a, b in cuts for c in "abcx" for rest in (b, b[1:]))
    typed = names + ["".join(rng.choices("abcx", k=rng.randint(0, 6))) for _ in range(150)] + ["", None]
    for r in link_typed_names(spark.createDataFrame([(t,) for t in typed], "typed string"), roster).collect():
        found = [i for n, i in known if n == r.typed] or [i for n, i in known if r.typed is not None and r.typed in set(edits(n))]
        assert (r.candidates, r.gsis_id) == (len(found), found[0] if len(found) == 1 else None), r


def test_line_periods(spark):
    a = {1: 5.5, 2: 5.5, 3: 0.0, 4: 5.5, 5: 6.5, 7: 6.5}  # run 3 shows no line, run 6 not the player
    b = {r: 1.0 for r in range(1, 9)}                      # listed to the end
    rows = [(r, day(r), p, "Ints", v) for p, lines in (("A", a), ("B", b)) for r, v in lines.items()]
    rows.append((9, day(9), "B", "Receptions", None))      # a run without the stat is no gap
    values = spark.createDataFrame(rows, "run_id long, date date, player string, stat string, value double")
    got = [(r["player"], r["first_run_id"], r["last_run_id"], r["last_date"], r["line"], r["runs"], r["change"], r["ended"])
           for r in line_periods(values).orderBy("player", "first_run_id").collect()]
    assert got == [("A", 1, 4, day(4), 5.5, 3, None, "moved"), ("A", 5, 5, day(5), 6.5, 1, 1.0, "pulled"),
                   ("A", 7, 7, day(7), 6.5, 1, 0.0, "pulled"), ("B", 1, 8, day(8), 1.0, 8, None, "open")]


def test_lead_lag_finds_the_delay(spark):
    rng = random.Random(5)
    moves = [rng.uniform(-3, 3) for _ in range(40)]
    level = [sum(moves[:n], 0.0) for n in range(41)]
    points = [("A", None, "RB", day(n), 100 + level[n]) for n in range(41)]
    adp = [("A", None, "RB", day(n + 3), 50 - level[n]) for n in range(41)]  # the market follows after 3 days
    keys = "player string, team string, position string, date date, "
    got = {r["lag_days"]: r for r in lead_lag(spark.createDataFrame(points + [("K", None, "K", day(0), 1.0)], keys + "points double"),
                                              spark.createDataFrame(adp, keys + "adp double")).where("position = 'RB'").collect()}
    assert sorted(got) == list(range(-14, 15))
    assert got[3]["pairs"] == 40 and got[3]["correlation"] == pytest.approx(-1)
    assert got[0]["pairs"] == 37 and abs(got[0]["correlation"]) < 0.6


def test_forecast_ignores_later_rows(spark):
    rng = random.Random(7)
    rows = [(f"P{p}", "Brk", "RB", day(n), 10.0 * p + rng.uniform(-4, 4)) for p in range(1, 9) for n in range(60)]
    df = spark.createDataFrame(rows, "player string, team string, position string, date date, adp double")
    whole = {r["player"]: r for r in forecast_positions(df, day(50)).collect()}
    cut = {r["player"]: r for r in forecast_positions(df.where(F.col("date") <= F.lit(day(50))), day(50)).collect()}
    assert {p: r["forecast_adp"] for p, r in whole.items()} == pytest.approx({p: r["forecast_adp"] for p, r in cut.items()})
    assert all(r["actual_adp"] is None for r in cut.values()) and len(whole) == 8
    known = [(r["forecast_adp"], r["last_adp"], r["actual_adp"]) for r in whole.values()]
    assert sum(abs(f - a) for f, _, a in known) < sum(abs(last - a) for _, last, a in known)
    first = forecast_positions(df, day(0)).collect()  # nothing to learn from yet
    assert all(r["forecast_adp"] == r["last_adp"] for r in first) and len(first) == 8


def test_forecast_takes_its_means_once(spark):
    rows = [(f"P{p}", "Brk", "RB", day(n), float(p + n % 3)) for p in range(4) for n in range(20)]
    df = spark.createDataFrame(rows, "player string, team string, position string, date date, adp double")
    assert "Window" not in physical_plan(forecast_positions(df, day(15)))  # the fit and the forecast read what was kept


def test_draft_sheet(spark, tmp_path):
    builders.projections(spark, [("A.J. Korvane", "Brk", "RB", {"rush_yards": "100", "rush_tds": "2"}),
                                 ("A.J. Korvane", "Brk", "RB", {"rush_yards": "999"}),  # repeated on the next page
                                 ("Bo Lant", None, "RB", {"rush_yards": "50"})], run_id=2).write.parquet(f"{tmp_path}/projection_rows.parquet")
    builders.lines(spark, [("AJ Korvane", "Rush_Yards", "O 200"), ("AJ KORVANE", "Rush_Yards", "O 200"),
                           ("AJ Korvane", "Rush_TDs", "O 3"), ("AJ KORVANE", "Rush_TDs", "O 4"),  # no agreement
                           ("Bo Lant", "Rush_Yards", "O 0")], run_id=2).write.parquet(f"{tmp_path}/book_lines.parquet")
    builders.adp(spark, [("Bo Lant", None, "RB", "7"), ("Bo Lant", None, "RB", "5")]).write.parquet(f"{tmp_path}/adp_rows.parquet")
    spark.createDataFrame([("x", "X", "rush_yards", 0.1), ("x", "X", "rush_tds", 6.0), ("y", "Y", "ints", -2.0)],
                          "league_id string, league_name string, stat string, weight double").write.parquet(f"{tmp_path}/league_rules.parquet")
    got = sorted((r["league_id"], r["player"], round(r["score"], 6), r["position_rank"], r["book_stats"], r["adp"])
                 for r in market.draft_sheets(spark, str(tmp_path)).collect())
    assert got == [("x", "A.J. Korvane", 32.0, 1.0, 1, None), ("x", "Bo Lant", 5.0, 2.0, 0, 5.0),
                   ("y", "A.J. Korvane", 0.0, 1.5, 1, None), ("y", "Bo Lant", 0.0, 1.5, 0, 5.0)]
