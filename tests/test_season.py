"""From captures to stored histories to boards, pages and trends. All names and numbers are made up
for the tests."""

from oddsboard.plans import jobs, season
from oddsboard.plans.refresh import adp_history_from_pages
from oddsboard.presets import PROJECTION_CELLS
from tests import builders
from tests.test_extraction import DAY, adp_rows, board_page, pages_frame

OLD = builders.DAY


def captures(spark, folder):
    """Korvane in an old run of rows and in a newer run of saved pages, on another team by then."""
    stats = {s: "0" for s in PROJECTION_CELLS} | {"rush_yards": "80"}
    page = {"player": "A.J. Korvane", "team": "Oak", "position": "RB"}
    tables = {
        "adp_rows": builders.adp(spark, [("A.J. Korvane", "Brk", "RB", "4"), ("Bo Lant", None, "RB", "4")]),
        "projection_rows": builders.projections(spark, [("A.J. Korvane", "Brk", "RB", {"rush_yards": "100"})]),
        "book_lines": builders.lines(spark, [("A.J. Korvane", "Rush_Yards", "O 200")]),
        "roster": builders.roster(spark, [("AJ Korvane", "BRK", "RB", "k1"), ("A.J. Korvane", "OAK", "RB", "k2")]),
        "capture_pages": pages_frame(spark, [(9, "adp", None, 1, board_page([page | {"adp": "2.5"}])),
                                             (9, "projections", None, 1, board_page([page | stats]))]),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_boards_and_pages_from_stored_histories(spark, tmp_path):
    base, location = captures(spark, tmp_path / "in"), str(tmp_path / "histories")
    got = sorted((tuple(r) for r in season.season_boards(spark, base, location).collect()), key=str)
    assert got == [("adp", DAY, 9, "A.J. Korvane", "Oak", "RB", None, None, 2.5),
                   ("projections", DAY, 9, "A.J. Korvane", "Oak", "RB", 8.0, None, None)]
    want = {"AJ Korvane": (["k1", "k2"], [(OLD, 4.0, 1.5, 1.5), (DAY, 2.5, 1.0, 1.0)]),
            "Bo Lant": ([], [(OLD, 4.0, 1.5, 1.5)])}
    for _ in range(2):  # the histories already hold these runs: storing them again changes no page
        pages = season.published_player_pages(spark, base, location).collect()
        assert {r["player"]: (r["gsis_ids"], [tuple(p) for p in r["points"]]) for r in pages} == want
        assert len(pages) == 2


def test_trend_and_picker(spark, tmp_path):
    base = captures(spark, tmp_path / "in")
    assert [tuple(r) for r in jobs.trend(spark, base, "AJ Korvane").collect()] == [("AJ Korvane", 4.0, OLD, 1.5, 1.5)]
    assert [tuple(r) for r in jobs.trend_points(spark, base, "AJ Korvane", "adp").collect()] == [(1, "AJ Korvane", OLD, 4.0)]
    assert sorted(tuple(r) for r in jobs.picker_names(spark, base).collect()) == [(1, "AJ Korvane"), (2, "Bo Lant")]


def test_every_reason_of_a_refused_page_run(spark):
    unreadable = [adp_rows(1)[0] | {"adp": "--"}]
    pages = pages_frame(spark, [(2, "adp", None, 1, board_page(adp_rows(4), drop_team_at=2)),
                                (2, "adp", None, 2, board_page(unreadable))])
    build = adp_history_from_pages(pages)
    assert sorted(r["reason"] for r in build.refused.collect()) == ["bad_adp_value", "malformed_page"]
    assert build.rows.count() == 0
