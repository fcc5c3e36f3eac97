"""Small input tables built in tests, with the stored schemas. All names, teams and numbers
are made up for the tests."""

import datetime as dt

from oddsboard.schemas import ADP_ROWS, BOOK_LINES, PROJECTION_ROWS, ROSTER
from oddsboard.presets import SITE_STAT_ORDER

DAY = dt.date(2023, 8, 1)
AT = dt.datetime(2023, 8, 1, 12, 0, 0)


def lines(spark, rows, run_id=1, day=DAY):
    """rows: (player, tab label, label text)."""
    data = [(1000 + i, run_id, AT, AT, day, stat, i, player, label) for i, (player, stat, label) in enumerate(rows)]
    return spark.createDataFrame(data, BOOK_LINES)


def projections(spark, rows, run_id=1, day=DAY, start_id=2000):
    """rows: (player, team, position, {stat: text}); stats default to '0'."""
    data = []
    for i, (player, team, position, stats) in enumerate(rows):
        data.append((start_id + i, run_id, AT, AT, day, 1, i, player, team, position,
                     *[str(stats.get(s, "0")) for s in SITE_STAT_ORDER]))
    return spark.createDataFrame(data, PROJECTION_ROWS)


def adp(spark, rows, run_id=1, day=DAY, start_id=3000, page_no=1):
    """rows: (player, team, position, adp text)."""
    data = [(start_id + i, run_id, AT, AT, day, page_no, i, player, team, position, value)
            for i, (player, team, position, value) in enumerate(rows)]
    return spark.createDataFrame(data, ADP_ROWS)


def roster(spark, rows):
    """rows: (display_name, team_abbr, position, gsis_id)."""
    data = [(gid, name, None, None, pos, team, "ACT", None, None, None, None, None, None, None)
            for name, team, pos, gid in rows]
    return spark.createDataFrame(data, ROSTER)
