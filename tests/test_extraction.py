"""Page extraction: rows rendered into pages come back out; malformed markup hides nothing
and adds nothing. Every page, name and number here is made up for the tests."""

import datetime as dt

import pyarrow as pa
from oddsboard.presets import (ADP_CELL, BOARD_PLAYER, BOARD_POSITION, BOARD_TEAM,
                               PROJECTION_CELLS)
from oddsboard.schemas import CAPTURE_PAGES

DAY = dt.date(2026, 9, 8)
AT = dt.datetime(2026, 9, 8, 12, 0)
NOISE = ("<script>var t = '<a class=\"AnchorLink link clr-link pointer\">Ghost</a>';</script>"
         "<p>Updated<p><b>Odds may change"
         "<!-- <div class=\"sportsbook-event-accordion__wrapper expanded\"><a>Ghost Card</a></div> -->")


def _tag(selector, text, extra=""):
    tag, cls, title = selector
    attrs = f' class="{cls}"' if cls else ""
    attrs += f' title="{title}"' if title else ""
    return f"<{tag}{attrs}{extra}>{text}</{tag}>"


def board_page(rows, drop_team_at=None):
    body = []
    for i, row in enumerate(rows):
        cells = _tag(BOARD_PLAYER, row["player"], ' href="#"')
        if i != drop_team_at:
            cells += _tag(BOARD_TEAM, row["team"])
        cells += _tag(BOARD_POSITION, row["position"])
        stats = "".join(_tag(ADP_CELL, row["adp"]) if k == "adp" else _tag(PROJECTION_CELLS[k], row[k])
                        for k in row if k in PROJECTION_CELLS or k == "adp")
        stats += '<div class="jsx-5150417326 table--cell stat-ca tar sortable" title="Comp">1/2</div>'
        body.append(f"<tr><td><div>{cells}</div></td><td>{stats}</td></tr>")
    return f"<html><head>{NOISE}</head><body><table>{''.join(body)}</table></body></html>"


def pages_frame(spark, pages):
    data = [(i + 1, run_id, AT, DAY, source, stat, page_no, "http://example.test", html)
            for i, (run_id, source, stat, page_no, html) in enumerate(pages)]
    return spark.createDataFrame(data, CAPTURE_PAGES)


def adp_rows(n, offset=0):
    return [{"player": f"Player {offset + i} O&#39;Neil", "team": "Brk", "position": "RB", "adp": f"{offset + i}.5"}
            for i in range(n)]


def test_refresh_from_captured_pages(spark, data_dir):
    """The stored captures hold three runs; one has a board page without a team element."""
    import tempfile

    from oddsboard.plans.jobs import refused_capture_runs
    from oddsboard.plans.refresh import refresh_adp
    from oddsboard.sources.history import read_history
    base = f"{data_dir}/sf0.001"
    history = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    appended = refresh_adp(spark, base, history)
    assert sorted(r[0] for r in appended.select("run_id").distinct().collect()) == [2026090801, 2026090902]
    assert read_history(spark, history, "nfl_adp").count() == appended.count()
    refused = {(r["run_id"], r["history"], r["reason"]) for r in refused_capture_runs(spark, base).collect()}
    assert (2026090901, "nfl_adp", "malformed_page") in refused
