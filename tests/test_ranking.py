"""Ranks of nearly distinct values against ranks counted directly, and the tasks that they take. Rows are made up for the tests."""

import random

import pytest

from oddsboard.operators.cleaning import typed_adp
from oddsboard.operators.ranking import average_rank, ordinal_within, with_block
from oddsboard.operators.views import top_k_by_group
from tests import builders
from tests.compare import plan


@pytest.fixture(scope="module")
def scores(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice(["RB", "RB", "RB", "WR", None]), pick.choice([pick.gauss(100, 40), 7.0, None])) for i in range(2000)]
    return rows, spark.createDataFrame(rows, "i int, position string, score double")


@pytest.mark.parametrize("descending", [False, True])
def test_average_ranks_in_ranges(scores, descending):
    rows, df = scores
    want = {}
    for i, position, score in rows:
        others = [s for _, p, s in rows if p == position and s is not None]
        ahead = sum((s > score) if descending else (s < score) for s in others) if score is not None else 0
        want[i] = None if None in (position, score) else ahead + (others.count(score) + 1) / 2
    got = average_rank(df, ["position"], "score", "rank", descending)
    assert {r.i: r["rank"] for r in got.collect()} == want
    # Only the totals of the ranges meet in a window over a whole position.
    plan = got._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_range" in line for line in windows)


def test_first_of_each_group(scores):
    rows, df = scores
    want = {i for i, p, s in rows if s is not None and sum(q == p and t is not None and t > s for _, q, t in rows) < 5}
    top = top_k_by_group(df, "position", "score", 5)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "rank(score" in plan and "5, Partial" in plan  # cut down before the shuffle
    assert {r.i for r in top.collect()} == want


def test_no_rows(spark):
    df = spark.createDataFrame([], "position string, score double")
    assert average_rank(df, ["position"], "score", "rank").count() == 0


def test_rows_are_numbered_across_blocks_of_pages(spark):
    pages = [0, 1, 63, 64, 65, 200, 5000]
    df = spark.createDataFrame([(run, page, row) for run in (1, 2) for page in pages for row in range(3)], "run_id long, page_no int, row_no int")
    got = ordinal_within(df, ["run_id"], "page_no", ["row_no"], "index").collect()
    want = {(run, page, row): 3 * i + row for run in (1, 2) for i, page in enumerate(pages) for row in range(3)}
    assert {tuple(r)[:3]: r["index"] for r in got} == want and len(got) == len(want)


def test_adp_rows_are_dealt_out_once_to_be_numbered(spark):
    rows = builders.adp(spark, [("A", "T", "RB", "1.5")])
    typed = typed_adp(with_block(rows, "page_no"), rows.limit(0), ["run_id", "_block"])
    kept = []
    ordinal_within(typed, ["run_id"], "page_no", ["row_no"], "index", lambda df, name: kept.append(df) or df)
    assert plan(kept[0]).count("Exchange hashpartitioning(run_id") == 1
