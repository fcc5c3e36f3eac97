"""The player directory against a direct first-row computation on the collected summary."""

from oddsboard.plans import jobs
from oddsboard.plans.histories import player_directory


def _key(row, order):
    # ascending with NULLs first: (False, None) sorts before (True, value)
    return tuple((row[c] is not None, row[c]) if row[c] is not None else (False, 0) for c in order)


def test_first_row_per_id(spark, data_dir):
    summary = jobs.summary(spark, f"{data_dir}/odd")
    rows = summary.collect()
    cols = summary.columns
    order = ["date", "run_id", "index"] + [c for c in cols if c not in ("date", "run_id", "index", "gsis_id")]
    first = {}
    for r in rows:
        if r["gsis_id"] not in first or _key(r, order) < _key(first[r["gsis_id"]], order):
            first[r["gsis_id"]] = r
    got = {r["gsis_id"]: tuple(r) for r in player_directory(summary).collect()}
    assert got == {k: tuple(v) for k, v in first.items()}


def test_lookup_follows_the_picker(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    first = jobs.picker_names(spark, base).orderBy("choice_no").first()["player"]
    directory = player_directory(jobs.summary(spark, base))
    want = sorted((r["gsis_id"] or "") for r in directory.where(directory.player == first).collect())
    assert sorted((r["gsis_id"] or "") for r in jobs.player_id_lookup(spark, base).collect()) == want
    assert jobs.player_id_lookup(spark, base, "Nobody At All").count() == 0
