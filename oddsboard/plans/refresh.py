"""Capture-run refresh jobs: captured pages in, history rows appended.

Run one from the command line::

    python -m oddsboard.plans.refresh adp --pages DIR --history DIR
    python -m oddsboard.plans.refresh projections --pages DIR --history DIR
    python -m oddsboard.plans.refresh histories --pages DIR --history DIR --mode merge

``--pages`` is a folder holding ``capture_pages.parquet`` (for ``histories``: the extracted
row tables ``book_lines``, ``projection_rows`` and ``adp_rows``); ``--history`` is the folder
that holds (or will hold) the ``nfl_adp`` and ``nfl_projections`` tables. ``--mode`` chooses
append, replace (the dates written) or merge (by run). Refused runs are appended, with their
reason, to the ``refused_runs`` table beside the histories.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsboard.functions.text import is_plain_decimal, read_decimal, stat_name
from oddsboard.operators.cleaning import drop_runs, refused_runs, small_table
from oddsboard.operators.extraction import even_adp_rows, even_projection_rows, extract_line_cards
from oddsboard.operators.ranking import ordinal_within, with_run_ranks
from oddsboard.plans.histories import Build, projection_history_from
from oddsboard.presets import ADP_HISTORY, PROJECTION_HISTORY, SITE_STAT_ORDER
from oddsboard.schemas import ADP_HISTORY_COLUMNS
from oddsboard.sources.history import append_snapshot
from oddsboard.sources.tables import read_table

log = logging.getLogger(__name__)


def trim_white_space(c):
    """Remove leading and trailing Unicode white space (U+00A0 included)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def adp_history_from_pages(pages: DataFrame) -> Build:
    """Ranked ADP snapshots of the captured ADP pages: runs with an uneven page or an
    unreadable ADP (after trimming) give no rows; the rest are numbered by page and row."""
    rows, uneven = even_adp_rows(pages, any_build=True)
    rows = rows.withColumn("adp_text", trim_white_space(F.col("adp_text")))
    bad_value = refused_runs(rows, ~is_plain_decimal(F.col("adp_text")), "bad_adp_value")
    refused = small_table(bad_value.unionByName(uneven))

    def history() -> DataFrame:
        typed = drop_runs(rows, refused, "ADP").withColumn("adp", F.col("adp_text").try_cast("double"))
        numbered = ordinal_within(typed, ["run_id"], "page_no", ["row_no", "page_id"], "index")
        return with_run_ranks(numbered, "adp").select(*ADP_HISTORY_COLUMNS)

    return Build(history, refused.select("run_id", F.lit(ADP_HISTORY).alias("history"), "reason", "date"))


def projection_history_from_pages(pages: DataFrame) -> Build:
    """Blended, scored projection snapshots of the captured line and projection pages."""
    cards = extract_line_cards(pages)
    values = cards.select("run_id", "date", "player", stat_name(F.col("stat")).alias("stat"),
                          read_decimal(F.col("value_text")).alias("value"))
    rows, uneven = even_projection_rows(pages, any_build=True)
    rows = rows.select("page_id", "row_no", "run_id", "date", "player", "team", "position",
                       *[trim_white_space(F.col(s)).alias(s) for s in SITE_STAT_ORDER])
    bad = None
    for s in SITE_STAT_ORDER:
        term = ~is_plain_decimal(F.col(s))
        bad = term if bad is None else bad | term
    refused = refused_runs(rows, bad, "bad_projection_value").unionByName(uneven)
    typed = rows.select("run_id", "date", "player", "team", "position",
                        *[read_decimal(F.col(s)).alias(s) for s in SITE_STAT_ORDER])
    return projection_history_from(values, typed, refused)


def _report(build: Build, history_location: str) -> None:
    refused = build.refused
    if refused.take(1):
        refused.write.mode("append").parquet(f"{history_location.rstrip('/')}/refused_runs")


def refresh_adp(spark: SparkSession, pages_location: str, history_location: str) -> DataFrame:
    """Extract, rank and append the ADP snapshots of the captured pages; returns the rows."""
    build = adp_history_from_pages(read_table(spark, pages_location, "capture_pages", strict=True))
    _report(build, history_location)
    return append_snapshot(build.rows, history_location, ADP_HISTORY)


def refresh_projections(spark: SparkSession, pages_location: str, history_location: str) -> DataFrame:
    """Extract, blend, score and append the projection snapshots of the captured pages."""
    build = projection_history_from_pages(read_table(spark, pages_location, "capture_pages", strict=True))
    _report(build, history_location)
    return append_snapshot(build.rows, history_location, PROJECTION_HISTORY)


def write_histories(spark: SparkSession, tables_location: str, history_location: str,
                    mode: str = "append", histories=(PROJECTION_HISTORY, ADP_HISTORY)) -> dict:
    """Build the chosen histories from the extracted row tables, write them partitioned by date in
    the chosen mode, and record refused runs; returns the written rows per history."""
    from oddsboard.plans.histories import build_adp_history, build_projection_history
    from oddsboard.sources.history import merge_snapshot_runs, replace_snapshot_dates
    writers = {"append": append_snapshot, "replace": replace_snapshot_dates, "merge": merge_snapshot_runs}
    if mode not in writers:
        raise ValueError(f"mode must be one of {sorted(writers)}")
    sources = {PROJECTION_HISTORY: (build_projection_history, ["book_lines", "projection_rows"]),
               ADP_HISTORY: (build_adp_history, ["adp_rows"])}
    written = {}
    for name in histories:
        build_history, tables = sources[name]
        build = build_history(*[read_table(spark, tables_location, t, strict=True) for t in tables])
        _report(build, history_location)
        written[name] = writers[mode](build.rows, history_location, name)
    return written


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("which", choices=["adp", "projections", "histories"])
    parser.add_argument("--pages", required=True, help="folder holding the captured pages or row tables")
    parser.add_argument("--history", required=True, help="folder of the history tables")
    parser.add_argument("--mode", default="append", choices=["append", "replace", "merge"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"refresh-{args.which}").getOrCreate()
    if args.which == "histories":
        for name, rows in write_histories(spark, args.pages, args.history, args.mode).items():
            log.warning("%s: wrote %d rows", name, rows.count())
        return
    job = refresh_adp if args.which == "adp" else refresh_projections
    rows = job(spark, args.pages, args.history)
    log.warning("appended %d rows", rows.count())


if __name__ == "__main__":
    main()
