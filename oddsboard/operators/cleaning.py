"""Re-delivery removal, strict and lenient typing, and refusal of whole capture runs."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.text import is_plain_decimal, nth_token, read_decimal, stat_name
from oddsboard.presets import SITE_STAT_ORDER
from oddsboard.session import cut_lineage, deal_out

log = logging.getLogger(__name__)


def drop_redeliveries(df: DataFrame, id_col: str, cols: Iterable[str] | None = None,
                      together: Sequence[str] = ()) -> DataFrame:
    """Keep one row per id, with the id and ``cols`` (all columns when omitted).

    Rows sharing an id are exact copies, so a distinct over the id and the needed columns
    removes them. That is a hash aggregate, combined map-side before the shuffle, and it
    lets the scan read only those columns. Rows may be dealt out by ``together`` instead, columns that a later
    grouping, window or join goes by, which then needs no shuffle of its own."""
    rows = df if cols is None else df.select(id_col, *[c for c in cols if c != id_col])
    return (deal_out(rows, *together) if together else rows).distinct()


def refused_runs(df: DataFrame, bad: Column, reason: str) -> DataFrame:
    """``run_id, date, reason`` of every run holding a row where ``bad`` is true."""
    return (df.where(bad).groupBy("run_id").agg(F.max("date").alias("date"))
            .select("run_id", "date", F.lit(reason).alias("reason")))


def small_table(df: DataFrame) -> DataFrame:
    """Evaluate a result that several plans use, such as a set of refused runs, once: it is
    written to the shared folder and read back."""
    return cut_lineage(df, "shared-result")


def drop_runs(df: DataFrame, runs: DataFrame, label: str = "") -> DataFrame:
    """Remove every row of the runs listed in ``runs``; with a ``label``, each run is reported.

    Capture runs are few, so their ids go to every task and the rows stay where they are."""
    ids = runs.select("run_id").distinct()
    if label:
        refused = sorted(r[0] for r in ids.toLocalIterator())
        if refused:
            log.warning("refused %s runs: %s", label, refused)
    return df.join(F.broadcast(ids), "run_id", "left_anti").select(*df.columns)


def line_value_token(lines: DataFrame) -> DataFrame:
    """The second white-space-separated token of each line label, as text."""
    return drop_redeliveries(lines, "line_id", ["label"]).select(
        "line_id", nth_token(F.col("label"), 1).alias("token"))


def cast_lenient_lines(lines: DataFrame) -> DataFrame:
    """One row per line with its number read leniently: an unreadable token gives NULL."""
    return drop_redeliveries(lines, "line_id", ["run_id", "player", "stat", "label"]).select(
        "line_id", "run_id", "player", "stat",
        read_decimal(nth_token(F.col("label"), 1)).alias("value"))


def line_values(lines: DataFrame) -> DataFrame:
    """Typed long lines: run, date, player, lower-case stat and lenient value; a player's lines of a run lie together.

    Labels are read before the lines are dealt out, as numbers take less room than their text."""
    tokens = lines.select("line_id", "run_id", "date", "player", stat_name(F.col("stat")).alias("stat"),
                          nth_token(F.col("label"), 1).alias("_token"))
    typed = tokens.select("line_id", "run_id", "date", "player", "stat", read_decimal(F.col("_token")).alias("value"))
    return drop_redeliveries(typed, "line_id", together=["run_id", "player"])


def _any_unreadable(cols: Iterable[str]) -> Column:
    cond = None
    for c in cols:
        term = ~is_plain_decimal(F.col(c))
        cond = term if cond is None else cond | term
    return cond


def refused_projection_value_runs(projection_rows: DataFrame) -> DataFrame:
    """Runs holding a projection stat text that is not a plain decimal number."""
    return refused_runs(projection_rows, _any_unreadable(SITE_STAT_ORDER), "bad_projection_value")


def refused_adp_value_runs(adp_rows: DataFrame) -> DataFrame:
    """Runs holding an ADP text that is not a plain decimal number."""
    return refused_runs(adp_rows, _any_unreadable(["adp"]), "bad_adp_value")


def typed_projections(projection_rows: DataFrame, refused: DataFrame | None = None) -> DataFrame:
    """Projection rows of accepted runs with the eight stats as doubles (capture order kept)."""
    refused = refused_projection_value_runs(projection_rows) if refused is None else refused
    cols = ["run_id", "date", "page_no", "row_no", "player", "team", "position", *SITE_STAT_ORDER]
    rows = drop_runs(drop_redeliveries(projection_rows, "proj_row_id", cols), refused, "projection")
    return rows.select("proj_row_id", "run_id", "date", "page_no", "row_no", "player", "team", "position",
                       *[F.col(s).try_cast("double").alias(s) for s in SITE_STAT_ORDER])


def cast_strict_projections(projection_rows: DataFrame) -> DataFrame:
    """One row per projection row of accepted runs, stats as numbers; a run with an
    unreadable stat is left out whole."""
    return typed_projections(projection_rows).select(
        "proj_row_id", "run_id", "date", "player", "team", "position", *SITE_STAT_ORDER)


def typed_adp(adp_rows: DataFrame, refused: DataFrame | None = None, together: Sequence[str] = ()) -> DataFrame:
    """ADP rows of accepted runs with adp as a double (capture order kept), dealt out as :func:`drop_redeliveries` does.

    The cast gives NULL for unreadable text, as a filter on the number may run before refused runs go."""
    refused = refused_adp_value_runs(adp_rows) if refused is None else refused
    cols = ["run_id", "date", "page_no", "row_no", "player", "team", "position"]
    dealt_by = [c for c in together if c not in [*cols, "adp"]]
    typed = adp_rows.select("adp_row_id", *cols, F.col("adp").try_cast("double").alias("adp"), *dealt_by)
    return drop_runs(drop_redeliveries(typed, "adp_row_id", together=together), refused, "ADP")


def cast_strict_adp(adp_rows: DataFrame) -> DataFrame:
    """One row per ADP row of accepted runs with adp as a number; a run with an unreadable
    ADP is left out whole."""
    return typed_adp(adp_rows).select("adp_row_id", "run_id", "date", "player", "team", "position", "adp")


def stamp_date(df: DataFrame, date) -> DataFrame:
    """Give every row the run's date, read once per run (never the clock of each task)."""
    return df.withColumn("date", F.lit(date).cast("date"))


def fill_missing(df: DataFrame, cols: Iterable[str], value: float = 0.0) -> DataFrame:
    """Replace NULL in ``cols`` by ``value`` (gaps of a pivot become 0)."""
    return df.fillna(value, subset=list(cols))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping spaces and other characters."""
    return df.toDF(*[c.lower() for c in df.columns])


def union_batches(*dfs: DataFrame) -> DataFrame:
    """All rows of several captures or pages by column name, repeats kept."""
    if not dfs:
        raise ValueError("union_batches needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
