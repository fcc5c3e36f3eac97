"""The rows and pages of a task stay as many when a table grows."""

import re

from pyspark.sql import functions as F

from oddsboard import session
from oddsboard.operators.cleaning import line_values
from oddsboard.plans import jobs, market
from tests import builders
from tests.compare import physical_plan


def largest(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_lines_of_a_large_table_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_IN_TASK", 20)
    values = line_values(builders.lines(spark, [(f"P{i}", "Ints", "O 1") for i in range(2000)]))
    assert values.count() == 2000 and largest(values) < 60


def test_daily_positions_are_dealt_out_once(spark, tmp_path):
    builders.adp(spark, [(f"P{i}", "Brk", "RB", "5") for i in range(50)]).write.parquet(f"{tmp_path}/adp_rows.parquet")
    daily = jobs.daily_consensus_adp(spark, str(tmp_path))
    assert daily.count() == 50
    assert physical_plan(daily).count("Exchange hashpartitioning") == 2  # the rows, and the refused runs


def test_line_periods_are_dealt_out_once(spark, tmp_path):
    builders.lines(spark, [(f"P{i}", "Ints", "O 1") for i in range(50)]).write.parquet(f"{tmp_path}/book_lines.parquet")
    periods = market.line_movement(spark, str(tmp_path))
    assert periods.count() == 50
    lines = physical_plan(periods).split("BroadcastExchange")[0]  # the rest finds the runs
    assert re.findall(r"hashpartitioning\((.*?), \d+\), (\w+)", re.sub(r"#\d+", "", lines)) == [("player, stat", "REPARTITION_BY_COL")]
