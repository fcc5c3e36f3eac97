"""Refused runs are removed and reported whatever their number."""

import logging

from oddsboard.operators.cleaning import drop_runs, read_decimal


def test_every_refused_run_is_reported(spark, caplog):
    rows = spark.range(20_000).withColumnRenamed("id", "run_id")
    with caplog.at_level(logging.WARNING):
        kept = drop_runs(rows, rows.where("run_id < 15000"), "ADP")
    assert kept.count() == 5_000
    assert "14999" in caplog.text and "15000" not in caplog.text


def test_a_number_with_a_line_break_is_not_plain(spark):
    df = spark.createDataFrame([("17\n",), ("17",), ("17.5",)], "t string")
    assert [r[0] for r in df.select(read_decimal(df.t)).collect()] == [None, 17.0, 17.5]
