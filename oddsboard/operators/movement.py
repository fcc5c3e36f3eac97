"""How sportsbook lines and draft positions move from day to day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsboard.session import cut_lineage

PLAYER = ("player", "team", "position")


def line_periods(values: DataFrame) -> DataFrame:
    """Periods of unchanged line per player and stat, from typed lines (``run_id, date, player, stat,
    value``) of accepted runs.

    A line of 0 or NULL is no line, yet shows that the book still lists the player. The book pulled a
    line when a run has the stat but not the player; that ends the period even if the same number
    comes back. Windows hold one player's lines of one stat, at most one per run; the list of runs goes to
    every task, so lines that already lie together by player and stat stay where they are."""
    runs = values.select("stat", "run_id").distinct().select(
        "stat", "run_id", F.row_number().over(Window.partitionBy("stat").orderBy("run_id")).alias("_no"),
        F.count(F.lit(1)).over(Window.partitionBy("stat")).alias("_runs"))
    one = Window.partitionBy("player", "stat")
    in_order = one.orderBy("run_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = (values.join(F.broadcast(runs), ["stat", "run_id"])
              .withColumn("_gap", (F.col("_no") - F.lag("_no").over(in_order) > 1).cast("int"))
              .withColumn("_gaps", F.coalesce(F.sum("_gap").over(so_far), F.lit(0)))
              .withColumn("_all_gaps", F.max("_gaps").over(one)
                          + (F.max("_no").over(one) < F.col("_runs")).cast("int")))
    lines = listed.where(F.col("value") != 0)
    new = (F.col("value") != F.lag("value").over(in_order)) | (F.col("_gaps") != F.lag("_gaps").over(in_order))
    periods = (lines.withColumn("_new", new.cast("int"))
               .withColumn("_period", F.coalesce(F.sum("_new").over(so_far), F.lit(0)))
               .groupBy("player", "stat", "_period")
               .agg(F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"),
                    F.min_by("date", "run_id").alias("first_date"), F.max_by("date", "run_id").alias("last_date"),
                    F.max("value").alias("line"), F.count(F.lit(1)).alias("runs"),
                    F.max("_gaps").alias("_gaps"), F.max("_all_gaps").alias("_all_gaps")))
    by_period = one.orderBy("_period")
    gaps_then = F.coalesce(F.lead("_gaps").over(by_period), F.col("_all_gaps"))
    return periods.select(
        "player", "stat", "first_run_id", "last_run_id", "first_date", "last_date", "line", "runs",
        (F.col("line") - F.lag("line").over(by_period)).alias("change"),
        F.when(gaps_then > F.col("_gaps"), "pulled")
        .when(F.lead("line").over(by_period).isNotNull(), "moved").otherwise("open").alias("ended"))


def _day(column: str = "date"):
    return F.datediff(F.col(column), F.lit(dt.date(1970, 1, 1)))


def lead_lag(points: DataFrame, adp: DataFrame, max_lag: int = 14) -> DataFrame:
    """Correlation, per position and lag, between daily changes of projected points (``points``) and
    changes of average draft position (``adp``) ``lag_days`` later.

    Both inputs hold player, team, position, date and their value; several values of a day are
    averaged. The lags are frames of one window over a player's days, so all of them share one
    shuffle. Changes are rounded to nine decimals, which keeps rounding noise from passing for
    movement; fewer than two pairs, or changes that are all equal, give a NULL correlation."""
    none = F.lit(None).cast("double")
    daily = (points.select(*PLAYER, "date", "points", none.alias("adp"))
             .unionByName(adp.select(*PLAYER, "date", none.alias("points"), "adp"))
             .groupBy(*PLAYER, "date").agg(F.avg("points").alias("points"), F.avg("adp").alias("adp"))
             .withColumn("_day", _day()))
    days = Window.partitionBy(*PLAYER).orderBy("_day")
    before = days.rangeBetween(-1, -1)
    changes = daily.select("*", *[F.round(F.col(c) - F.max(c).over(before), 9).alias(f"_{c}") for c in ("points", "adp")])
    lags = range(-max_lag, max_lag + 1)
    # A change at a lag belongs to a day with a points change, which a row must exist for.
    later = changes.select("position", "points", F.col("_points").alias("x"),
                           F.array(*[F.max("_adp").over(days.rangeBetween(n, n)) for n in lags]).alias("_later"))
    pairs = later.where(F.col("points").isNotNull()).select(
        "position", "x", F.posexplode("_later").alias("_at", "y"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    stats = pairs.groupBy("position", "_at").agg(
        F.count(x).alias("pairs"), F.covar_pop(x, y).alias("_xy"), F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"), ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_vary"))
    return stats.select("position", (F.col("_at") - max_lag).cast("int").alias("lag_days"), "pairs",
                        F.when(F.col("_vary"), F.col("_xy") / (F.col("_sx") * F.col("_sy"))).alias("correlation"))


def daily_positions(adp: DataFrame) -> DataFrame:
    """The mean draft position of every player and day; a player's days lie together."""
    return adp.select(*PLAYER, "date", "adp").repartition(*PLAYER).groupBy(*PLAYER, "date").agg(F.avg("adp").alias("adp"))


def forecast_positions(adp: DataFrame, origin: dt.date, horizon: int = 7) -> DataFrame:
    """Each player's average draft position ``horizon`` days after ``origin``, from rows up to it.

    One linear model for all players predicts the change over the horizon from how far the last value
    lies from the player's means of the last week, the last month and all time: a value off its own
    mean tends to come back. It learns from every past day whose outcome was known by ``origin``; with
    no such day the last value is the forecast. ``actual_adp`` is the later value where there is one."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    daily = daily_positions(adp).withColumn("_day", _day())
    target = origin + dt.timedelta(days=horizon)
    days = Window.partitionBy(*PLAYER).orderBy("_day")
    means = {"_week": days.rangeBetween(-6, 0), "_month": days.rangeBetween(-27, 0),
             "_ever": days.rangeBetween(Window.unboundedPreceding, 0)}
    past = daily.where(F.col("date") <= F.lit(origin)).select(
        "*", *[(F.avg("adp").over(w) - F.col("adp")).alias(c) for c, w in means.items()],
        (F.max("adp").over(days.rangeBetween(horizon, horizon)) - F.col("adp")).alias("_change"),
        F.max("date").over(Window.partitionBy(*PLAYER)).alias("_last"))
    # The fit reads these rows several times: once to see whether there are any, twice to learn.
    past = cut_lineage(past.where(F.col("_change").isNotNull() | (F.col("date") == F.col("_last"))), "past-days")
    features = VectorAssembler(inputCols=list(means), outputCol="_features")
    known = past.where(F.col("_change").isNotNull())
    change = F.lit(0.0)
    if known.take(1):
        fit = LinearRegression(featuresCol="_features", labelCol="_change", regParam=1e-6, solver="normal").fit(
            features.transform(known))
        change = F.lit(float(fit.intercept))
        for c, weight in zip(means, fit.coefficients):
            change = change + F.col(c) * F.lit(float(weight))
    last = past.where(F.col("date") == F.col("_last")).select(
        *PLAYER, F.col("adp").alias("last_adp"), F.greatest(F.lit(1.0), F.col("adp") + change).alias("forecast_adp"))
    actual = daily.where(F.col("date") == F.lit(target)).select(
        *[F.col(c).alias(f"_k_{c}") for c in PLAYER], F.col("adp").alias("actual_adp"))
    same = F.lit(True)
    for c in PLAYER:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return last.join(actual, same, "left").select(
        F.lit(origin).alias("origin"), F.lit(target).alias("target_date"), *PLAYER,
        "last_adp", "actual_adp", "forecast_adp")
