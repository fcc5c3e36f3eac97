"""Linking players across sources that spell their names differently."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsboard.functions.text import upper_team
from oddsboard.operators.cleaning import small_table

SITE_KEYS = ("player", "team", "position")

# Generational suffixes that sources add or drop.
SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "v")


def _without_accents(name: Column) -> Column:
    """``name`` decomposed, without its combining marks. Spark has no function for this."""
    @F.pandas_udf("string")
    def bare(names: pd.Series) -> pd.Series:
        from unicodedata import category, normalize
        return names.map(lambda s: None if s is None else
                         "".join(c for c in normalize("NFD", s) if category(c)[0] != "M"))

    return bare(name)


def name_key(name: Column) -> Column:
    """What spellings of one name share: no accents, periods, apostrophes or last-word suffix, lower
    case, single spaces. NULL when nothing is left, so that such a name links to nothing."""
    plain = F.translate(F.lower(_without_accents(name)), ".'’", "")
    words = F.regexp_replace(F.regexp_replace(plain, r"(?U)\s+", " "), "^ | $", "")
    return F.nullif(F.regexp_replace(words, f" ({'|'.join(SUFFIXES)})$", ""), F.lit(""))


def keyed_names(rows: DataFrame, col: str = "player") -> DataFrame:
    """The distinct names of ``rows`` as ``name`` with their ``name_key``; each name is read once."""
    return rows.select(F.col(col).alias("name")).distinct().withColumn("name_key", name_key(F.col("name")))


def link_players(site_players: DataFrame, book_lines: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per distinct player, team and position of ``site_players`` with the sportsbook's
    spellings of the name and the roster id.

    Roster rows of the same name key are narrowed to those of the player's position, then to those of
    the team, each time only if some remain. That order makes the best (position, team) match win, so
    the rows are counted per match class and the best class is kept. ``gsis_id`` is NULL unless
    exactly one row remains; ``candidates`` tells how many do."""
    players = site_players.select(*SITE_KEYS).distinct()
    keys = keyed_names(players)
    players = players.join(keys, F.col("player").eqNullSafe(F.col("name")), "left").drop("name")
    spellings = (keyed_names(book_lines).where(F.col("name_key").isNotNull()).groupBy("name_key")
                 .agg(F.sort_array(F.collect_set("name")).alias("book_names")))
    known = roster.select("gsis_id", "team_abbr", F.col("position").alias("_pos"), "display_name")
    known = known.join(keyed_names(roster, "display_name"), F.col("display_name") == F.col("name"))
    team = F.nullif(upper_team(F.col("team")), F.lit("FA"))
    best = (players.join(known.select("name_key", "gsis_id", "team_abbr", "_pos"), "name_key")
            .withColumn("_match", F.struct(F.col("_pos").eqNullSafe(F.col("position")).alias("position"),
                                           F.col("team_abbr").eqNullSafe(team).alias("team")))
            .groupBy("name_key", *SITE_KEYS, "_match")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("gsis_id").alias("_id"))
            .groupBy("name_key", *SITE_KEYS).agg(F.max(F.struct("_match", "_n", "_id")).alias("_best"))
            .select(*[F.col(c).alias(f"_k_{c}") for c in SITE_KEYS], "_best"))
    same = F.lit(True)
    for c in SITE_KEYS:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    return players.join(spellings, "name_key", "left").join(best, same, "left").select(
        *SITE_KEYS, F.coalesce("book_names", F.array().cast("array<string>")).alias("book_names"),
        F.when(F.col("_best._n") == 1, F.col("_best._id")).alias("gsis_id"),
        F.coalesce(F.col("_best._n"), F.lit(0)).alias("candidates"))


def _shortened(name: Column) -> Column:
    """``name`` itself and ``name`` without each of its characters in turn."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, without).otherwise(F.array().cast("array<string>"))))


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether ``a`` becomes ``b`` by inserting, dropping or replacing one character, or by exchanging two neighbours."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b)
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def link_typed_names(names: DataFrame, roster: DataFrame, typed: str = "typed") -> DataFrame:
    """``names`` with ``candidates`` and ``gsis_id``: the roster rows that a typed name can mean, and the id if
    it is one row only.

    A name means the roster rows with this name key. If there are none, it means those whose key is one
    typing error away: a character too many, missing or wrong, or two exchanged. Such names agree once a
    character is left out of either, so only names that share a shortened form are compared, never all
    pairs. ``typed`` is compared as it is; NULL and names that nothing is close to have 0 candidates."""
    known = roster.select("gsis_id", F.col("display_name")).join(keyed_names(roster, "display_name"), F.col("display_name") == F.col("name"))
    known = small_table(known.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.count("*").alias("_n"), F.min("gsis_id").alias("_id")))
    wanted = names.select(F.col(typed).alias("_typed")).where(F.col(typed).isNotNull()).distinct()
    exact = wanted.join(known, F.col("_typed") == F.col("name_key")).select("_typed", "_n", "_id")
    open_ = wanted.join(known, F.col("_typed") == F.col("name_key"), "left_anti")
    forms = known.select("*", F.explode(_shortened(F.col("name_key"))).alias("_form"))
    close = (open_.select("_typed", F.explode(_shortened(F.col("_typed"))).alias("_form")).join(forms, "_form")
             .select("_typed", "name_key", "_n", "_id").distinct().where(one_edit_apart(F.col("name_key"), F.col("_typed")))
             .groupBy("_typed").agg(F.sum("_n").alias("_n"), F.min("_id").alias("_id")))
    found = exact.unionByName(close)
    return names.join(found, F.col(typed) == F.col("_typed"), "left").select(
        *[F.col(f"`{c}`") for c in names.columns], F.coalesce("_n", F.lit(0)).alias("candidates"), F.when(F.col("_n") == 1, F.col("_id")).alias("gsis_id"))
