"""What the season summary pages said over time: versions of team averages, and team names by code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.arrow_pass import python_pass
from courtline.functions.text import trim_ws
from courtline.operators.snapshot import _PAIR_SCHEMA, ADVANCED_STATS, PER_GAME_STATS, _pair_fn, summary_pages
from courtline.sources.tables import is_success, read_table

AVERAGES = [*PER_GAME_STATS, *ADVANCED_STATS]


def season_fetches(league_pages: DataFrame) -> DataFrame:
    """Every successful fetch of a season's summary page; of several at one time, that with the greatest html."""
    year = F.regexp_extract("url", r"NBA_(\d{4})\.html$", 1)
    return league_pages.where(is_success() & (year != "")).groupBy("url", "fetched_at").agg(F.max("html").alias("html"))


def _team_rows(cells: DataFrame, stats: list[str]) -> DataFrame:
    """One row per body row of each page's table, with its trimmed team and its averages."""
    wide = cells.groupBy("url", "fetched_at", "row_number").agg(
        *[F.max(F.when(F.col("stat") == c, F.col("value"))).alias(c) for c in ["team", *stats]]
    )
    return wide.select("url", "fetched_at", trim_ws(F.col("team")).alias("team"), *[trim_ws(F.col(c)).try_cast("double").alias(c) for c in stats])


def team_snapshot_history_of(league_pages: DataFrame) -> DataFrame:
    """Each version of a team's season averages, with the time from and until which it was valid.

    A version lasts over successive fetches with equal values (nulls are equal). It ends with
    the first fetch that shows other values or lacks the team, so versions of a team never
    overlap, and those without an end are what the latest fetch shows. A fetch that lacks
    either table of averages is ignored.
    """
    both = python_pass(season_fetches(league_pages), _pair_fn, ["html"], ["url", "fetched_at"], _PAIR_SCHEMA)
    both = both.where("per_game.found and advanced.found")
    per_game = both.select("url", "fetched_at", F.inline("per_game.cells"))
    advanced = both.select("url", "fetched_at", F.inline("advanced.cells"))
    teams = _team_rows(per_game, PER_GAME_STATS).join(_team_rows(advanced, ADVANCED_STATS), ["url", "fetched_at", "team"])
    in_turn = Window.partitionBy("url").orderBy("fetched_at")
    fetches = both.select("url", "fetched_at").withColumn("before", F.lag("fetched_at").over(in_turn)).withColumn("after", F.lead("fetched_at").over(in_turn))
    of_team = Window.partitionBy("url", "team").orderBy("fetched_at")
    values = F.struct(*AVERAGES)
    goes_on = F.lag("fetched_at").over(of_team).eqNullSafe(F.col("before")) & F.col("before").isNotNull() & F.lag(values).over(of_team).eqNullSafe(values)
    rows = teams.join(fetches, ["url", "fetched_at"]).withColumn("new", F.when(goes_on, 0).otherwise(1))
    rows = rows.withColumn("version", F.sum("new").over(of_team))
    runs = rows.groupBy("url", "team", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("after", "fetched_at").alias("valid_to"), F.first(values).alias("v")
    )
    season = F.regexp_extract("url", r"NBA_(\d{4})\.html$", 1).cast("int")
    return runs.select(season.alias("season"), "team", "valid_from", "valid_to", "v.*")


def team_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of all seasons' team averages."""
    return team_snapshot_history_of(read_table(spark, folder, "league_pages"))


def averages_at(history: DataFrame, season: int, moment) -> DataFrame:
    """The team averages of a season as they stood at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("season") == season) & (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


_NAMES = T.StructType([T.StructField("names", T.ArrayType(T.StructType([
    T.StructField("place", T.IntegerType()), T.StructField("team", T.StringType()), T.StructField("name", T.StringType()),
])))])


def _names_fn(html):
    from courtline.functions.html import team_links

    return {"names": [{"place": i, "team": code, "name": name} for i, (code, name) in enumerate(team_links(html))]}


def team_directory_of(league_pages: DataFrame) -> DataFrame:
    """Season, code and name of every team on the latest copy of each season's summary page.

    If a page gives a code several names, the first counts. A code may change its name from
    season to season.
    """
    pages = python_pass(summary_pages(league_pages), _names_fn, ["html"], ["url"], _NAMES)
    year = F.regexp_extract("url", r"NBA_(\d{4})\.html$", 1).cast("int")
    season = F.concat_ws("-", (year - 1).cast("string"), year.cast("string")).alias("season")
    return pages.select(season, F.inline("names")).groupBy("season", "team").agg(F.min_by("name", "place").alias("name"))


def team_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Team names by code for every season."""
    return team_directory_of(read_table(spark, folder, "league_pages"))
