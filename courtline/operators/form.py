"""Recent form: each team's average points for and against over its previous n games.

A window over all games of a team would put them into one task, and one team may hold a
large share of all rows. So the window covers a team's games of one month, together with the
last n games before that month. Those come from a small table of the last n games of each
month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.analytics import game_results_of
from courtline.operators.games import game_file_load_rows

ORDER = ["game_date", "game_url"]
MONTH = ["team", "month"]


def team_sides(results: DataFrame) -> DataFrame:
    """Both sides of every paired result: team, points for and against."""
    home = results.select("season", F.col("home_code").alias("team"), "game_url", "game_date",
                          F.col("home_pts").alias("pts_for"), F.col("away_pts").alias("pts_against"))
    away = results.select("season", F.col("away_code").alias("team"), "game_url", "game_date",
                          F.col("away_pts").alias("pts_for"), F.col("home_pts").alias("pts_against"))
    return home.unionByName(away).where(F.col("game_date").isNotNull())


def rolling_form_of(sides: DataFrame, n: int = 5) -> DataFrame:
    """Means of the previous n games per team and game, in order of date and URL.

    The first game of a team has no form, and its next ones have that of fewer than n games.
    """
    rows = sides.withColumn("month", F.trunc("game_date", "month"))
    latest_first = Window.partitionBy(*MONTH).orderBy(*[F.desc(c) for c in ORDER])
    lasts = rows.withColumn("place", F.row_number().over(latest_first)).where(F.col("place") <= n)
    # The first of a month's last games sees just the months before it.
    in_turn = Window.partitionBy("team").orderBy(*ORDER)
    before = F.collect_list(F.struct("season", *ORDER, "pts_for", "pts_against")).over(in_turn.rowsBetween(-n, -1))
    starts = lasts.withColumn("starts", ~F.lag("month").over(in_turn).eqNullSafe(F.col("month"))).withColumn("before", before)
    carried = starts.where("starts").select(*MONTH, F.inline("before")).withColumn("carried", F.lit(True))
    previous = Window.partitionBy(*MONTH).orderBy(*ORDER).rowsBetween(-n, -1)
    means = rows.withColumn("carried", F.lit(False)).unionByName(carried).select(
        "season", "team", "game_url", "game_date", F.count("*").over(previous).cast("int").alias("prior_games"),
        F.avg("pts_for").over(previous).alias("form_pts_for"), F.avg("pts_against").over(previous).alias("form_pts_against"), "carried",
    )
    return means.where("not carried").drop("carried")


def team_rolling_form(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Per team and game, mean points for and against over the team's previous n games."""
    return rolling_form_of(team_sides(game_results_of(game_file_load_rows(spark, folder))), n)
