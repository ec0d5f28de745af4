"""Team strength: average margins adjusted for the strength of the opponents.

A team's rating is its average margin plus the mean rating of its opponents. Written for all
teams at once, this is a sparse linear system whose matrix is that of the graph of games.
Conjugate gradients solve it: a round needs one join of the pairs of teams with the current
direction and two sums per season. The games themselves are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.analytics import game_results
from courtline.session import checkpointed

#: A season is solved once its error in the equations falls below this share of the margins.
TOLERANCE = 1e-12


def team_pairs(results: DataFrame) -> DataFrame:
    """Per season, team and opponent: their games and the team's total margin in them."""
    games = results.where("season is not null and margin is not null")
    home = games.select("season", F.col("home_code").alias("team"), F.col("away_code").alias("opponent"), "margin")
    away = games.select("season", F.col("away_code").alias("team"), F.col("home_code").alias("opponent"), -F.col("margin").alias("margin"))
    return home.unionByName(away.toDF(*home.columns)).groupBy("season", "team", "opponent").agg(
        F.count("*").alias("games"), F.sum("margin").cast("double").alias("margin")
    )


def team_strength_ratings_of(results: DataFrame) -> DataFrame:
    """Per season and team: games, avg_margin, schedule (the opponents' mean rating) and rating.

    The search starts at zero and only ever adds margins, which cancel out among teams that
    are linked by games. So the ratings of each such group have a mean of 0, as they should,
    without the groups being known.
    """
    pairs = checkpointed(team_pairs(results))
    teams = pairs.groupBy("season", "team").agg(F.sum("games").alias("games"), F.sum("margin").alias("margin"))
    state = checkpointed(teams.select("*", F.lit(0.0).alias("x"), F.col("margin").alias("r"), F.col("margin").alias("p")))
    rounds = state.groupBy("season").count().agg(F.max("count")).first()[0] or 0
    links = pairs.select("season", "team", "opponent", F.col("games").alias("met"))
    # Exact arithmetic would need at most as many rounds as a season has teams.
    for _ in range(2 * rounds):
        toward = state.select("season", F.col("team").alias("opponent"), F.col("p").alias("q"))
        pull = links.join(toward, ["season", "opponent"]).groupBy("season", "team").agg(F.sum(F.col("met") * F.col("q")).alias("pull"))
        moved = state.join(pull, ["season", "team"]).withColumn("a", F.col("games") * F.col("p") - F.col("pull"))
        sums = moved.groupBy("season").agg(
            F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("r") * F.col("a")).alias("ra"), F.sum(F.col("a") * F.col("a")).alias("aa"),
            F.sum(F.col("p") * F.col("a")).alias("pa"), F.sum(F.col("margin") * F.col("margin")).alias("mm"),
        )
        going = (F.col("rr") > TOLERANCE**2 * F.col("mm")) & (F.col("pa") > 0)
        step = F.when(going, F.col("rr") / F.col("pa")).otherwise(0.0)
        turn = F.when(going, F.greatest(F.col("rr") - 2 * F.col("step") * F.col("ra") + F.col("step") ** 2 * F.col("aa"), F.lit(0.0)) / F.col("rr"))
        sums = sums.withColumn("step", step).select("season", "step", F.coalesce(turn, F.lit(0.0)).alias("turn"))
        rest = F.col("r") - F.col("step") * F.col("a")
        state = checkpointed(moved.join(sums, "season").select(
            "season", "team", "games", "margin", (F.col("x") + F.col("step") * F.col("p")).alias("x"), rest.alias("r"),
            (rest + F.col("turn") * F.col("p")).alias("p"), "step",
        ))
        if not state.where("step <> 0").head(1):
            break
        state = state.drop("step")
    average = F.col("margin") / F.col("games")
    return state.select("season", "team", "games", average.alias("avg_margin"), (F.col("x") - average).alias("schedule"), F.col("x").alias("rating"))


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's rating per season, from the results of all loaded games."""
    return team_strength_ratings_of(game_results(spark, folder))
