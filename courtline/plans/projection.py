"""Final season records: results so far, and forecasts of all games still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.text import trim_ws
from courtline.operators.analytics import game_results
from courtline.operators.links import schedule_rows
from courtline.operators.scoring import predict_scores_of
from courtline.operators.seasons import team_directory
from courtline.operators.snapshot import serving_features_of, team_snapshot_refresh
from courtline.session import new_run_dir
from courtline.sources.tables import read_table


def records_of(results: DataFrame, names: DataFrame) -> DataFrame:
    """Wins and losses per team name; ``names`` gives each code's name. A tie is neither."""
    home = results.select(F.col("home_code").alias("code"), F.signum("margin").alias("won"))
    away = results.select(F.col("away_code").alias("code"), (-F.signum("margin")).alias("won"))
    named = home.unionByName(away).groupBy("code").agg(F.count_if(F.col("won") > 0).alias("wins"), F.count_if(F.col("won") < 0).alias("losses"))
    return named.join(names.select(F.col("team").alias("code"), F.col("name").alias("team")), "code").groupBy("team").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))


def games_to_come(schedule: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct listed games between two dates, with trimmed team names."""
    listed = schedule.where(F.col("game_date").between(F.lit(first), F.lit(last)))
    return listed.select("game_date", trim_ws(F.col("visitor")).alias("visitor"), trim_ws(F.col("home")).alias("home")).distinct()


def open_games_of(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Games that cannot be forecast because ``teams`` lacks one of the two, a row per missing team."""
    sides = games.select("*", F.explode(F.array("visitor", "home")).alias("missing_team"))
    known = teams.select(F.col("team").alias("missing_team"))
    return sides.join(known, "missing_team", "left_anti").select(*games.columns, "missing_team").distinct()


def season_projection_of(records: DataFrame, games: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per team and model in ``scores``: its record so far, the games to come by forecast, and the final share of wins.

    The side with the higher score wins. A game stays open if the opponent has no score, or an
    equal one.
    """
    sides = games.select(F.inline(F.array(
        F.struct(F.col("visitor").alias("team"), F.col("home").alias("opponent")), F.struct(F.col("home").alias("team"), F.col("visitor").alias("opponent"))
    )))
    met = sides.groupBy("team", "opponent").agg(F.count("*").alias("n"))
    other = scores.select(F.col("team").alias("opponent"), "model", F.col("predicted_score").alias("against"))
    ahead = F.coalesce(F.signum(F.col("predicted_score") - F.col("against")), F.lit(0.0))
    forecast = scores.join(met, "team").join(other, ["opponent", "model"], "left").groupBy("team", "model").agg(
        F.sum("n").alias("to_come"), F.sum(F.when(ahead > 0, F.col("n"))).alias("projected_wins"), F.sum(F.when(ahead < 0, F.col("n"))).alias("projected_losses")
    )
    counts = ["wins", "losses", "to_come", "projected_wins", "projected_losses"]
    rows = scores.select("team", "model").join(records, "team", "left").join(forecast, ["team", "model"], "left").na.fill(0, counts)
    won, lost = F.col("wins") + F.col("projected_wins"), F.col("losses") + F.col("projected_losses")
    open_games = F.col("to_come") - F.col("projected_wins") - F.col("projected_losses")
    return rows.select("team", "model", *counts, open_games.alias("open_games"), (won / F.nullif(won + lost, F.lit(0))).alias("final_win_pct"))


def season_projection(spark: SparkSession, folder: str, as_of_date: str = "2026-04-13") -> DataFrame:
    """Every team's projected record of the season that ``as_of_date`` belongs to, per stored model.

    Writes the projection and the games that a missing team leaves open to a fresh run folder.
    """
    day = dt.date.fromisoformat(str(as_of_date))
    season = day.year + (day.month >= 10)
    label = f"{season - 1}-{season}"
    out = new_run_dir(spark, "season-projection")
    played = game_results(spark, folder).where((F.col("season") == label) & (F.col("game_date") < F.lit(day)))
    records = records_of(played, team_directory(spark, folder).where(F.col("season") == label))
    games = games_to_come(schedule_rows(spark, folder), day, dt.date(season, 6, 30))
    snapshot = team_snapshot_refresh(spark, folder, season)
    open_games_of(games, snapshot).write.mode("overwrite").parquet(f"{out}/open_games")
    scores = predict_scores_of(serving_features_of(snapshot), read_table(spark, folder, "model_store"))
    rows = season_projection_of(records, games, scores)
    columns = [c for c in rows.columns if c not in ("team", "model")]
    rows.select(F.lit(season).alias("season"), "team", "model", *columns).write.mode("overwrite").parquet(f"{out}/projection")
    return spark.read.parquet(f"{out}/projection")
