"""Model input from the recent form of the players who take part in a game, beside that of their team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.players import COUNTS, player_rows_of, total_rows_of
from courtline.operators.pregame import form_by_date

TEAM_FORM = [f"team_{c}" for c in COUNTS] + [f"opponent_team_{c}" for c in COUNTS]
ROSTER_FORM = [f"roster_{c}" for c in COUNTS] + [f"opponent_roster_{c}" for c in COUNTS]
#: The compared sets of features.
FEATURE_SETS = {"team": TEAM_FORM, "roster": ROSTER_FORM, "both": TEAM_FORM + ROSTER_FORM}


def roster_matrix_of(parsed: DataFrame) -> DataFrame:
    """Both teams' rows of every parsed game: key, season, pts and all features. Incomplete rows are left out.

    A team's form is the mean of each of its totals over earlier dates of the season. A
    roster's form is the sum of the forms of the players who play in this game, each over
    that player's own earlier games for any team. Only games with a date and two team totals
    count.
    """
    games = parsed.where(F.size("totals") == 2)
    totals = total_rows_of(games).where("season is not null")
    players = player_rows_of(games).where("season is not null")
    team = form_by_date(totals, COUNTS).toDF("season", "team", "game_date", *[f"team_{c}" for c in COUNTS])
    own = form_by_date(players.drop("team").withColumnRenamed("player_id", "team"), COUNTS).withColumnRenamed("team", "player_id")
    playing = players.where("seconds_played > 0").select("season", "game_date", "game_url", "team", "player_id")
    roster = playing.join(own, ["season", "player_id", "game_date"]).groupBy("game_url", "team").agg(*[F.sum(c).alias(f"roster_{c}") for c in COUNTS])
    keys = totals.select("game_url", "season", "game_date", "team", F.col("pts").cast("double").alias("pts"))
    sides = keys.join(team, ["season", "team", "game_date"]).join(roster, ["game_url", "team"])
    features = [f"{kind}_{c}" for kind in ("team", "roster") for c in COUNTS]
    other = sides.select("game_url", F.col("team").alias("other"), *[F.col(c).alias(f"opponent_{c}") for c in features])
    return sides.join(other, "game_url").where("team <> other").select("game_url", "team", "season", "pts", *FEATURE_SETS["both"]).dropna()
