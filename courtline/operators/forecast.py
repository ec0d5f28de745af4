"""A day's slate, per-side score forecasts from stored models, and the text reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.functions.text import fixed, pad_left, pad_right, title_label, trim_ws
from courtline.operators.links import parse_schedule_pages, schedule_rows_of, schedule_url_for
from courtline.operators.scoring import load_models, score_long
from courtline.operators.snapshot import serving_features_of, team_snapshot_of
from courtline.sources.tables import read_table

WIDTH = 60


def default_as_of_date(schedule_pages: DataFrame, season: int = 2025) -> dt.date:
    """Latest listed game date with a box-score link within ``season`` (October to June).

    Only that season's monthly pages are parsed (their URL names the season).
    """
    season_pages = schedule_pages.where(F.col("url").contains(f"_{season}_games-"))
    rows = schedule_rows_of(parse_schedule_pages(season_pages)).where(
        F.col("box_url").isNotNull()
        & (F.col("game_date") >= F.lit(f"{season - 1}-10-01").cast("date"))
        & (F.col("game_date") <= F.lit(f"{season}-06-30").cast("date"))
    )
    latest = rows.agg(F.max("game_date")).first()[0]
    return latest or dt.date(season, 3, 1)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def slate_for_date_of(schedule_pages: DataFrame, as_of_date) -> DataFrame:
    """Distinct (visitor, home) games listed for the date on that month's schedule page."""
    day = F.lit(_as_date(as_of_date).isoformat()).cast("date")
    page_url = schedule_url_for(day)
    pages = schedule_pages.where(F.col("url") == page_url)
    rows = schedule_rows_of(parse_schedule_pages(pages)).where(F.col("game_date") == day)
    return rows.groupBy("visitor", "home").agg(
        F.max(F.col("box_url").isNotNull()).alias("has_box_score")
    ).select(day.alias("game_date"), "visitor", "home", "has_box_score")


def resolve_date(spark: SparkSession, folder: str, as_of_date, season: int):
    """The given date, or the season's latest listed game date when none is given."""
    if as_of_date is None:
        return default_as_of_date(read_table(spark, folder, "schedule_pages"), season)
    return _as_date(as_of_date)


def slate_for_date(spark: SparkSession, folder: str, as_of_date=None, season: int = 2025) -> DataFrame:
    """Games scheduled on ``as_of_date`` (default: the season's latest listed game date)."""
    day = resolve_date(spark, folder, as_of_date, season)
    return slate_for_date_of(read_table(spark, folder, "schedule_pages"), day)


def _sides(slate: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each game side matched to a snapshot team by trimmed name, and the skipped games."""
    t = teams.select(trim_ws(F.col("team")).alias("team_key")).distinct()
    g = slate.select("game_date", "visitor", "home")
    flagged = (
        g.join(t.withColumn("v_hit", F.lit(True)), trim_ws(F.col("visitor")) == F.col("team_key"), "left")
        .drop("team_key")
        .join(t.withColumn("h_hit", F.lit(True)), trim_ws(F.col("home")) == F.col("team_key"), "left")
        .drop("team_key")
    )
    v_ok = F.col("v_hit").isNotNull()
    h_ok = F.col("h_hit").isNotNull()
    skipped = flagged.where(~(v_ok & h_ok)).select(
        "game_date", "visitor", "home",
        F.when(~v_ok & ~h_ok, "both").when(~v_ok, "visitor").otherwise("home").alias("missing"),
    )
    playable = flagged.where(v_ok & h_ok).select("game_date", "visitor", "home")
    sides = playable.select(
        "game_date", "visitor", "home",
        F.inline(F.array(
            F.struct(F.lit("visitor").alias("side"), trim_ws(F.col("visitor")).alias("team")),
            F.struct(F.lit("home").alias("side"), trim_ws(F.col("home")).alias("team")),
        )),
    )
    return sides, skipped


def forecast_of(slate: DataFrame, snapshot: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(predictions, skipped games) for a slate, a team snapshot and a model store."""
    sides, skipped = _sides(slate, snapshot)
    features = serving_features_of(snapshot).withColumn("team", trim_ws(F.col("team")))
    features = features.groupBy("team").agg(
        F.min_by(F.struct(*[F.col(c) for c in S.FEATURES]), F.to_json(F.struct(*S.FEATURES))).alias("f")
    ).select("team", "f.*")
    center, scale, models = load_models(store)
    cols = ["game_date", "visitor", "home", "side", "team"]
    if center is None or not models:
        empty = sides.select(*cols, F.lit(None).cast("string").alias("model"),
                             F.lit(None).cast("double").alias("predicted_score")).limit(0)
        return empty, skipped
    joined = sides.join(features, "team", "inner")
    return score_long(joined, cols, center, scale, models), skipped


def daily_forecast(spark: SparkSession, folder: str, as_of_date=None, season: int = 2025):
    day = resolve_date(spark, folder, as_of_date, season)
    slate = slate_for_date_of(read_table(spark, folder, "schedule_pages"), day).cache()
    snapshot = team_snapshot_of(read_table(spark, folder, "league_pages"), season).cache()
    return forecast_of(slate, snapshot, read_table(spark, folder, "model_store"))


def daily_score_forecast(spark: SparkSession, folder: str, as_of_date=None, season: int = 2025) -> DataFrame:
    """Per game, side and stored model, the predicted points for ``as_of_date``."""
    return daily_forecast(spark, folder, as_of_date, season)[0]


def skipped_games(spark: SparkSession, folder: str, as_of_date=None, season: int = 2025) -> DataFrame:
    """Slate games that cannot be predicted because a team is missing from the snapshot."""
    return daily_forecast(spark, folder, as_of_date, season)[1]


def predictions_long_of(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        "game_date", "visitor", "home", "side", "team", "model",
        title_label(F.col("model")).alias("model_label"), "predicted_score",
    )


def predictions_long(spark: SparkSession, folder: str, as_of_date=None, season: int = 2025) -> DataFrame:
    """A date's predictions, one per team and model, with display labels."""
    return predictions_long_of(daily_score_forecast(spark, folder, as_of_date, season))


def predictions_wide_of(predictions: DataFrame) -> DataFrame:
    """Per game and model, the visitor's and home team's predictions side by side (in-group)."""
    return predictions.groupBy("game_date", "visitor", "home", "model").agg(
        F.max(F.when(F.col("side") == "visitor", F.col("predicted_score"))).alias("visitor_score"),
        F.max(F.when(F.col("side") == "home", F.col("predicted_score"))).alias("home_score"),
    ).select(
        "game_date", F.concat_ws(" vs ", "visitor", "home").alias("matchup"), "visitor", "home", "model",
        "visitor_score", "home_score",
    )


def predictions_wide(spark: SparkSession, folder: str, as_of_date=None, season: int = 2025) -> DataFrame:
    """A date's predictions with both sides of each game on one row per model."""
    return predictions_wide_of(daily_score_forecast(spark, folder, as_of_date, season))


def center_text(text: Column, width: int = WIDTH) -> Column:
    """Centre text in ``width`` columns: left gets half the spare (rounded down)."""
    spare = F.greatest(F.lit(width) - F.length(text), F.lit(0))
    left = F.floor(spare / 2).cast("int")
    return F.concat(F.repeat(F.lit(" "), left), text, F.repeat(F.lit(" "), spare - left))


def prediction_report_of(long: DataFrame) -> DataFrame:
    """One fixed-width text block per predicted game (rows: visitor first, then home)."""
    rule = "=" * WIDTH + "\n"
    header = "Team".ljust(25) + " " + "Model".ljust(25) + " " + "Predicted Score\n"
    dashes = "-" * 25 + " " + "-" * 25 + " " + "-" * 15 + "\n"
    line = F.concat(
        pad_right(F.col("team"), 25), F.lit(" "), pad_right(F.col("model_label"), 25), F.lit(" "),
        pad_left(fixed(F.col("predicted_score"), 1), 10), F.lit("\n"),
    )
    side_order = F.when(F.col("side") == "visitor", 0).otherwise(1)
    per_game = long.select(
        "game_date", "visitor", "home", F.struct(side_order.alias("o"), F.col("model"), line.alias("l")).alias("r")
    ).groupBy("game_date", "visitor", "home").agg(F.array_sort(F.collect_list("r")).alias("rows"))
    title = center_text(F.concat(F.lit("Game: "), F.col("visitor"), F.lit(" vs "), F.col("home")))
    block = F.concat(
        F.lit(rule), title, F.lit("\n"), F.lit(rule), F.lit(header), F.lit(dashes),
        F.array_join(F.transform("rows", lambda r: r["l"]), ""), F.lit(rule),
    )
    return per_game.select("game_date", "visitor", "home", block.alias("block"))


def prediction_report(spark: SparkSession, folder: str, as_of_date=None, season: int = 2025) -> DataFrame:
    """A date's predictions rendered as one text block per game."""
    return prediction_report_of(predictions_long(spark, folder, as_of_date, season))


def report_title(as_of_date) -> str:
    return f"Score predictions for {_as_date(as_of_date).isoformat()}"


def write_prediction_message(blocks: DataFrame, as_of_date, path: str) -> bool:
    """Write one text file: a dated title line, then the blocks by visitor and home team.

    Without any block nothing is written. Returns whether there was a message.
    """
    if blocks.isEmpty():
        return False
    title = blocks.sparkSession.createDataFrame([(0, "", "", report_title(as_of_date) + "\n")], "o int, v string, h string, block string")
    body = blocks.select(F.lit(1).alias("o"), F.col("visitor").alias("v"), F.col("home").alias("h"), "block")
    # Each row ends with the writer's newline, so the block's own last newline goes.
    text = F.regexp_replace("block", "\n$", "").alias("block")
    title.unionByName(body).orderBy("o", "v", "h").select(text).coalesce(1).write.mode("overwrite").text(path)
    return True


def metrics_lines_of(metrics: DataFrame, dataset: str = "all clean rows") -> DataFrame:
    """Fixed-width metric lines: label 30, dataset 40, mae 10, mse 15, rmse 15, r2 10."""
    line = F.concat(
        pad_right(title_label(F.col("model")), 30),
        pad_right(F.lit(dataset), 40),
        pad_right(fixed(F.col("mae"), 4), 10),
        pad_right(fixed(F.col("mse"), 4), 15),
        pad_right(fixed(F.col("rmse"), 4), 15),
        pad_right(fixed(F.col("r2"), 4), 10),
    )
    return metrics.select("model", line.alias("line"))


def metrics_header() -> list[str]:
    head = "Model".ljust(30) + "Dataset".ljust(40) + "MAE".ljust(10) + "MSE".ljust(15) + "RMSE".ljust(15) + "R2".ljust(10)
    return [head, "=" * 120]


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation metrics of the stored models as fixed-width text lines."""
    from courtline.operators.scoring import stored_model_evaluation

    return metrics_lines_of(stored_model_evaluation(spark, folder))
