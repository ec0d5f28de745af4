"""The daily forecast run: slate, snapshot, stored models -> predictions and a text message."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.forecast import (
    forecast_of,
    prediction_report_of,
    predictions_long_of,
    slate_for_date_of,
    write_prediction_message,
)
from courtline.operators.snapshot import team_snapshot_of
from courtline.sources.tables import read_table

log = logging.getLogger(__name__)


def run_daily_forecast(spark: SparkSession, folder: str, as_of_date, out: str, season: int = 2025,
                       model_store: str | None = None) -> DataFrame:
    """Write predictions, skipped games and (when any game is predicted) the report text.

    The report is one text file: a dated title line, then one block per game in
    (visitor, home) order. With no predicted game no report is written.
    """
    slate = slate_for_date_of(read_table(spark, folder, "schedule_pages"), as_of_date)
    snapshot = team_snapshot_of(read_table(spark, folder, "league_pages"), season)
    store = spark.read.parquet(model_store) if model_store else read_table(spark, folder, "model_store")
    predictions, skipped = forecast_of(slate, snapshot, store)
    predictions = predictions.persist()
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    skipped.write.mode("overwrite").parquet(f"{out}/skipped_games")
    blocks = prediction_report_of(predictions_long_of(predictions))
    if not write_prediction_message(blocks, as_of_date, f"{out}/report"):
        log.info("no game predicted for %s; no report", as_of_date)
    predictions.unpersist()
    return spark.read.parquet(f"{out}/predictions")
