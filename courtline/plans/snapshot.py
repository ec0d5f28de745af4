"""Snapshot refresh run: rebuild the team season averages and replace the stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.snapshot import team_snapshot_of
from courtline.sources.tables import read_table


def run_snapshot_refresh(spark: SparkSession, folder: str, out: str, season: int = 2025) -> DataFrame:
    """Replace ``{out}/team_average`` whole and write it as one headed CSV under ``{out}/team_average_csv``.

    Fails (raising) before writing anything when the season page lacks either table,
    so a broken page never replaces a good snapshot. The snapshot is one row per team,
    so writing it through a single task is bounded by the league size.
    """
    snapshot = team_snapshot_of(read_table(spark, folder, "league_pages"), season).cache()
    snapshot.write.mode("overwrite").parquet(f"{out}/team_average")
    snapshot.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/team_average_csv")
    snapshot.unpersist()
    return spark.read.parquet(f"{out}/team_average")
