"""Box-score ingestion: pending frontier URLs -> typed team-game rows, rejects and marks.

Storage layout under one output folder (all Parquet, append-only):

* ``games/season=S/run_id=R`` - team-game rows with the fetch time they came from;
* ``rejects/run_id=R``       - pages that give no rows, with the reason;
* ``completed/run_id=R``     - URLs marked done by run R.

The run id is a fingerprint of the set of pending URLs it processes, computed with a
distributed sum of hashes. A run that crashes after writing rows but before writing
marks is retried with the same pending set, hence the same id, and its writes replace
the earlier attempt's partitions instead of adding to them. Readers also keep one row
per (game_url, team) - the latest fetch - so the game table never shows duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schema as S
from courtline.operators.extract import parse_box_pages, parsed_rejects, team_game_rows_of
from courtline.operators.frontier import frontier_state
from courtline.session import new_run_dir, path_exists
from courtline.sources.tables import latest_success, read_table

STORED_GAME_SCHEMA = T.StructType(
    list(S.GAME_SCHEMA.fields)
    + [T.StructField("fetched_at", T.TimestampType()), T.StructField("run_id", T.StringType())]
)


def completed_urls(spark: SparkSession, out: str) -> DataFrame | None:
    path = f"{out}/completed"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).select("game_url")


def pending_urls(spark: SparkSession, frontier: DataFrame, out: str) -> DataFrame:
    """Frontier URLs none of whose rows is done and that no earlier run has marked."""
    pending = frontier_state(frontier).where(~F.col("done")).select(F.col("game_url").alias("url"))
    done = completed_urls(spark, out)
    if done is not None:
        pending = pending.join(done.select(F.col("game_url").alias("url")), "url", "left_anti")
    return pending


def run_fingerprint(urls: DataFrame) -> str:
    """Order-independent id of a URL set: count and wrapped sum of 64-bit hashes."""
    r = urls.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("url").cast("decimal(38,0)")).alias("s"),
    ).first()
    return f"{r['n']}-{int(r['s'] or 0) % (1 << 64):016x}"


def read_games(spark: SparkSession, out: str) -> DataFrame:
    """The stored game table: one row per (game_url, team), the latest fetch winning."""
    stored = spark.read.schema(STORED_GAME_SCHEMA).parquet(f"{out}/games")
    best = stored.groupBy("game_url", "team").agg(
        F.max_by(F.struct(*S.GAME_COLUMNS), F.struct("fetched_at", "run_id")).alias("r")
    )
    return best.select("r.*")


def run_box_score_ingest(spark: SparkSession, box_pages: DataFrame, frontier: DataFrame, out: str) -> DataFrame:
    """Ingest every pending URL that has a usable landed page; returns this run's rows.

    Order of writes: rows, then rejects, then the completion marks. Re-running after
    a failure at any point gives the same stored result.
    """
    pending = pending_urls(spark, frontier, out)
    # Repeated fetches go before the join, so it never moves more than one body per URL.
    pages = latest_success(box_pages).join(pending, "url", "left_semi")
    parsed = parse_box_pages(pages).persist()
    try:
        run_id = run_fingerprint(parsed.select("url"))
        rows = team_game_rows_of(parsed, keep=("fetched_at",)).withColumn("run_id", F.lit(run_id))
        (
            rows.select(*[f.name for f in STORED_GAME_SCHEMA.fields])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("season", "run_id")
            .parquet(f"{out}/games")
        )
        rejects = parsed_rejects(parsed)
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/run_id={run_id}")
        parsed.select(F.col("url").alias("game_url")).withColumn("run_id", F.lit(run_id)).write.mode(
            "overwrite"
        ).parquet(f"{out}/completed/run_id={run_id}")
    finally:
        parsed.unpersist()
    stored = spark.read.schema(STORED_GAME_SCHEMA).parquet(f"{out}/games").where(F.col("run_id") == run_id)
    return stored.select(*S.GAME_COLUMNS)


def box_score_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One ingestion run over the landed tables into a fresh output folder; returns its rows."""
    out = new_run_dir(spark, "box-score-ingest")
    return run_box_score_ingest(
        spark, read_table(spark, folder, "box_pages"), read_table(spark, folder, "frontier"), out
    )
