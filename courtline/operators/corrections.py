"""Stats that the site changed after a game page was first fetched, and the stored rows they concern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.extract import parse_box_pages, team_game_rows_of
from courtline.operators.players import COUNTS, parse_fetches, player_box_rows_of, player_rows_of, total_rows_of
from courtline.session import checkpointed
from courtline.sources.tables import is_success, latest_success

#: What identifies a value over all fetches of its page. Team totals have the player_id ''.
VALUE = ["game_url", "team", "player_id", "stat"]


def repeated_fetches(pages: DataFrame) -> DataFrame:
    """The successful fetches of pages that were fetched at several times.

    Of several fetches at one time, that with the greatest html counts.
    """
    usable = pages.where(is_success())
    several = usable.groupBy("url").agg((F.min("fetched_at") < F.max("fetched_at")).alias("several")).where("several").select("url")
    return usable.join(several, "url", "left_semi").groupBy("url", "fetched_at").agg(F.max("html").alias("html"))


def _values(rows: DataFrame, stats: list[str]) -> DataFrame:
    """One row per value that is not null."""
    cells = F.array(*[F.struct(F.lit(c).alias("stat"), F.col(c).alias("value")) for c in stats])
    return rows.select("game_url", "fetched_at", "team", "player_id", F.inline(cells)).where("value is not null")


def stat_corrections_of(pages: DataFrame) -> DataFrame:
    """One row per value that differs from the fetch before: its key, corrected_at, old_value and new_value.

    A player or team that a fetch lacks has null stats there. Every value is set against the
    next fetch by its own key, so pages fetched very often do not gather in one task.
    """
    parsed = checkpointed(parse_fetches(repeated_fetches(pages), "fetched_at"))
    in_turn = Window.partitionBy("url").orderBy("fetched_at")
    turns = parsed.select(F.col("url").alias("game_url"), "fetched_at", F.lag("fetched_at").over(in_turn).isNull().alias("first"), F.lead("fetched_at").over(in_turn).alias("next"))
    players = _values(player_rows_of(parsed, "fetched_at"), ["seconds_played", *COUNTS])
    totals = _values(total_rows_of(parsed, "fetched_at").withColumn("player_id", F.lit("")), COUNTS)
    nothing = F.lit(None).cast("int")
    here = F.struct(F.when(~F.col("first"), F.col("fetched_at")).alias("corrected_at"), nothing.alias("old"), F.col("value").alias("new"))
    later = F.struct(F.col("next").alias("corrected_at"), F.col("value").alias("old"), nothing.alias("new"))
    sides = players.unionByName(totals).join(turns, ["game_url", "fetched_at"]).select(*VALUE, F.inline(F.array(here, later)))
    pairs = sides.where("corrected_at is not null").groupBy(*VALUE, "corrected_at").agg(F.max("old").alias("old_value"), F.max("new").alias("new_value"))
    return pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def replace_games(stored: DataFrame, fresh: DataFrame, games: DataFrame) -> DataFrame:
    """Stored rows, with those of ``games`` (column game_url) replaced by their fresh rows."""
    kept = stored.join(games, "game_url", "left_anti")
    return kept.unionByName(fresh.join(games, "game_url", "left_semi").select(*stored.columns))


def mend_stored_games(pages: DataFrame, store: str, out: str) -> DataFrame:
    """Find all corrections and replace the stored rows of the games concerned.

    ``store`` holds the tables ``team_rows`` and ``player_rows``. Their next version is
    written to ``out``, beside the table ``corrections``, which is returned. A run that fails
    thus leaves the stored tables whole.
    """
    spark = pages.sparkSession
    stat_corrections_of(pages).write.mode("overwrite").parquet(f"{out}/corrections")
    corrections = spark.read.parquet(f"{out}/corrections")
    games = corrections.select("game_url").distinct()
    concerned = pages.join(games.withColumnRenamed("game_url", "url"), "url", "left_semi")
    fresh = {"team_rows": team_game_rows_of(parse_box_pages(latest_success(concerned))), "player_rows": player_box_rows_of(concerned)}
    for table, rows in fresh.items():
        replace_games(spark.read.parquet(f"{store}/{table}"), rows, games).write.mode("overwrite").parquet(f"{out}/{table}")
    return corrections
