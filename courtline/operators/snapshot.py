"""Team season-average snapshot from season summary pages, and lookups against it."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schema as S
from courtline.functions.arrow_pass import python_pass
from courtline.functions.text import trim_ws
from courtline.sources.tables import latest_success, read_table

_CELL = T.StructType([
    T.StructField("row_number", T.IntegerType()),
    T.StructField("stat", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("col_index", T.IntegerType()),
])
_CELLS_SCHEMA = T.StructType([
    T.StructField("found", T.BooleanType()),
    T.StructField("cells", T.ArrayType(_CELL)),
])

PER_GAME_STATS = ["fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta", "ft_pct", "orb", "drb",
                  "trb", "ast", "stl", "blk", "tov", "pf"]
ADVANCED_STATS = ["efg_pct", "fg3a_per_fga_pct", "fta_per_fga_pct", "orb_pct", "tov_pct", "def_rtg",
                  "pace", "ft_rate"]


def _cells_fn(table_id: str):
    def fn(html):
        from courtline.functions.html import table_cells

        cells = table_cells(html, table_id)
        if cells is None:
            return {"found": False, "cells": []}
        return {
            "found": True,
            "cells": [
                {"row_number": r, "stat": s, "label": lab, "value": v, "col_index": i}
                for r, s, lab, v, i in cells
            ],
        }

    return fn


_PAIR_SCHEMA = T.StructType([
    T.StructField("per_game", _CELLS_SCHEMA),
    T.StructField("advanced", _CELLS_SCHEMA),
])


def _pair_fn(html):
    return {"per_game": _cells_fn("per_game-team")(html), "advanced": _cells_fn("advanced-team")(html)}


def table_cells_of(pages: DataFrame, table_id: str) -> DataFrame:
    """(url, found, cells) for the table with ``table_id`` on each page."""
    return python_pass(pages, _cells_fn(table_id), ["html"], ["url"], _CELLS_SCHEMA)


def summary_pages(league_pages: DataFrame) -> DataFrame:
    """Latest usable copy of every season summary page (URL ending NBA_YYYY.html)."""
    return latest_success(league_pages.where(F.col("url").rlike(r"NBA_\d{4}\.html$")))


def summary_table_cells(spark: SparkSession, folder: str, table_id: str = "per_game-team") -> DataFrame:
    """Long cells (url, row_number, stat, label, value) of one table of every season summary page."""
    pages = summary_pages(read_table(spark, folder, "league_pages"))
    return table_cells_of(pages, table_id).select("url", F.inline("cells")).select(
        "url", "row_number", "stat", "label", "value"
    )


def season_page_url(season: int, base: str = S.BASE_URL) -> str:
    return f"{base.rstrip('/')}/leagues/NBA_{season}.html"


def _table_rows(cells: DataFrame, stats: list[str]) -> DataFrame:
    """Pivot long cells of one page to one row per body row, with the requested stats.

    The page is a single small summary table, so the pivot groups a few hundred cells.
    """
    wanted = ["team"] + stats
    return (
        cells.where(F.col("stat").isin(wanted))
        .groupBy("row_number")
        .pivot("stat", wanted)
        .agg(F.first("value"))
    )


def team_snapshot_of(league_pages: DataFrame, season: int = 2025, base: str = S.BASE_URL) -> DataFrame:
    """One row per team of a season: per-game averages inner-joined to advanced averages.

    Raises when the page lacks either table, so a broken page never replaces a snapshot.
    """
    page = latest_success(league_pages.where(F.col("url") == season_page_url(season, base)))
    # One Python pass reads both tables of the (single) season page; the tiny result
    # is cached because the table check and the pivots below both use it.
    both = python_pass(page, _pair_fn, ["html"], ["url"], _PAIR_SCHEMA).cache()
    found = both.select(F.col("per_game.found").alias("a"), F.col("advanced.found").alias("b")).first()
    if found is None or not (found["a"] and found["b"]):
        both.unpersist()
        raise ValueError(f"season page for {season} lacks the per_game-team or advanced-team table")
    per_game = both.select(F.col("per_game.cells").alias("cells"))
    advanced = both.select(F.col("advanced.cells").alias("cells"))
    pg = _table_rows(per_game.select(F.inline("cells")), PER_GAME_STATS)
    adv = _table_rows(advanced.select(F.inline("cells")), ADVANCED_STATS)
    pg = pg.select(trim_ws(F.col("team")).alias("team"), *[F.col(c).try_cast("double").alias(c) for c in PER_GAME_STATS])
    adv = adv.select(trim_ws(F.col("team")).alias("team"), *[F.col(c).try_cast("double").alias(c) for c in ADVANCED_STATS])
    joined = pg.join(adv, "team", "inner")
    return joined.select("team", F.lit(season).alias("season"), *PER_GAME_STATS, *ADVANCED_STATS)


def team_snapshot_refresh(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """Team season-average snapshot for ``season`` from its landed summary page."""
    return team_snapshot_of(read_table(spark, folder, "league_pages"), season)


def serving_features_of(snapshot: DataFrame) -> DataFrame:
    """The 27 model features per team; four-factor slots reuse three season averages."""
    source = {c: c for c in S.FEATURES}
    source.update({"ff_pace": "pace", "ff_efg_pct": "efg_pct", "ff_tov_pct": "tov_pct",
                   "ff_orb_pct": "orb_pct", "ff_ft_rate": "ft_rate"})
    return snapshot.select("team", *[F.col(source[c]).cast("double").alias(c) for c in S.FEATURES])


def serving_features(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """Model features of every snapshot team, in model order."""
    return serving_features_of(team_snapshot_refresh(spark, folder, season))


def team_lookup_of(names: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per asked-for name (column ``name``): whether a snapshot team matches, and how often asked."""
    asked = names.select(trim_ws(F.col("name")).alias("name")).where(F.col("name").isNotNull())
    teams = snapshot.select(trim_ws(F.col("team")).alias("name")).distinct().withColumn("hit", F.lit(True))
    counts = asked.groupBy("name").agg(F.count(F.lit(1)).alias("n_listings"))
    return counts.join(F.broadcast(teams), "name", "left").select(
        "name", F.coalesce(F.col("hit"), F.lit(False)).alias("found"), "n_listings"
    )


def team_lookup(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """Every team name listed on schedule pages, matched against the season snapshot."""
    from courtline.operators.links import schedule_rows

    rows = schedule_rows(spark, folder)
    names = rows.select(F.col("visitor").alias("name")).unionAll(rows.select(F.col("home").alias("name")))
    return team_lookup_of(names, team_snapshot_refresh(spark, folder, season))


COMPARED_STATS = ["fga", "fg3", "fg3a", "ft", "fta", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf"]


def snapshot_vs_games_of(snapshot: DataFrame, games: DataFrame, season: int = 2025) -> DataFrame:
    """Scraped season averages against averages computed from the season's game rows."""
    from courtline.operators.analytics import team_season_averages_of

    label = f"{season - 1}-{season}"
    season_games = games.where(F.col("season") == label)
    computed = team_season_averages_of(season_games).where(F.col("season") == label)
    home = season_games.where(F.col("game_url").endswith(F.concat(F.col("team"), F.lit(".html"))))
    names = (
        home.where(F.col("home_team").isNotNull())
        .groupBy("team", "home_team")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("team")
        .agg(F.min_by("home_team", F.struct(-F.col("n"), F.col("home_team"))).alias("name"))
    )
    # Should two codes carry the same name, the code with the smallest value speaks for it.
    by_name = (
        computed.join(names, "team")
        .groupBy(F.col("name").alias("team_name"))
        .agg(F.min_by(F.struct(*COMPARED_STATS), F.col("team")).alias("s"))
        .select("team_name", "s.*")
    )
    s = snapshot.select(F.col("team"), *COMPARED_STATS)
    j = s.alias("s").join(by_name.alias("c"), F.col("s.team") == F.col("c.team_name"), "left")
    entries = [
        F.struct(
            F.lit(c).alias("stat"),
            F.col(f"s.{c}").alias("scraped"),
            F.col(f"c.{c}").alias("computed"),
        )
        for c in COMPARED_STATS
    ]
    return j.select(F.col("s.team").alias("team"), F.inline(F.array(*entries))).withColumn(
        "difference", F.col("scraped") - F.col("computed")
    )


def snapshot_vs_games(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """Per team and stat: scraped season average, computed average and their difference."""
    from courtline.operators.games import game_file_load_rows

    return snapshot_vs_games_of(team_snapshot_refresh(spark, folder, season), game_file_load_rows(spark, folder), season)


#: Columns of the season tables that the label-keyed layout leaves out, by data-stat.
NOT_STATS = ("ranker", "arena_name", "attendance", "attendance_per_g")


def label_keyed_snapshot(tables: dict[str, DataFrame], trim: int = 5) -> DataFrame:
    """One text column per header label and one row per team, from cells of several tables.

    ``tables`` maps a suffix to long cells (row_number, stat, label, value, col_index).
    What becomes a column is decided on the cells, before they are spread: cells of
    ``NOT_STATS`` and columns without any text are left out, a label that two tables share
    gets their suffixes, a blank one is named by its place, and the last ``trim`` columns go.
    Teams missing from a table are left out.
    """
    cells = None
    for place, (suffix, rows) in enumerate(tables.items()):
        team = rows.where(F.col("stat").isin("team", "team_name")).select("row_number", F.col("value").alias("Team"))
        own = rows.where(~F.col("stat").isin("team", "team_name", *NOT_STATS)).join(team, "row_number").select(
            "Team", F.lit(place).alias("place"), F.lit(suffix).alias("suffix"), "label", "col_index", "value"
        )
        cells = own if cells is None else cells.unionByName(own)
    cells = cells.where("value <> ''").cache()
    columns = cells.groupBy("place", "suffix", "label").agg(F.min("col_index").alias("at")).orderBy("place", "at").collect()
    uses = Counter(c["label"] for c in columns)
    names = {
        (c["place"], c["label"]): (f"{c['label']}_{c['suffix']}" if uses[c["label"]] > 1 else c["label"]) if c["label"].strip() else f"Unnamed_{i}"
        for i, c in enumerate(columns, start=1)
    }
    kept = list(names.items())[: max(len(names) - trim, 0)]
    values = [
        F.max_by("value", F.when((F.col("place") == place) & (F.col("label") == label), F.col("col_index"))).alias(name)
        for (place, label), name in kept
    ]
    complete = F.count_distinct("place").alias("_places")
    return cells.groupBy("Team").agg(complete, *values).where(F.col("_places") == len(tables)).drop("_places")


def snapshot_header_repair(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """The season's team tables side by side under their header labels, for older consumers."""
    pages = read_table(spark, folder, "league_pages")
    page = latest_success(pages.where(F.col("url") == season_page_url(season)))
    tables = {"PerGame": "per_game-team", "Advanced": "advanced-team"}
    return label_keyed_snapshot({k: table_cells_of(page, t).select(F.inline("cells")) for k, t in tables.items()})
