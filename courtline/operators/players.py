"""Player rows of landed box-score pages, their season totals, and a check against team totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schema as S
from courtline.functions.arrow_pass import python_pass
from courtline.functions.text import clean_text, typed
from courtline.operators.extract import game_date_from_text, season_label
from courtline.sources.tables import latest_success, read_table

#: Counts that are summed per season and compared with team totals, in box-score order.
COUNTS = [c for c in S.BASIC_STATS if not c.endswith("_pct")]

_STATS = T.MapType(T.StringType(), T.StringType())
_PARTS = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("players", T.ArrayType(T.StructType([
        T.StructField("team", T.StringType()), T.StructField("player_id", T.StringType()),
        T.StructField("basic", _STATS), T.StructField("advanced", _STATS),
    ]))),
    T.StructField("totals", T.ArrayType(T.StructType([T.StructField("team", T.StringType()), T.StructField("stats", _STATS)]))),
])


def _parts_fn(html):
    from courtline.functions.html import player_parts

    parts = player_parts(html)
    parts["players"] = [
        {"team": team, "player_id": player, "basic": basic and list(basic.items()), "advanced": advanced and list(advanced.items())}
        for team, player, basic, advanced in parts["players"]
    ]
    parts["totals"] = [{"team": team, "stats": list(stats.items())} for team, stats in parts["totals"]]
    return parts


def parse_fetches(fetches: DataFrame, *keep: str) -> DataFrame:
    """url, date_text, players and totals of every given fetch, with the columns ``keep``."""
    return python_pass(fetches, _parts_fn, ["html"], ["url", *keep], _PARTS)


def parse_players(pages: DataFrame) -> DataFrame:
    """url, date_text, players and totals of the latest successful fetch of each page."""
    return parse_fetches(latest_success(pages))


def player_rows_of(parsed: DataFrame, *keep: str) -> DataFrame:
    """The typed player rows of parsed pages, with the columns ``keep`` after them."""
    # The date is read once per page, not once per player.
    game_date = game_date_from_text(F.col("date_text"))
    dated = parsed.select("url", game_date.alias("game_date"), season_label(game_date).alias("season"), *keep, "players")
    rows = dated.select("url", "game_date", "season", *keep, F.inline("players"))
    basic, advanced = F.col("basic"), F.col("advanced")
    clock = F.coalesce(clean_text(basic["mp"]), clean_text(advanced["mp"]))
    minutes, seconds = (F.regexp_extract(clock, r"^(\d+):(\d{2})$", k).try_cast("int") for k in (1, 2))
    return rows.select(
        F.col("url").alias("game_url"), "game_date", "season", "team", "player_id",
        F.coalesce(clean_text(basic["player"]), clean_text(advanced["player"])).alias("player"), (60 * minutes + seconds).alias("seconds_played"),
        *[typed(basic[c], S.game_column_type(c)).alias(c) for c in S.BASIC_STATS], typed(basic["plus_minus"], T.IntegerType()).alias("plus_minus"),
        *[typed(advanced[c], S.game_column_type(c)).alias(c) for c in S.ADVANCED_STATS], *keep,
    )


def total_rows_of(parsed: DataFrame, *keep: str) -> DataFrame:
    """The typed counts of each team's printed total, with the page's date and the columns ``keep``."""
    game_date = game_date_from_text(F.col("date_text"))
    day = [F.col("url").alias("game_url"), game_date.alias("game_date"), season_label(game_date).alias("season")]
    return parsed.select(*day, *keep, F.inline("totals")).select(
        "game_url", "game_date", "season", "team", *[typed(F.col("stats")[c], T.IntegerType()).alias(c) for c in COUNTS], *keep
    )


def player_box_rows_of(pages: DataFrame) -> DataFrame:
    """One typed row per game, team and player listed in the basic or advanced table.

    Name and playing time come from the basic table, or else from the advanced one. Players
    who did not play keep a row, with null stats.
    """
    return player_rows_of(parse_players(pages))


def all_box_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches of both crawls of box-score pages."""
    columns = ["url", "status", "fetched_at", "html"]
    return read_table(spark, folder, "box_pages").select(*columns).unionByName(read_table(spark, folder, "player_pages").select(*columns))


def player_box_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows of every landed game."""
    return player_box_rows_of(all_box_pages(spark, folder))


def player_season_stats_of(rows: DataFrame) -> DataFrame:
    """Totals per season and player over all teams, under the player's latest name.

    Players are told apart by their ids, so namesakes stay separate. A percentage is taken
    over the rows that have both makes and attempts.
    """

    def share(made: str, tried: str) -> Column:
        both = F.col(made).isNotNull() & F.col(tried).isNotNull()
        return F.sum(F.when(both, F.col(made))) / F.nullif(F.sum(F.when(both, F.col(tried))), F.lit(0))

    sums = [F.sum(c).alias(c) for c in ["seconds_played", *COUNTS]]
    totals = rows.where("season is not null").groupBy("season", "player_id").agg(
        F.max_by("player", F.struct("game_date", "game_url", "team")).alias("player"), F.count_distinct("team").alias("teams"),
        F.count_if(F.col("seconds_played") > 0).alias("games"), *sums,
        share("fg", "fga").alias("fg_pct"), share("fg3", "fg3a").alias("fg3_pct"), share("ft", "fta").alias("ft_pct"),
    )
    return totals.withColumn("pts_per_game", F.col("pts") / F.nullif("games", F.lit(0)))


def player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Season totals of every player on landed pages."""
    return player_season_stats_of(player_box_rows(spark, folder))


def player_totals_audit_of(pages: DataFrame) -> DataFrame:
    """Stats of a team whose players' sum differs from the total printed on the same page.

    Works within each page's row. A stat that no player has, or without a total, is not checked.
    """
    teams = parse_players(pages).select(F.col("url").alias("game_url"), "players", F.inline("totals"))
    own = F.filter("players", lambda p: p["team"] == F.col("team"))
    teams = teams.select("game_url", "team", "stats", own.alias("own"))

    def check(stat: str) -> Column:
        values = F.filter(F.transform("own", lambda p: typed(p["basic"][stat], T.LongType())), lambda x: x.isNotNull())
        total = F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x))
        return F.struct(F.lit(stat).alias("stat"), total.alias("players_total"), typed(F.col("stats")[stat], T.LongType()).alias("team_total"))

    difference = F.col("players_total") - F.col("team_total")
    return teams.select("game_url", "team", F.inline(F.array(*map(check, COUNTS)))).withColumn("difference", difference).where("difference <> 0")


def player_totals_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Games of the player crawl whose players do not add up to the team's totals."""
    return player_totals_audit_of(read_table(spark, folder, "player_pages"))
