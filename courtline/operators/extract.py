"""Box-score page extraction: one Python pass per page, then native column work.

The Python pass (``parse_box_pages``) reads each page once and emits its score-box
teams, date text, footer totals, four factors and line score as nested columns.
Everything after that (exploding, keyed lookups, typing) is Catalyst expressions
evaluated in-row, so building the 49-column team rows needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schema as S
from courtline.functions.arrow_pass import python_pass
from courtline.functions.text import typed
from courtline.sources.tables import latest_success, read_table

_STAT = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("stat", T.StringType()),
    T.StructField("value", T.StringType()),
])
BOX_PARTS_SCHEMA = T.StructType([
    T.StructField("teams", T.ArrayType(T.StringType())),
    T.StructField("date_text", T.StringType()),
    T.StructField("basic", T.ArrayType(_STAT)),
    T.StructField("advanced", T.ArrayType(_STAT)),
    T.StructField("four_factors", T.ArrayType(_STAT)),
    T.StructField("line_score", T.ArrayType(T.StructType([
        T.StructField("team", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("has_basic", T.BooleanType()),
])

_MONTH_NAMES = (
    "January|February|March|April|May|June|July|August|September|October|November|December"
)


def _box_parts_row(html):
    from courtline.functions.html import box_score_parts

    return box_score_parts(html)


def _four_factors_row(html):
    from courtline.functions.html import four_factor_parts

    return four_factor_parts(html)


def parse_box_pages(pages: DataFrame, keep: tuple[str, ...] = ("url", "fetched_at")) -> DataFrame:
    """(url, fetched_at, html) -> (url, fetched_at, teams, date_text, basic, ...)."""
    return python_pass(pages, _box_parts_row, ["html"], keep, BOX_PARTS_SCHEMA)


def parsed_latest_box_pages(spark: SparkSession, folder: str) -> DataFrame:
    return parse_box_pages(latest_success(read_table(spark, folder, "box_pages")))


def _explode_block(parsed: DataFrame, block: str) -> DataFrame:
    return parsed.select("url", F.inline(block)).select("url", "team", "stat", "value")


def basic_totals_of(parsed: DataFrame) -> DataFrame:
    return _explode_block(parsed, "basic")


def advanced_totals_of(parsed: DataFrame) -> DataFrame:
    return _explode_block(parsed, "advanced")


def four_factors_of(parsed: DataFrame) -> DataFrame:
    return _explode_block(parsed, "four_factors")


def basic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's basic totals footer row, one (url, team, stat, value) per cell."""
    return basic_totals_of(parsed_latest_box_pages(spark, folder))


def advanced_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's advanced totals footer row, one (url, team, stat, value) per cell."""
    return advanced_totals_of(parsed_latest_box_pages(spark, folder))


def four_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The commented four-factors table, one (url, team, stat, value) per cell."""
    pages = latest_success(read_table(spark, folder, "box_pages"))
    schema = T.StructType([BOX_PARTS_SCHEMA["four_factors"]])
    return four_factors_of(python_pass(pages, _four_factors_row, ["html"], ["url"], schema))


def teams_columns(teams: Column) -> list[Column]:
    two = F.size(teams) >= 2
    return [
        F.when(two, teams[0]).alias("away_team"),
        F.when(two, teams[1]).alias("home_team"),
        F.size(teams).alias("n_teams"),
    ]


def game_teams_of(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", *teams_columns(F.col("teams")))


def game_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Away and home team names from each page's score box."""
    return game_teams_of(parsed_latest_box_pages(spark, folder))


def game_date_from_text(date_text: Column) -> Column:
    """Trailing 'Month d, yyyy' of the score-box date line, optionally after 'time, '."""
    date_part = F.regexp_extract(date_text, rf"(?:^|, )((?:{_MONTH_NAMES}) \d{{1,2}}, \d{{4}})$", 1)
    return F.when(date_part != "", F.try_to_date(date_part, "MMMM d, yyyy"))


def season_label(game_date: Column) -> Column:
    """'Y-(Y+1)' from October on, else '(Y-1)-Y'; null with the date."""
    y = F.year(game_date)
    start = F.when(F.month(game_date) >= 10, y).otherwise(y - 1)
    return F.when(game_date.isNotNull(), F.concat_ws("-", start.cast("string"), (start + 1).cast("string")))


def game_dates_of(parsed: DataFrame) -> DataFrame:
    d = game_date_from_text(F.col("date_text"))
    return parsed.select("url", "date_text", d.alias("game_date")).withColumn(
        "season", season_label(F.col("game_date"))
    )


def game_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's game date and season label."""
    return game_dates_of(parsed_latest_box_pages(spark, folder))


def _line_columns(cells: Column) -> list[Column]:
    n = F.size(cells)

    def as_int(c: Column) -> Column:
        return c.try_cast("int")

    extra = F.slice(cells, 5, F.greatest(n - 5, F.lit(0)))
    return [
        as_int(cells[0]).alias("q1"),
        as_int(cells[1]).alias("q2"),
        as_int(cells[2]).alias("q3"),
        as_int(cells[3]).alias("q4"),
        (n - 5).alias("overtime_periods"),
        F.aggregate(extra, F.lit(0), lambda acc, c: acc + F.coalesce(as_int(c), F.lit(0))).alias(
            "overtime_points"
        ),
        as_int(F.element_at(cells, -1)).alias("total"),
    ]


def line_scores_of(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", F.inline("line_score")).select("url", "team", *_line_columns(F.col("cells")))


def line_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter, overtime and total points per team from the commented line score."""
    return line_scores_of(parsed_latest_box_pages(spark, folder))


def _stat_map(block: str, team: Column) -> Column:
    entries = F.transform(
        F.filter(F.col(block), lambda x: x["team"] == team),
        lambda x: F.struct(x["stat"].alias("key"), x["value"].alias("value")),
    )
    return F.map_from_entries(entries)


def _team_blocks(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per team of the basic totals, on pages with two score-box teams, with its cells as text.

    ``b``, ``a`` and ``f`` map data-stat to the team's basic, advanced and four-factor cells;
    ``cells`` holds its line score.
    """
    with_teams = parsed.where(F.size("teams") >= 2).select(
        "*",
        F.explode(F.array_distinct(F.transform("basic", lambda x: x["team"]))).alias("team_code"),
    )
    t = F.col("team_code")
    return with_teams.select(
        F.col("url").alias("game_url"),
        "date_text",
        F.col("teams")[0].alias("away_team"),
        F.col("teams")[1].alias("home_team"),
        t.alias("team"),
        _stat_map("basic", t).alias("b"),
        _stat_map("advanced", t).alias("a"),
        _stat_map("four_factors", t).alias("f"),
        F.get(F.filter("line_score", lambda x: x["team"] == t), F.lit(0))["cells"].alias("cells"),
        *keep,
    )


def team_game_texts_of(parsed: DataFrame) -> DataFrame:
    """The 49 columns per team as the page prints them, in the layout of the first per-game files.

    Blank cells stay '' and absent ones are 'N/A'. total_points is the fifth cell of the line
    score, which in overtime games is the first extra period. A date is taken only from a
    line that gives a time before it.
    """
    after_time = F.regexp_extract("date_text", r"(?s)^(?:(?!, ).)*, (\p{L}+ \d{1,2}, \d{4})$", 1)
    game_date = game_date_from_text(after_time)
    cells = {"game_date": game_date.cast("string"), "season": season_label(game_date)}
    cells |= {c: F.col(c) for c in S.IDENTITY_COLUMNS if c not in cells}
    cells |= {c: F.col("b")[c] for c in S.BASIC_STATS} | {c: F.col("a")[c] for c in S.ADVANCED_STATS}
    cells |= {c: F.col("f")[key] for c, key in S.FOUR_FACTOR_STATS.items()} | {c: F.col("cells")[i] for i, c in enumerate(S.LINE_SCORE_COLUMNS)}
    return _team_blocks(parsed).select(*[F.coalesce(cells[c], F.lit("N/A")).alias(c) for c in S.GAME_COLUMNS])


def team_game_rows_of(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed 49-column row per team of the basic totals, on pages with two score-box teams.

    ``keep`` names extra columns of ``parsed`` (such as fetched_at) to carry along.
    """
    staged = _team_blocks(parsed, keep)
    game_date = game_date_from_text(F.col("date_text"))
    cols: list[Column] = [
        F.col("game_url"),
        game_date.alias("game_date"),
        season_label(game_date).alias("season"),
        F.col("home_team"),
        F.col("away_team"),
        F.col("team"),
    ]
    for c in S.BASIC_STATS:
        cols.append(typed(F.col("b")[c], S.game_column_type(c)).alias(c))
    for c in S.ADVANCED_STATS:
        cols.append(typed(F.col("a")[c], S.game_column_type(c)).alias(c))
    for c, key in S.FOUR_FACTOR_STATS.items():
        cols.append(typed(F.col("f")[key], T.DoubleType()).alias(c))
    cells = F.col("cells")
    for i, c in enumerate(S.LINE_SCORE_COLUMNS[:4]):
        cols.append(typed(cells[i], T.IntegerType()).alias(c))
    cols.append(typed(F.element_at(cells, -1), T.IntegerType()).alias("total_points"))
    return staged.select(*cols, *keep)


def team_game_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed team-game rows built from the latest usable copy of every box-score page."""
    return team_game_rows_of(parsed_latest_box_pages(spark, folder))


def parsed_rejects(parsed: DataFrame) -> DataFrame:
    """Parsed pages that give no team rows: fewer than two score-box teams, or no totals table."""
    return parsed.where((F.size("teams") < 2) | ~F.col("has_basic")).select(
        "url",
        F.when(F.size("teams") < 2, F.lit("teams")).otherwise(F.lit("no_tables")).alias("reason"),
        "fetched_at",
    )


def rejects_of(all_pages: DataFrame, parsed: DataFrame) -> DataFrame:
    """Pages that give no team rows, with the first applying reason.

    ``all_pages`` is every fetch row (for URLs with no usable copy); ``parsed`` is the
    parse of each URL's latest usable copy.
    """
    never_ok = (
        all_pages.groupBy("url")
        .agg(F.count_if((F.col("status") == 200) & F.col("html").isNotNull()).alias("n_ok"))
        .where(F.col("n_ok") == 0)
        .select("url", F.lit("no_success").alias("reason"), F.lit(None).cast("timestamp").alias("fetched_at"))
    )
    return never_ok.unionByName(parsed_rejects(parsed))


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Box-score URLs that cannot give team rows: no_success, teams or no_tables.

    One aggregation per URL yields both its latest usable copy and whether it has any;
    only the usable copies are parsed.
    """
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    per_url = read_table(spark, folder, "box_pages").groupBy("url").agg(
        F.max(F.when(ok, F.struct("fetched_at", "html"))).alias("w")
    )
    never_ok = per_url.where(F.col("w").isNull()).select(
        "url", F.lit("no_success").alias("reason"), F.lit(None).cast("timestamp").alias("fetched_at")
    )
    latest = per_url.where(F.col("w").isNotNull()).select(
        "url", F.col("w.fetched_at").alias("fetched_at"), F.col("w.html").alias("html")
    )
    return never_ok.unionByName(parsed_rejects(parse_box_pages(latest)))
