"""League analytics over the loaded team-game rows and the landed page tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators.extract import line_scores_of, parsed_latest_box_pages
from courtline.operators.games import game_file_load_rows
from courtline.operators.links import parse_schedule_pages, schedule_rows_of
from courtline.sources.tables import is_success, read_table, utc_date

AVERAGED_STATS = [
    "pts", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta", "ft_pct", "orb", "drb",
    "trb", "ast", "stl", "blk", "tov", "pf", "efg_pct", "def_rtg", "ff_pace",
]


def home_code(game_url) -> F.Column:
    """Team code that ends a box-score URL before '.html' (the home team)."""
    return F.regexp_extract(game_url, r"([A-Za-z]+)\.html$", 1)


def game_results_of(games: DataFrame) -> DataFrame:
    """Pair each game's two rows into one result (one shuffle on game_url).

    A game needs exactly two rows of different teams with points, exactly one of
    which is the home code that ends the URL.
    """
    g = games.select(
        "game_url", "game_date", "season", "team", "pts",
        F.col("game_url").endswith(F.concat(F.col("team"), F.lit(".html"))).alias("is_home"),
    )
    pairs = g.groupBy("game_url").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("team").alias("t_lo"),
        F.max("team").alias("t_hi"),
        F.count("pts").alias("n_pts"),
        F.count_if(F.col("is_home")).alias("n_home"),
        F.max(F.when(F.col("is_home"), F.struct("team", "pts", "game_date", "season"))).alias("h"),
        F.max(F.when(~F.col("is_home"), F.struct("team", "pts"))).alias("a"),
    )
    ok = (F.col("n") == 2) & (F.col("t_lo") != F.col("t_hi")) & (F.col("n_pts") == 2) & (F.col("n_home") == 1)
    margin = F.col("h.pts") - F.col("a.pts")
    return pairs.where(ok).select(
        "game_url",
        F.col("h.game_date").alias("game_date"),
        F.col("h.season").alias("season"),
        F.col("h.team").alias("home_code"),
        F.col("a.team").alias("away_code"),
        F.col("h.pts").alias("home_pts"),
        F.col("a.pts").alias("away_pts"),
        margin.alias("margin"),
        F.when(margin > 0, "home").when(margin < 0, "away").otherwise("tie").alias("winner"),
    )


def game_results(spark: SparkSession, folder: str) -> DataFrame:
    """One result per game: home and away codes, points, margin and winner."""
    return game_results_of(game_file_load_rows(spark, folder))


def team_standings_of(results: DataFrame) -> DataFrame:
    r = results.where(F.col("season").isNotNull())
    home = r.select("season", F.col("home_code").alias("team"), F.col("home_pts").alias("pf"),
                    F.col("away_pts").alias("pa"))
    away = r.select("season", F.col("away_code").alias("team"), F.col("away_pts").alias("pf"),
                    F.col("home_pts").alias("pa"))
    sides = home.unionByName(away)
    agg = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("pf") > F.col("pa")).alias("wins"),
        F.count_if(F.col("pf") < F.col("pa")).alias("losses"),
        F.count_if(F.col("pf") == F.col("pa")).alias("ties"),
        F.sum("pf").cast("bigint").alias("points_for"),
        F.sum("pa").cast("bigint").alias("points_against"),
    ).withColumn("win_pct", F.col("wins") / F.col("games"))
    w = Window.partitionBy("season").orderBy(
        F.col("win_pct").desc(), (F.col("points_for") - F.col("points_against")).desc(), F.col("team").asc()
    )
    return agg.withColumn("rank", F.row_number().over(w)).select(
        "season", "team", "games", "wins", "losses", "ties", "win_pct", "points_for", "points_against", "rank"
    )


def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Teams ranked within each season by winning share, then point difference."""
    return team_standings_of(game_results(spark, folder))


def head_to_head_of(results: DataFrame) -> DataFrame:
    a_is_home = F.col("home_code") < F.col("away_code")
    team_a = F.least("home_code", "away_code")
    team_b = F.greatest("home_code", "away_code")
    margin_a = F.when(a_is_home, F.col("margin")).otherwise(-F.col("margin"))
    pairs = results.select(team_a.alias("team_a"), team_b.alias("team_b"), margin_a.alias("m"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("m") > 0).alias("a_wins"),
        F.count_if(F.col("m") < 0).alias("b_wins"),
        F.count_if(F.col("m") == 0).alias("ties"),
        F.avg("m").alias("avg_margin_a"),
    )


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of teams' meetings: games, wins each way and average margin."""
    return head_to_head_of(game_results(spark, folder))


def home_court_advantage_of(results: DataFrame) -> DataFrame:
    return (
        results.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("winner") == "home").alias("home_wins"),
            F.avg("margin").alias("avg_margin"),
            F.avg(F.col("home_pts") + F.col("away_pts")).alias("avg_total"),
        )
        .withColumn("home_win_pct", F.col("home_wins") / F.col("games"))
        .select("season", "games", "home_wins", "home_win_pct", "avg_margin", "avg_total")
    )


def home_court_advantage(spark: SparkSession, folder: str) -> DataFrame:
    """Per season, how often and by how much home teams win."""
    return home_court_advantage_of(game_results(spark, folder))


def _ratio_of_sums(num: str, den: str) -> F.Column:
    both = F.col(num).isNotNull() & F.col(den).isNotNull()
    return F.sum(F.when(both, F.col(num))) / F.sum(F.when(both, F.col(den)))


def league_season_trends_of(games: DataFrame) -> DataFrame:
    return games.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.count(F.lit(1)).alias("team_games"),
        F.avg("pts").alias("avg_pts"),
        F.avg("ff_pace").alias("avg_ff_pace"),
        _ratio_of_sums("fg3a", "fga").alias("three_share"),
        _ratio_of_sums("fg", "fga").alias("fg_pct_total"),
        _ratio_of_sums("ft", "fta").alias("ft_pct_total"),
    )


def league_season_trends(spark: SparkSession, folder: str) -> DataFrame:
    """League-wide per-season scoring, three-point share, pace and shooting."""
    return league_season_trends_of(game_file_load_rows(spark, folder))


def team_season_averages_of(games: DataFrame) -> DataFrame:
    return games.where(F.col("season").isNotNull()).groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"), *[F.avg(c).alias(c) for c in AVERAGED_STATS]
    )


def team_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's per-season means of box-score totals (rates averaged per game)."""
    return team_season_averages_of(game_file_load_rows(spark, folder))


def top_scoring_games_of(games: DataFrame, k: int = 10) -> DataFrame:
    """Each season's k highest team scores.

    A per-season window would put a whole season in one task; instead each task keeps
    its own top k per season (a bounded candidate set), and only candidates are ranked.
    """
    rows = games.where(F.col("season").isNotNull() & F.col("pts").isNotNull()).select(
        "season", "game_url", "team", "pts", "game_date"
    )
    order = [F.col("pts").desc(), F.col("game_url").asc(), F.col("team").asc()]
    local = rows.withColumn("_part", F.spark_partition_id())
    w_local = Window.partitionBy("season", "_part").orderBy(*order)
    candidates = local.withColumn("_r", F.row_number().over(w_local)).where(F.col("_r") <= k)
    w = Window.partitionBy("season").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("season", F.col("rank").cast("int").alias("rank"), "game_url", "team", "pts", "game_date")
    )


def top_scoring_games(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's ten highest team scoring performances."""
    return top_scoring_games_of(game_file_load_rows(spark, folder))


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def points_quantiles_approx_of(games: DataFrame, rel_error: float = 0.005) -> DataFrame:
    """Per-season quantiles of team points from mergeable sketches (``percentile_approx``).

    The accuracy argument 1/rel_error bounds the rank error by rel_error * n, inside
    the stated 1% tolerance; sketches merge across tasks, so no season is gathered whole.
    """
    accuracy = int(round(1 / rel_error))
    rows = games.where(F.col("season").isNotNull() & F.col("pts").isNotNull())
    agg = rows.groupBy("season").agg(
        F.percentile_approx("pts", QUANTILES, accuracy).alias("qs"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "season",
        F.posexplode("qs").alias("i", "pts_q"),
        "n",
    ).select(
        "season",
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("pts_q").cast("int").alias("pts_q"),
        "n",
    )


def points_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season quantiles of team points with a bounded rank error."""
    return points_quantiles_approx_of(game_file_load_rows(spark, folder))


def season_from_box_url(url) -> F.Column:
    d = F.try_to_date(F.regexp_extract(url, r"/boxscores/(\d{8})", 1), "yyyyMMdd")
    y = F.year(d)
    start = F.when(F.month(d) >= 10, y).otherwise(y - 1)
    return F.when(d.isNotNull(), F.concat_ws("-", start.cast("string"), (start + 1).cast("string")))


def distinct_games_approx_of(team_games: DataFrame, box_pages: DataFrame, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ distinct counts per season (relative standard deviation ``rsd``)."""
    files = team_games.where(F.col("season") != "N/A").groupBy("season").agg(
        F.approx_count_distinct("game_url", rsd).alias("approx_distinct")
    ).select(F.lit("files").alias("source"), "season", "approx_distinct")
    pages = box_pages.where(F.col("status") == 200).select(
        "url", season_from_box_url(F.col("url")).alias("season")
    ).groupBy("season").agg(F.approx_count_distinct("url", rsd).alias("approx_distinct")).select(
        F.lit("pages").alias("source"), "season", "approx_distinct"
    )
    return files.unionByName(pages)


def distinct_games_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct games (files) and landed URLs (pages) per season."""
    return distinct_games_approx_of(read_table(spark, folder, "team_games"), read_table(spark, folder, "box_pages"))


def fetch_health_of(box_pages: DataFrame) -> DataFrame:
    """Daily fetch outcomes per status; exact repeats counted after a map-side dedup."""
    p = box_pages.withColumn("fetch_date", utc_date(F.col("fetched_at")))
    # Pages are compared by a SHA-256 digest of the body so the shuffle carries 32
    # bytes instead of the page; a null body stays null and groups with other nulls.
    p = p.select("fetch_date", "status", "url", "fetched_at", F.sha2("html", 256).alias("digest"))
    copies = p.groupBy("fetch_date", "status", "url", "fetched_at", "digest").agg(F.count(F.lit(1)).alias("c"))
    per_url = copies.groupBy("fetch_date", "status", "url").agg(
        F.sum("c").alias("c"),
        F.sum(F.when(F.col("digest").isNull(), F.col("c")).otherwise(0)).alias("nulls"),
        F.sum(F.col("c") - 1).alias("repeats"),
    )
    return per_url.groupBy("fetch_date", "status").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_urls"),
        F.sum("nulls").cast("bigint").alias("n_null_html"),
        F.sum("repeats").cast("bigint").alias("n_exact_repeats"),
    )


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and status: fetch rows, URLs, null bodies and exact repeats."""
    return fetch_health_of(read_table(spark, folder, "box_pages"))


def season_coverage_of(schedule_pages: DataFrame, box_pages: DataFrame, team_games: DataFrame) -> DataFrame:
    listed = schedule_rows_of(parse_schedule_pages(schedule_pages)).where(F.col("box_url").isNotNull())
    listed = listed.select(
        "box_url",
        F.when(F.month("game_date") >= 10, F.year("game_date") + 1).otherwise(F.year("game_date")).alias("season_year"),
        F.month("game_date").alias("month"),
    ).distinct()
    pages = box_pages.where(is_success()).select(F.col("url").alias("box_url")).distinct().withColumn("p", F.lit(True))
    facts = team_games.select(F.col("game_url").alias("box_url")).distinct().withColumn("f", F.lit(True))
    j = listed.join(pages, "box_url", "left").join(facts, "box_url", "left")
    # Rows are distinct per (box_url, season_year, month), so plain counts are distinct counts.
    return j.groupBy("season_year", "month").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("p").isNotNull()).alias("with_page"),
        F.count_if(F.col("f").isNotNull()).alias("with_facts"),
        F.count_if(F.col("p").isNull() & F.col("f").isNull()).alias("missing"),
    ).select(F.col("season_year").cast("int"), F.col("month").cast("int"), "listed", "with_page", "with_facts", "missing")


def season_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and month: listed games against landed pages and loaded facts."""
    return season_coverage_of(
        read_table(spark, folder, "schedule_pages"),
        read_table(spark, folder, "box_pages"),
        read_table(spark, folder, "team_games"),
    )


def overtime_games_of(lines: DataFrame) -> DataFrame:
    reg = F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")
    agg = lines.groupBy("url").agg(
        F.max("overtime_periods").alias("ot"),
        F.max("total").alias("max_total"),
        F.min("total").alias("min_total"),
        F.count(F.lit(1)).alias("n"),
        F.min(reg).alias("reg_lo"),
        F.max(reg).alias("reg_hi"),
        F.count(reg).alias("reg_n"),
    )
    tied = F.when(
        F.col("n") == 2,
        F.when(F.col("reg_n") == 2, F.col("reg_lo") == F.col("reg_hi")),
    )
    return agg.where(F.col("ot") > 0).select(
        "url", (F.col("ot") + 4).cast("int").alias("periods"), "max_total", "min_total",
        tied.alias("tied_after_regulation"),
    )


def overtime_games(spark: SparkSession, folder: str) -> DataFrame:
    """Overtime games on landed pages, how many periods they went and if regulation ended tied."""
    return overtime_games_of(line_scores_of(parsed_latest_box_pages(spark, folder)))


def incomplete_records_report_of(games: DataFrame) -> DataFrame:
    """Per season and column, rows missing that column and rows dropped for any missing value.

    The per-column missing flags are computed once as an array, so the aggregate
    refers to array elements instead of repeating the 28 null/NaN tests.
    """
    cols = [S.LABEL] + S.FEATURES
    flags = games.select(
        "season",
        F.array(*[(F.col(c).isNull() | F.isnan(F.col(c))).cast("int") for c in cols]).alias("m"),
    )
    agg = flags.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.array_max("m") == 1).alias("n_dropped"),
        *[F.sum(F.col("m")[i]).alias(f"m{i}") for i in range(len(cols))],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("n_missing"))
        for i, c in enumerate(cols)
    ])
    long = agg.select("season", "n_rows", "n_dropped", F.inline(F.filter(entries, lambda e: e["n_missing"] > 0)))
    return long.select("season", "column_name", "n_rows", "n_missing", "n_dropped")


def incomplete_records_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per season and column, the rows model training drops for missing values."""
    return incomplete_records_report_of(game_file_load_rows(spark, folder))


def feature_correlations_of(matrix: DataFrame) -> DataFrame:
    aggs = [F.avg(S.LABEL).alias("mean_pts")]
    for c in S.FEATURES:
        aggs += [F.corr(c, S.LABEL).alias(f"r_{c}"), F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    one = matrix.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("feature"),
            F.when(F.col(f"s_{c}") > 0, F.col(f"r_{c}")).alias("pearson"),
            F.col(f"m_{c}").alias("mean_x"),
        )
        for i, c in enumerate(S.FEATURES)
    ]
    return one.select("mean_pts", F.inline(F.array(*entries))).select(
        "position", "feature", "pearson", "mean_x", "mean_pts"
    )


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of each model feature with points over the clean rows."""
    from courtline.operators.features import feature_matrix

    return feature_correlations_of(feature_matrix(spark, folder))



# What several of the jobs above return, stated in SQL (DuckDB dialect) for tests.
FETCH_HEALTH_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, status, url, fetched_at, html,
         count(*) AS c
  FROM box_pages GROUP BY ALL
)
SELECT fetch_date, status, CAST(sum(c) AS BIGINT) AS n_rows, count(DISTINCT url) AS n_urls,
       CAST(sum(CASE WHEN html IS NULL THEN c ELSE 0 END) AS BIGINT) AS n_null_html,
       CAST(sum(c - 1) AS BIGINT) AS n_exact_repeats
FROM c GROUP BY fetch_date, status
"""


def _loaded_games_sql() -> str:
    from courtline.operators.games import GAME_FILE_LOAD_SQL

    return GAME_FILE_LOAD_SQL


LEAGUE_SEASON_TRENDS_SQL = f"""
WITH g AS ({_loaded_games_sql()})
SELECT season, count(*) AS team_games, avg(pts) AS avg_pts, avg(ff_pace) AS avg_ff_pace,
       sum(CASE WHEN fg3a IS NOT NULL AND fga IS NOT NULL THEN fg3a END)
         / sum(CASE WHEN fg3a IS NOT NULL AND fga IS NOT NULL THEN fga END) AS three_share,
       sum(CASE WHEN fg IS NOT NULL AND fga IS NOT NULL THEN fg END)
         / sum(CASE WHEN fg IS NOT NULL AND fga IS NOT NULL THEN fga END) AS fg_pct_total,
       sum(CASE WHEN ft IS NOT NULL AND fta IS NOT NULL THEN ft END)
         / sum(CASE WHEN ft IS NOT NULL AND fta IS NOT NULL THEN fta END) AS ft_pct_total
FROM g WHERE season IS NOT NULL GROUP BY season
"""

GAME_RESULTS_SQL = f"""
WITH g AS ({_loaded_games_sql()}),
x AS (SELECT *, ends_with(game_url, team || '.html') AS is_home FROM g),
p AS (
  SELECT game_url,
         max(CASE WHEN is_home THEN game_date END) AS game_date,
         max(CASE WHEN is_home THEN season END) AS season,
         max(CASE WHEN is_home THEN team END) AS home_code,
         max(CASE WHEN NOT is_home THEN team END) AS away_code,
         max(CASE WHEN is_home THEN pts END) AS home_pts,
         max(CASE WHEN NOT is_home THEN pts END) AS away_pts
  FROM x GROUP BY game_url
  HAVING count(*) = 2 AND count(DISTINCT team) = 2 AND count(pts) = 2
     AND sum(CASE WHEN is_home THEN 1 ELSE 0 END) = 1
)
SELECT game_url, game_date, season, home_code, away_code, home_pts, away_pts,
       home_pts - away_pts AS margin,
       CASE WHEN home_pts > away_pts THEN 'home' WHEN home_pts < away_pts THEN 'away' ELSE 'tie' END AS winner
FROM p
"""

HOME_COURT_ADVANTAGE_SQL = f"""
WITH r AS ({GAME_RESULTS_SQL})
SELECT season, count(*) AS games, count(*) FILTER (WHERE winner = 'home') AS home_wins,
       count(*) FILTER (WHERE winner = 'home') / count(*) AS home_win_pct,
       avg(margin) AS avg_margin, avg(home_pts + away_pts) AS avg_total
FROM r WHERE season IS NOT NULL GROUP BY season
"""
