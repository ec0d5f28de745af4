"""Link discovery: season links on the league index, schedule-month URLs, box-score links."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schema as S
from courtline.functions.arrow_pass import python_pass
from courtline.functions.text import join_url, trim_ws
from courtline.sources.tables import is_success, latest_success, read_table, spread, utc_date

log = logging.getLogger(__name__)

_LINKS_SCHEMA = T.StructType([T.StructField("hrefs", T.ArrayType(T.StringType()))])
_GAME = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("box_href", T.StringType()),
])
_SCHEDULE_SCHEMA = T.StructType([
    T.StructField("games", T.ArrayType(_GAME)),
    T.StructField("box_links", T.ArrayType(T.StringType())),
])


def _index_row(html):
    from courtline.functions.html import season_index_links

    return {"hrefs": season_index_links(html)}


def _schedule_row(html):
    from courtline.functions.html import schedule_parts

    parts = schedule_parts(html)
    parts["games"] = [
        {"date_text": d, "visitor": v, "home": h, "box_href": b} for d, v, h, b in parts["games"]
    ]
    return parts


def season_links_of(league_pages: DataFrame, index_url: str = S.LEAGUE_INDEX_URL) -> DataFrame:
    """Season hrefs of the latest usable index page, in page order, unresolved."""
    index = latest_success(league_pages.where(F.col("url") == index_url))
    parsed = python_pass(index, _index_row, ["html"], ["url"], _LINKS_SCHEMA)
    return parsed.select(F.posexplode("hrefs").alias("pos", "href")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "href"
    )


def season_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every season link of the league index page, before filtering."""
    return season_links_of(read_table(spark, folder, "league_pages"))


def season_filter_of(links: DataFrame, first_year: int = S.FIRST_SEASON_YEAR) -> DataFrame:
    """Keep NBA/ABA season links of seasons ending in ``first_year`` or later."""
    m = F.regexp_extract("href", r"(NBA|ABA)_(\d{4})\.html", 0)
    parsed = links.select(
        "position",
        "href",
        F.regexp_extract("href", r"(NBA|ABA)_(\d{4})\.html", 1).alias("league"),
        F.regexp_extract("href", r"(NBA|ABA)_(\d{4})\.html", 2).try_cast("int").alias("season_year"),
        m.alias("m"),
    )
    return parsed.where((F.col("m") != "") & (F.col("season_year") >= first_year)).drop("m")


def season_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Season links of NBA or ABA seasons ending 1977 or later, league and year parsed."""
    return season_filter_of(season_links(spark, folder))


def _schedule_base(href: Column, base: str, relative_root: str = "/leagues/") -> Column:
    """'.html' -> '_games' stem of a season link, resolved against the site.

    Absolute links stay, '//' gets 'https:', '/' paths get the site root, and bare
    relative links are placed under ``relative_root`` of the site.
    """
    games = F.regexp_replace(href, r"\.html", "_games.html")
    resolved = (
        F.when(games.startswith("http"), games)
        .when(games.startswith("//"), F.concat(F.lit("https:"), games))
        .when(games.startswith("/"), F.concat(F.lit(base.rstrip("/")), games))
        .otherwise(F.concat(F.lit(base.rstrip("/") + relative_root), games))
    )
    return F.regexp_replace(resolved, r"\.html$", "")


def schedule_month_urls_of(kept: DataFrame, base: str = S.BASE_URL, months=S.SEASON_MONTHS,
                           relative_root: str = "/leagues/") -> DataFrame:
    """Nine monthly schedule URLs per kept season link, October to June."""
    stem = _schedule_base(F.col("href"), base, relative_root)
    out = kept.select(
        stem.alias("stem"), "season_year", F.explode(F.array(*[F.lit(m) for m in months])).alias("month")
    ).select(F.concat("stem", F.lit("-"), "month", F.lit(".html")).alias("url"), "season_year", "month")
    return out.dropDuplicates(["url"])


def schedule_month_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly schedule page URLs of every kept season."""
    return schedule_month_urls_of(season_filter(spark, folder))


def season_link_discovery_of(league_pages: DataFrame, base: str = S.BASE_URL) -> DataFrame:
    # Discovery resolves links the way a browser does against the site root page.
    urls = schedule_month_urls_of(season_filter_of(season_links_of(league_pages)), base, relative_root="/")
    return urls.select("url", F.col("season_year").alias("season"), "month")


def season_link_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule-month URLs of every season ending 1977 or later, from the landed index."""
    return season_link_discovery_of(read_table(spark, folder, "league_pages"))


def write_schedule_url_list(urls: DataFrame, path: str) -> int:
    """Overwrite the schedule URL list (one URL per line); logs an error when it is empty."""
    out = urls.select("url").orderBy("url")
    out.write.mode("overwrite").text(path)
    n = urls.sparkSession.read.text(path).count()
    if n == 0:
        log.error("no season link found on the league index page")
    return n


def parse_schedule_pages(pages: DataFrame) -> DataFrame:
    """Every successful schedule fetch -> (url, fetched_at, games, box_links)."""
    ok = spread(pages.where(is_success()).select("url", "fetched_at", "html"))
    return python_pass(ok, _schedule_row, ["html"], ["url", "fetched_at"], _SCHEDULE_SCHEMA)


def boxscore_links_of(parsed_schedule: DataFrame, base: str = S.BASE_URL) -> DataFrame:
    href = F.col("href")
    link = F.when(href.startswith("/"), F.concat(F.lit(base.rstrip("/")), href)).otherwise(href)
    return parsed_schedule.select(
        F.col("url").alias("page_url"), "fetched_at", F.explode("box_links").alias("href")
    ).select("page_url", "fetched_at", link.alias("link"))


def boxscore_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every 'Box Score' link of every successful schedule fetch, repeats kept."""
    return boxscore_links_of(parse_schedule_pages(read_table(spark, folder, "schedule_pages")))


def boxscore_link_harvest_of(parsed_schedule: DataFrame, base: str = S.BASE_URL) -> DataFrame:
    """Distinct resolved box-score URLs with fetch and anchor counts.

    Links are resolved and counted per fetch row in-row (a page lists at most a few
    dozen), so identical repeated fetch rows count separately and a single shuffle on
    the URL, partially aggregated per map task, gives the totals.
    """
    resolved = F.transform("box_links", lambda h: join_url(h, base))
    per_fetch = parsed_schedule.select(resolved.alias("links")).select(
        "links", F.explode(F.array_distinct("links")).alias("url")
    ).select("url", F.size(F.filter("links", lambda x: x == F.col("url"))).alias("n"))
    return per_fetch.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.sum("n").cast("bigint").alias("n_links")
    )


def boxscore_link_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct box-score URLs found on landed schedule pages with fetch and link counts."""
    return boxscore_link_harvest_of(parse_schedule_pages(read_table(spark, folder, "schedule_pages")))


def append_new_game_urls(harvest: DataFrame, url_list_path: str) -> DataFrame:
    """Append harvested URLs that the game URL list does not hold yet; returns the new ones."""
    from courtline.session import path_exists

    spark = harvest.sparkSession
    new = harvest.select("url")
    if path_exists(spark, url_list_path):
        existing = spark.read.text(url_list_path).select(trim_ws(F.col("value")).alias("url"))
        new = new.join(existing, "url", "left_anti")
    new = new.cache()
    new.count()  # materialise before the list grows, so the result never sees its own appends
    new.write.mode("append").text(url_list_path)
    return new


def schedule_url_for(run_date: Column, base: str = S.BASE_URL) -> Column:
    """Schedule page URL listing a date's games: season year + 1 from October on."""
    year = F.when(F.month(run_date) >= 10, F.year(run_date) + 1).otherwise(F.year(run_date))
    month = F.lower(F.date_format(run_date, "MMMM"))
    return F.format_string(base.rstrip("/") + "/leagues/NBA_%d_games-%s.html", year, month)


def schedule_url_for_date(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule URL for every distinct UTC fetch date of the schedule pages, as run dates."""
    dates = read_table(spark, folder, "schedule_pages").select(utc_date(F.col("fetched_at")).alias("run_date"))
    return dates.distinct().select("run_date", schedule_url_for(F.col("run_date")).alias("url"))


def _parse_listing_date(text: Column) -> Column:
    """'Wed, Mar 5, 2025' -> date (weekday ignored, day not padded); null otherwise."""
    body = F.regexp_extract(text, r"^(?:[A-Za-z]+, )?([A-Z][a-z]{2} \d{1,2}, \d{4})$", 1)
    return F.when(body != "", F.try_to_date(body, "MMM d, yyyy"))


def schedule_rows_of(parsed_schedule: DataFrame, base: str = S.BASE_URL) -> DataFrame:
    games = parsed_schedule.select("url", F.inline("games"))
    out = games.select(
        _parse_listing_date(F.col("date_text")).alias("game_date"),
        "visitor",
        "home",
        F.when(F.col("box_href").isNotNull(), join_url(F.col("box_href"), base)).alias("box_url"),
        "date_text",
        "url",
    ).where(F.col("game_date").isNotNull())
    return out


def schedule_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct games listed on landed schedule pages: date, visitor, home, box-score URL."""
    rows = schedule_rows_of(parse_schedule_pages(read_table(spark, folder, "schedule_pages")))
    return rows.groupBy("game_date", "visitor", "home", "box_url").agg(F.min("date_text").alias("date_text"))


# Schedule page URL for every UTC fetch date stated in SQL (DuckDB dialect), for tests.
SCHEDULE_URL_FOR_DATE_SQL = """
SELECT run_date,
       'https://hoopsarchive.example/leagues/NBA_'
         || CAST(year(run_date) + CASE WHEN month(run_date) >= 10 THEN 1 ELSE 0 END AS VARCHAR)
         || '_games-' || lower(strftime(run_date, '%B')) || '.html' AS url
FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS run_date FROM schedule_pages)
"""
