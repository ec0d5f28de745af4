"""Link discovery on a made-up league index and schedule-URL dates at season boundaries."""

import datetime as dt

from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators import links as L

INDEX_URL = "https://hoopsarchive.example/leagues/"


def _index_page(hrefs):
    # Made-up index rows: one season link per row header, plus decoys that must not count.
    rows = "".join(
        f'<tr><th scope="row" class="left " data-stat="season"><a href="{h}">x</a></th></tr>' for h in hrefs
    )
    decoys = ('<tr><th scope="col" class="left" data-stat="season"><a href="/leagues/NBA_2001.html">c</a></th></tr>'
              '<tr><th scope="row" class="left" data-stat="season">2030-31</th></tr>')
    return f"<html><body><table>{rows}{decoys}</table></body></html>"


def _league_pages(spark, hrefs):
    t0 = dt.datetime(2025, 1, 5, 9, 0)
    rows = [(INDEX_URL, 503, t0, None), (INDEX_URL, 200, t0 + dt.timedelta(minutes=5), _index_page(hrefs))]
    return spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, html string")


def test_season_filter_and_month_urls(spark):
    hrefs = ["/leagues/NBA_1976.html", "/leagues/NBA_1977.html", "https://hoopsarchive.example/leagues/ABA_1978.html",
             "/leagues/BAA_1949.html", "/leagues/nba_1990.html", "//hoopsarchive.example/leagues/NBA_2000.html",
             "NBA_2001.html", "/leagues/NBA_1977.html"]
    pages = _league_pages(spark, hrefs)
    links = L.season_links_of(pages)
    assert [r["href"] for r in links.orderBy("position").collect()] == hrefs
    kept = L.season_filter_of(links)
    got = sorted((r["league"], r["season_year"]) for r in kept.collect())
    assert got == [("ABA", 1978), ("NBA", 1977), ("NBA", 1977), ("NBA", 2000), ("NBA", 2001)]
    urls = L.schedule_month_urls_of(kept)
    assert urls.count() == 4 * 9
    months = {r["month"] for r in urls.collect()}
    assert months == set(S.SEASON_MONTHS)
    by_year = {r["season_year"]: r["url"] for r in urls.where(F.col("month") == "june").collect()}
    assert by_year[2000] == "https://hoopsarchive.example/leagues/NBA_2000_games-june.html"
    assert by_year[2001] == "https://hoopsarchive.example/leagues/NBA_2001_games-june.html"
    discovered = {r["url"] for r in L.season_link_discovery_of(pages).collect()}
    assert "https://hoopsarchive.example/NBA_2001_games-october.html" in discovered
    assert "https://hoopsarchive.example/leagues/NBA_1977_games-october.html" in discovered


def test_schedule_url_for_season_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2024, 10, 1),), (dt.date(2025, 9, 30),), (dt.date(2025, 3, 5),)], "d date")
    got = [r[0] for r in df.select(L.schedule_url_for(F.col("d"))).collect()]
    assert got == [
        "https://hoopsarchive.example/leagues/NBA_2025_games-october.html",
        "https://hoopsarchive.example/leagues/NBA_2025_games-september.html",
        "https://hoopsarchive.example/leagues/NBA_2025_games-march.html",
    ]


def test_schedule_rows_parse_unpadded_days_and_drop_bad_dates(spark):
    html = (
        '<table><tr><th data-stat="date_game">Wed, Mar 5, 2025</th><td data-stat="visitor_team_name">A </td>'
        '<td data-stat="home_team_name">B</td><td><a href="/boxscores/g1.html">Box Score</a></td></tr>'
        '<tr><th data-stat="date_game">Playoffs</th></tr>'
        '<tr><th data-stat="date_game">Thu, Mar 6, 2025</th><td data-stat="visitor_team_name">C</td>'
        '<td data-stat="home_team_name">D</td></tr></table>'
    )
    pages = spark.createDataFrame([("p", 200, dt.datetime(2025, 3, 7), html), ("p", 200, dt.datetime(2025, 3, 8), html)],
                                  "url string, status int, fetched_at timestamp, html string")
    rows = L.schedule_rows_of(L.parse_schedule_pages(pages)).select("game_date", "visitor", "home", "box_url").distinct()
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(dt.date(2025, 3, 5), "A", "B", "https://hoopsarchive.example/boxscores/g1.html"),
                   (dt.date(2025, 3, 6), "C", "D", None)]


def test_boxscore_links_keep_repeats(spark, odd):
    from collections import Counter

    from courtline.functions import html as H
    from courtline.sources.tables import read_table

    got = Counter((r["page_url"], r["link"]) for r in L.boxscore_links(spark, odd).collect())
    pages = read_table(spark, odd, "schedule_pages").toPandas()
    pages = pages[(pages["status"] == 200) & pages["html"].notna()]
    want = Counter()
    for r in pages.itertuples(index=False):
        for href in H.schedule_parts(r.html)["box_links"]:
            link = "https://hoopsarchive.example" + href if href.startswith("/") else href
            want[(r.url, link)] += 1
    assert got == want
