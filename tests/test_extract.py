"""Extraction operators on made-up page rows, including the odd cases of the landed data."""

import datetime as dt

from courtline.operators import extract as X
from pages import box_page


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, status int, fetched_at timestamp, html string")


T0 = dt.datetime(2025, 3, 6, 12, 0)


def test_team_rows_types_dates_and_overtime_total(spark):
    page = box_page(line_cells={"AAA": ["25", "25", "25", "25", "12", "112"], "BBB": ["20", "20", "20", "40", "10", "110"]},
                    date_line="October 21, 1976")
    rows = X.team_game_rows_of(X.parse_box_pages(_pages(spark, [("u1", 200, T0, page)]))).collect()
    assert len(rows) == 2
    r = {x["team"]: x for x in rows}
    assert r["AAA"]["total_points"] == 112 and r["AAA"]["q4_points"] == 25
    assert r["AAA"]["game_date"] == dt.date(1976, 10, 21) and r["AAA"]["season"] == "1976-1977"
    assert r["AAA"]["home_team"] == "Beta Bears" and r["AAA"]["away_team"] == "Alpha Owls"
    assert r["AAA"]["ts_pct"] == 0.575 and r["AAA"]["ff_efg_pct"] == 0.519
    assert r["AAA"]["usg_pct"] is None


def test_latest_fetch_wins_and_rejects(spark):
    old = box_page(basic={"AAA": {"pts": "1"}, "BBB": {"pts": "2"}})
    new = box_page(basic={"AAA": {"pts": "91"}, "BBB": {"pts": "92"}})
    one_team = box_page(teams_html='<strong><a href="/t">Solo</a></strong>')
    rows = [
        ("u1", 200, T0, old), ("u1", 200, T0 + dt.timedelta(hours=1), new), ("u1", 500, T0 + dt.timedelta(hours=2), None),
        ("u2", 404, T0, "<html>not found</html>"), ("u3", 200, T0, one_team),
        ("u4", 200, T0, "<html><div class='scorebox'><strong><a>A</a></strong><strong><a>B</a></strong></div></html>"),
    ]
    pages = _pages(spark, rows)
    from courtline.sources.tables import latest_success

    parsed = X.parse_box_pages(latest_success(pages))
    pts = {r["team"]: r["pts"] for r in X.team_game_rows_of(parsed).collect()}
    assert pts == {"AAA": 91, "BBB": 92}
    rejects = {r["url"]: r["reason"] for r in X.rejects_of(pages, parsed).collect()}
    assert rejects == {"u2": "no_success", "u3": "teams", "u4": "no_tables"}


def test_dates_without_time_and_garbage(spark):
    rows = [("a", 200, T0, box_page(date_line="March 5, 1983")), ("b", 200, T0, box_page(date_line="sometime soon")),
            ("c", 200, T0, box_page(date_line="8:00 PM, February 30, 2001"))]
    got = {r["url"]: (r["game_date"], r["season"]) for r in X.game_dates_of(X.parse_box_pages(_pages(spark, rows))).collect()}
    assert got == {"a": (dt.date(1983, 3, 5), "1982-1983"), "b": (None, None), "c": (None, None)}


def test_repeated_fetches_never_repeat_rows(spark, sf001):
    rows = X.team_game_rows(spark, sf001)
    assert rows.count() == rows.select("game_url", "team").distinct().count()


def test_pages_without_a_line_score_give_rows_with_nulls(spark):
    whole = box_page()
    start, end = whole.index("<!--\n<table id=\"line_score\""), whole.index("-->") + 3
    pages = [
        ("no line score", 200, T0, whole[:start] + whole[end:]),
        ("one team", 200, T0, box_page(line_cells={"AAA": ["25", "25", "25", "25", "100"]})),
        ("bare", 200, T0, box_page(four=False, advanced=False, line_cells={"ZZZ": ["1", "1", "1", "1", "4"]})),
    ]
    rows = X.team_game_rows_of(X.parse_box_pages(_pages(spark, pages))).collect()
    points = {(r["game_url"], r["team"]): r["q1_points"] for r in rows}
    assert points == {
        ("no line score", "AAA"): None, ("no line score", "BBB"): None,
        ("one team", "AAA"): 25, ("one team", "BBB"): None, ("bare", "AAA"): None, ("bare", "BBB"): None,
    }
