"""Latest-fetch choice and exploded extraction blocks against pandas over the same pages."""

from courtline.functions import html as H
from courtline.operators import extract as X
from courtline.sources.tables import latest_pages_query, read_table


def _latest(spark, folder):
    pages = read_table(spark, folder, "box_pages").toPandas()
    ok = pages[(pages["status"] == 200) & pages["html"].notna()]
    return pages, ok.sort_values(["fetched_at", "html"]).groupby("url").tail(1)


def test_latest_pages_counts(spark, odd):
    got = {r["url"]: (r["fetched_at"], r["n_fetches"], r["n_failed"]) for r in latest_pages_query(spark, odd).collect()}
    pages, latest = _latest(spark, odd)
    failed = ~((pages["status"] == 200) & pages["html"].notna())
    want = {}
    for r in latest.itertuples(index=False):
        rows = pages[pages["url"] == r.url]
        want[r.url] = (r.fetched_at.to_pydatetime(), len(rows), int(failed[rows.index].sum()))
    assert got == want


def test_blocks_match_page_helper(spark, sf001):
    _, latest = _latest(spark, sf001)
    want = {"basic": set(), "advanced": set(), "four_factors": set()}
    for r in latest.itertuples(index=False):
        parts = H.box_score_parts(r.html)
        for block in want:
            want[block] |= {(r.url, t, s, v) for t, s, v in parts[block]}
    for block, fn in [("basic", X.basic_totals), ("advanced", X.advanced_totals), ("four_factors", X.four_factors)]:
        got = {tuple(r) for r in fn(spark, sf001).collect()}
        assert got == want[block], block


def test_teams_and_dates_match_page_helper(spark, sf001):
    _, latest = _latest(spark, sf001)
    teams = {r["url"]: (r["away_team"], r["home_team"], r["n_teams"]) for r in X.game_teams(spark, sf001).collect()}
    dates = {r["url"]: r["date_text"] for r in X.game_dates(spark, sf001).collect()}
    for r in latest.itertuples(index=False):
        parts = H.box_score_parts(r.html)
        found = parts["teams"]
        two = len(found) >= 2
        assert teams[r.url] == ((found[0] if two else None), (found[1] if two else None), len(found))
        assert dates[r.url] == parts["date_text"]
