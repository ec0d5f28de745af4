"""Audit, coverage, overtime and wide predictions against pandas over the same rows."""

from courtline.functions.text import WHITE_SPACE
from courtline.operators import analytics as A
from courtline.operators import extract as X
from courtline.operators import forecast as FC
from courtline.operators import frontier as FR
from courtline.operators import links as L
from courtline.sources.tables import read_table


def test_load_audit_counts(spark, odd):
    got = {(r["stage"], r["metric"]): r["value"] for r in FR.load_audit(spark, odd).collect()}
    lines = read_table(spark, odd, "url_lines").toPandas()["line"].map(lambda s: s.strip(WHITE_SPACE))
    frontier = read_table(spark, odd, "frontier").toPandas()
    pages = read_table(spark, odd, "box_pages").toPandas()
    games = read_table(spark, odd, "team_games").toPandas().fillna("\u0000null")
    done = frontier.assign(d=frontier["scraped_status"] == 1).groupby("game_url")["d"].any()
    ok = (pages["status"] == 200) & pages["html"].notna()
    per_key = games.drop_duplicates().groupby(["game_url", "team"]).size()
    urls = set(lines[lines != ""])
    want = {
        ("links", "lines"): len(lines), ("links", "blank_lines"): int((lines == "").sum()),
        ("links", "distinct_urls"): len(urls),
        ("frontier", "rows"): len(frontier), ("frontier", "distinct_urls"): len(done),
        ("frontier", "pending_urls"): int((~done).sum()), ("frontier", "new_urls"): len(urls - set(done.index)),
        ("pages", "fetch_rows"): len(pages), ("pages", "failed_rows"): int((~ok).sum()),
        ("pages", "distinct_urls"): pages["url"].nunique(),
        ("pages", "urls_without_success"): int((~ok.groupby(pages["url"]).any()).sum()),
        ("files", "rows"): len(games), ("files", "distinct_rows"): len(games.drop_duplicates()),
        ("files", "distinct_keys"): len(per_key), ("files", "conflicting_keys"): int((per_key > 1).sum()),
    }
    assert got == want


def test_overtime_games_from_line_scores(spark, sf001):
    lines = X.line_scores(spark, sf001).toPandas()
    got = {r["url"]: (r["periods"], r["max_total"], r["min_total"], r["tied_after_regulation"])
           for r in A.overtime_games_of(X.line_scores(spark, sf001)).collect()}
    want = {}
    for url, g in lines.groupby("url"):
        if g["overtime_periods"].max() > 0:
            reg = g[["q1", "q2", "q3", "q4"]].sum(axis=1, min_count=4)
            tied = bool(reg.iloc[0] == reg.iloc[1]) if len(g) == 2 and reg.notna().all() else None
            want[url] = (4 + int(g["overtime_periods"].max()), int(g["total"].max()), int(g["total"].min()), tied)
    assert got == want and len(got) > 0


def test_season_coverage_counts(spark, sf001):
    got = {(r["season_year"], r["month"]): (r["listed"], r["with_page"], r["with_facts"], r["missing"])
           for r in A.season_coverage(spark, sf001).collect()}
    rows = L.schedule_rows(spark, sf001).where("box_url is not null").toPandas()
    pages = read_table(spark, sf001, "box_pages").toPandas()
    landed = set(pages[(pages["status"] == 200) & pages["html"].notna()]["url"])
    facts = set(read_table(spark, sf001, "team_games").toPandas()["game_url"])
    rows["season_year"] = rows["game_date"].map(lambda d: d.year + (1 if d.month >= 10 else 0))
    rows["month"] = rows["game_date"].map(lambda d: d.month)
    want = {}
    for key, g in rows.groupby(["season_year", "month"]):
        urls = set(g["box_url"])
        want[key] = (len(urls), len(urls & landed), len(urls & facts), len(urls - landed - facts))
    assert got == want


def test_wide_predictions_pair_sides(spark, sf001):
    long = FC.daily_score_forecast(spark, sf001).toPandas()
    wide = FC.predictions_wide_of(spark.createDataFrame(long)).toPandas()
    assert len(wide) * 2 == len(long)
    for r in wide.itertuples(index=False):
        sides = long[(long.visitor == r.visitor) & (long.home == r.home) & (long.model == r.model)]
        assert sides[sides.side == "visitor"]["predicted_score"].iloc[0] == r.visitor_score
        assert sides[sides.side == "home"]["predicted_score"].iloc[0] == r.home_score
        assert r.matchup == f"{r.visitor} vs {r.home}"


def test_frontier_pending_cap_in_code_point_order(spark, odd):
    got = [r["game_url"] for r in FR.frontier_pending(spark, odd, n=25).collect()]
    frontier = read_table(spark, odd, "frontier").toPandas()
    done = frontier.assign(d=frontier["scraped_status"] == 1).groupby("game_url")["d"].any()
    want = sorted(done[~done].index)[:25]
    assert sorted(got) == want
