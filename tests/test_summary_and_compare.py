"""Summary-table cells and scraped-vs-computed averages against pandas over the same pages."""

import math

from courtline.functions import html as H
from courtline.operators import snapshot as SN
from courtline.operators.analytics import team_season_averages_of
from courtline.operators.games import game_file_load_rows
from courtline.sources.tables import read_table


def test_summary_cells_use_latest_fetch_of_each_season_page(spark, sf001):
    got = {(r["url"], r["row_number"], r["stat"]): (r["label"], r["value"])
           for r in SN.summary_table_cells(spark, sf001, "advanced-team").collect()}
    pages = read_table(spark, sf001, "league_pages").toPandas()
    pages = pages[pages["url"].str.contains(r"NBA_\d{4}\.html$") & (pages["status"] == 200) & pages["html"].notna()]
    latest = pages.sort_values(["fetched_at", "html"]).groupby("url").tail(1)
    want = {}
    for r in latest.itertuples(index=False):
        for row, stat, label, value, _ in H.table_cells(r.html, "advanced-team") or []:
            want[(r.url, row, stat)] = (label, value)
    assert got == want and len(got) > 0


def test_snapshot_vs_games(spark, sf001):
    got = {(r["team"], r["stat"]): (r["scraped"], r["computed"]) for r in SN.snapshot_vs_games(spark, sf001).collect()}
    games = game_file_load_rows(spark, sf001)
    season = games.where("season = '2024-2025'").toPandas()
    avgs = team_season_averages_of(games).where("season = '2024-2025'").toPandas().set_index("team")
    home = season[season.apply(lambda r: r["game_url"].endswith(f"{r['team']}.html"), axis=1)]
    counts = home.dropna(subset=["home_team"]).groupby(["team", "home_team"]).size().reset_index(name="n")
    counts = counts.sort_values(["n", "home_team"], ascending=[False, True])
    code_name = counts.groupby("team").head(1).set_index("team")["home_team"]
    name_code = {}
    for code, name in sorted(code_name.items()):
        name_code.setdefault(name, code)
    snap = SN.team_snapshot_refresh(spark, sf001).toPandas()
    assert len(got) == len(snap) * len(SN.COMPARED_STATS)
    for r in snap.itertuples(index=False):
        code = name_code.get(r.team)
        for stat in SN.COMPARED_STATS:
            scraped, computed = got[(r.team, stat)]
            assert scraped == getattr(r, stat) or (scraped is None and getattr(r, stat) != getattr(r, stat))
            if code is None:
                assert computed is None
            else:
                assert math.isclose(computed, avgs.loc[code, stat], rel_tol=1e-9)
