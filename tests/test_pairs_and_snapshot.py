"""Head-to-head, season averages, serving features and team lookup against pandas."""

import math

from courtline import schema as S
from courtline.functions.text import WHITE_SPACE
from courtline.operators import analytics as A
from courtline.operators import links as L
from courtline.operators import snapshot as SN
from courtline.operators.games import game_file_load_rows


def test_head_to_head(spark, sf001):
    results = A.game_results(spark, sf001)
    got = {(r["team_a"], r["team_b"]): (r["games"], r["a_wins"], r["b_wins"], r["ties"], r["avg_margin_a"])
           for r in A.head_to_head_of(results).collect()}
    pdf = results.toPandas()
    want = {}
    for r in pdf.itertuples(index=False):
        a, b = sorted([r.home_code, r.away_code])
        m = r.margin if a == r.home_code else -r.margin
        g = want.setdefault((a, b), [0, 0, 0, 0, 0.0])
        g[0] += 1
        g[1] += m > 0
        g[2] += m < 0
        g[3] += m == 0
        g[4] += m
    assert set(got) == set(want)
    for k, (n, aw, bw, t, total) in want.items():
        assert got[k][:4] == (n, aw, bw, t)
        assert math.isclose(got[k][4], total / n, rel_tol=1e-12, abs_tol=1e-12)


def test_team_season_averages(spark, odd):
    games = game_file_load_rows(spark, odd)
    got = {(r["team"], r["season"]): r for r in A.team_season_averages_of(games).collect()}
    pdf = games.where("season is not null").toPandas()
    for (team, season), g in pdf.groupby(["team", "season"]):
        r = got[(team, season)]
        assert r["games"] == len(g)
        for c in A.AVERAGED_STATS:
            want = g[c].mean()
            if math.isnan(want):
                assert r[c] is None
            else:
                assert math.isclose(r[c], want, rel_tol=1e-9)


def test_serving_features_fill_four_factor_slots(spark, sf001):
    snap = SN.team_snapshot_refresh(spark, sf001).toPandas().set_index("team")
    feats = SN.serving_features(spark, sf001).toPandas().set_index("team")
    assert list(feats.columns) == S.FEATURES
    pairs = {"ff_pace": "pace", "ff_efg_pct": "efg_pct", "ff_tov_pct": "tov_pct", "ff_orb_pct": "orb_pct",
             "ff_ft_rate": "ft_rate", "fga": "fga", "def_rtg": "def_rtg"}
    for f, src in pairs.items():
        assert (feats[f].fillna(-1) == snap.loc[feats.index, src].fillna(-1)).all()


def test_team_lookup(spark, sf001):
    got = {r["name"]: (r["found"], r["n_listings"]) for r in SN.team_lookup(spark, sf001).collect()}
    rows = L.schedule_rows(spark, sf001).toPandas()
    names = [n.strip(WHITE_SPACE) for n in list(rows["visitor"].dropna()) + list(rows["home"].dropna())]
    teams = {t.strip(WHITE_SPACE) for t in SN.team_snapshot_refresh(spark, sf001).toPandas()["team"]}
    want = {}
    for n in names:
        want[n] = (n in teams, want.get(n, (None, 0))[1] + 1)
    assert got == want
