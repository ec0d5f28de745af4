"""Analytics queries against pandas brute force over the same rows."""

import datetime as dt
import math

import numpy as np

from courtline import schema as S
from courtline.operators import analytics as A
from courtline.operators import forecast as FC
from courtline.operators import games as G
from courtline.operators.features import feature_matrix
from courtline.operators.snapshot import team_snapshot_refresh
from courtline.sources.tables import read_table


def test_feature_correlations(spark, sf001):
    got = {r["feature"]: r for r in A.feature_correlations(spark, sf001).collect()}
    pdf = feature_matrix(spark, sf001).toPandas()
    for i, c in enumerate(S.FEATURES):
        r = got[c]
        assert r["position"] == i + 1
        assert math.isclose(r["mean_x"], pdf[c].mean(), rel_tol=1e-9)
        if pdf[c].std(ddof=0) == 0:
            assert r["pearson"] is None
        else:
            assert math.isclose(r["pearson"], np.corrcoef(pdf[c], pdf["pts"])[0, 1], rel_tol=1e-7, abs_tol=1e-9)


def test_incomplete_records(spark, odd):
    games = G.game_file_load_rows(spark, odd)
    got = {(r["season"], r["column_name"]): (r["n_rows"], r["n_missing"], r["n_dropped"])
           for r in A.incomplete_records_report_of(games).collect()}
    pdf = games.select("season", S.LABEL, *S.FEATURES).toPandas()
    cols = [S.LABEL] + S.FEATURES
    want = {}
    for season, g in pdf.groupby("season", dropna=False):
        key = None if isinstance(season, float) and math.isnan(season) else season
        miss = g[cols].isna()
        dropped = int(miss.any(axis=1).sum())
        for c in cols:
            if miss[c].sum() > 0:
                want[(key, c)] = (len(g), int(miss[c].sum()), dropped)
    assert got == want


def test_consistency_checks(spark, odd):
    games = G.game_file_load_rows(spark, odd)
    got = {(r["game_url"], r["team"], r["check_name"]) for r in G.consistency_failures_of(games).collect()}
    want = set()
    for r in games.collect():
        def has(*cs):
            return all(r[c] is not None for c in cs)
        k = (r["game_url"], r["team"])
        if has("pts", "fg", "fg3", "ft") and r["pts"] != 2 * r["fg"] + r["fg3"] + r["ft"]:
            want.add(k + ("points",))
        if has("trb", "orb", "drb") and r["trb"] != r["orb"] + r["drb"]:
            want.add(k + ("rebounds",))
        if any(has(a, b) and r[a] > r[b] for a, b in [("fg", "fga"), ("fg3", "fg3a"), ("ft", "fta")]):
            want.add(k + ("made_le_attempted",))
        if has("fg3", "fg") and r["fg3"] > r["fg"]:
            want.add(k + ("threes_in_fg",))
        q = ["q1_points", "q2_points", "q3_points", "q4_points"]
        if has(*q, "pts") and sum(r[c] for c in q) > r["pts"]:
            want.add(k + ("quarters",))
        if has("total_points", "pts") and r["total_points"] != r["pts"]:
            want.add(k + ("total",))
        if has("fg_pct", "fg", "fga") and r["fga"] > 0 and abs(r["fg_pct"] - r["fg"] / r["fga"]) > 0.0005:
            want.add(k + ("pct",))
    assert got == want


def test_fact_conflicts(spark, odd):
    got = {(r["game_url"], r["team"]): (r["n_rows"], r["n_versions"], list(r["differing_columns"]))
           for r in G.fact_conflicts(spark, odd).collect()}
    pdf = read_table(spark, odd, "team_games").toPandas().fillna("\u0000null")
    want = {}
    for key, g in pdf.groupby(["game_url", "team"]):
        if len(g) > 1:
            differing = sorted(c for c in S.GAME_COLUMNS if g[c].nunique() > 1)
            want[key] = (len(g), len(g.drop_duplicates()), differing)
    assert got == want


def test_skipped_games_for_unknown_teams(spark, sf001):
    # A made-up slate: one known matchup and two with invented team names.
    snapshot = team_snapshot_refresh(spark, sf001)
    known = [r["team"] for r in snapshot.limit(2).collect()]
    slate = spark.createDataFrame(
        [(dt.date(2025, 3, 5), known[0], known[1], True), (dt.date(2025, 3, 5), "Nowhere Nomads", known[0], True),
         (dt.date(2025, 3, 5), "Nowhere Nomads", "Lost Llamas", True)],
        "game_date date, visitor string, home string, has_box_score boolean")
    preds, skipped = FC.forecast_of(slate, snapshot, read_table(spark, sf001, "model_store"))
    assert {(r["visitor"], r["missing"]) for r in skipped.collect()} == {("Nowhere Nomads", "visitor"),
                                                                          ("Nowhere Nomads", "both")}
    assert preds.select("visitor", "home").distinct().count() == 1
    assert preds.count() == 2 * 6
