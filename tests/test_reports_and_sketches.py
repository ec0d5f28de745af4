"""Report text against Python formatting, and approximate queries against exact answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from courtline.operators import analytics as A
from courtline.operators import forecast as FC
from courtline.operators.games import game_file_load_rows
from courtline.sources.tables import read_table


def _python_block(visitor, home, rows):
    title = f"Game: {visitor} vs {home}"
    spare = max(60 - len(title), 0)
    out = ["=" * 60, " " * (spare // 2) + title + " " * (spare - spare // 2), "=" * 60]
    out.append(f"{'Team':<25} {'Model':<25} Predicted Score")
    out.append(f"{'-' * 25} {'-' * 25} {'-' * 15}")
    for team, label, score in rows:
        out.append(f"{team:<25} {label:<25} {score:10.1f}")
    out.append("=" * 60)
    return "\n".join(out) + "\n"


def test_prediction_block_matches_python_formatting(spark):
    # Made-up predictions; 110.25 and 2.675 sit on rounding ties of their binary values.
    rows = [
        (dt.date(2025, 3, 5), "Alpha Owls", "Beta Bears", "visitor", "Alpha Owls", "ridge_regression", 110.25),
        (dt.date(2025, 3, 5), "Alpha Owls", "Beta Bears", "visitor", "Alpha Owls", "multi-layer_perceptron", 2.675),
        (dt.date(2025, 3, 5), "Alpha Owls", "Beta Bears", "home", "Beta Bears", "linear_regression", -0.05),
        (dt.date(2025, 3, 5), "Alpha Owls", "Beta Bears", "home", "Beta Bears", "sgdregressor", 1234.56),
    ]
    preds = spark.createDataFrame(rows, "game_date date, visitor string, home string, side string, team string, "
                                        "model string, predicted_score double")
    block = FC.prediction_report_of(FC.predictions_long_of(preds)).first()["block"]
    expected = _python_block("Alpha Owls", "Beta Bears", [
        ("Alpha Owls", "Multi-Layer Perceptron", 2.675), ("Alpha Owls", "Ridge Regression", 110.25),
        ("Beta Bears", "Linear Regression", -0.05), ("Beta Bears", "Sgdregressor", 1234.56),
    ])
    assert block == expected


def test_metric_lines_match_python_formatting(spark):
    m = spark.createDataFrame([("support_vector_regression", 0.44675, 0.42051694, 0.6484, 0.99725)],
                              "model string, mae double, mse double, rmse double, r2 double")
    line = FC.metrics_lines_of(m).first()["line"]
    want = (f"{'Support Vector Regression':<30}{'all clean rows':<40}{0.44675:<10.4f}{0.42051694:<15.4f}"
            f"{0.6484:<15.4f}{0.99725:<10.4f}")
    assert line == want


def test_quantiles_within_rank_error(spark, sf001):
    got = A.points_quantiles_approx(spark, sf001).collect()
    pdf = game_file_load_rows(spark, sf001).where("season is not null and pts is not null").select(
        "season", "pts").toPandas()
    by_season = {s: sorted(g["pts"]) for s, g in pdf.groupby("season")}
    for r in got:
        values = by_season[r["season"]]
        n = len(values)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["pts_q"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_distinct_counts_within_two_percent(spark, sf001):
    got = {(r["source"], r["season"]): r["approx_distinct"] for r in A.distinct_games_approx(spark, sf001).collect()}
    tg = read_table(spark, sf001, "team_games").where(F.col("season") != "N/A")
    exact = {("files", r["season"]): r["n"] for r in tg.groupBy("season").agg(F.count_distinct("game_url").alias("n")).collect()}
    bp = read_table(spark, sf001, "box_pages").where("status = 200").select(
        "url", A.season_from_box_url(F.col("url")).alias("season"))
    exact.update({("pages", r["season"]): r["n"] for r in bp.groupBy("season").agg(F.count_distinct("url").alias("n")).collect()})
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.02 * v, 1)


def test_top_scoring_against_pandas(spark, odd):
    games = game_file_load_rows(spark, odd)
    got = sorted((r["season"], r["rank"], r["game_url"], r["team"]) for r in A.top_scoring_games_of(games).collect())
    pdf = games.where("season is not null and pts is not null").select("season", "game_url", "team", "pts").toPandas()
    pdf = pdf.sort_values(["season", "pts", "game_url", "team"], ascending=[True, False, True, True])
    pdf["rank"] = pdf.groupby("season").cumcount() + 1
    want = sorted((s, int(k), u, t) for s, k, u, t in pdf[pdf["rank"] <= 10][["season", "rank", "game_url", "team"]].itertuples(index=False))
    assert got == want


def test_standings_ranks_dense_and_ordered(spark, sf001):
    pdf = A.team_standings(spark, sf001).toPandas()
    for _, g in pdf.groupby("season"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        keys = list(zip(-g["win_pct"], -(g["points_for"] - g["points_against"]), g["team"]))
        assert keys == sorted(keys)


def test_page_rejects_match_parts(spark, sf001):
    from courtline.operators import extract as X

    rejects = {r["url"]: r["reason"] for r in X.page_rejects(spark, sf001).collect()}
    teams = {r["url"]: r["n_teams"] for r in X.game_teams(spark, sf001).collect()}
    assert all(teams[u] < 2 for u, why in rejects.items() if why == "teams")
    pages = read_table(spark, sf001, "box_pages").toPandas()
    ok_urls = set(pages[(pages.status == 200) & pages.html.notna()].url)
    assert {u for u, why in rejects.items() if why == "no_success"} == set(pages.url) - ok_urls
