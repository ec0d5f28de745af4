"""Models of spans of seasons, roster features and projected records against plain Python, on made-up rows."""

import datetime as dt
import random
from statistics import fmean

import numpy as np
import pytest

from courtline.operators.players import COUNTS
from courtline.plans.projection import games_to_come, open_games_of, records_of, season_projection_of
from courtline.plans.season_windows import run_season_windows


def ridge_errors(train, test):
    x, y = train[:, :-1], train[:, -1]
    mean, scale = x.mean(0), np.where(x.std(0) == 0, 1.0, x.std(0))
    z = (x - mean) / scale
    w = np.linalg.solve(z.T @ z + np.eye(z.shape[1]), z.T @ (y - y.mean()))
    e = test[:, -1] - y.mean() - (test[:, :-1] - mean) / scale @ w
    return abs(e).mean(), (e * e).mean() ** 0.5


def test_windows_match_ridge_on_each_span(spark, tmp_path):
    draw = np.random.default_rng(4)
    data = {f"s{i}": np.column_stack([draw.normal(1000, 2, n), draw.random(n), np.full(n, 0.3), draw.normal(100, 9, n)]) for i, n in enumerate([9, 40, 7, 1, 30])}
    rows = spark.createDataFrame([(s, *map(float, r)) for s, m in data.items() for r in m], "season string, a double, b double, c double, pts double").repartition(5)
    found = {(r["season"], r["seasons_back"]): r for r in run_season_windows(rows, str(tmp_path), windows=(1, 2, 9), features=["a", "b", "c"]).collect()}
    seasons = sorted(data)
    assert set(found) == {(s, w) for s in seasons[1:] for w in (1, 2, 9)}
    for (season, w), r in found.items():
        i = seasons.index(season)
        used = seasons[max(0, i - w):i]
        train = np.vstack([data[s] for s in used])
        assert (r["first_season"], r["n_train"], r["n_test"]) == (used[0], len(train), len(data[season]))
        assert (r["mae"], r["rmse"]) == pytest.approx(ridge_errors(train, data[season]), rel=1e-6)
    for season in seasons[1:]:
        least = min(found[season, w]["mae"] for w in (1, 2, 9))
        best = next(w for w in (1, 2, 9) if found[season, w]["mae"] <= least * (1 + 1e-6))
        assert [w for w in (1, 2, 9) if found[season, w]["best"]] == [best]
    assert spark.read.parquet(f"{tmp_path}/models").count() == 12
    assert run_season_windows(rows.where("season = 's0'"), f"{tmp_path}/one", features=["a"]).count() == 0


def made_up_game(draw, n):
    day = dt.date(2024, 11, 1) + dt.timedelta(draw.randint(0, 12))
    game = {"url": f"g{n}", "day": day, "season": draw.choice([2024, 2025]), "teams": {}}
    game["day"] = day.replace(year=game["season"] - 1)
    for team in draw.sample(["AAA", "BBB", "CCC"], 2):
        players = {p: {c: draw.choice(["", draw.randint(0, 9)]) for c in COUNTS} | {"mp": draw.choice(["", "0:00", "9:30", "20:00"])} for p in draw.sample("pqrstu", 4)}
        game["teams"][team] = ({c: draw.randint(1, 99) for c in COUNTS}, players)
    return game


def html(game):
    def cells(stats):
        return "".join(f'<td data-stat="{k}">{v}</td>' for k, v in stats.items())

    tables = "".join(
        f'<table id="box-{team}-game-basic"><tbody>'
        + "".join(f'<tr><th data-stat="player"><a href="/players/{p}.html">{p}</a></th>{cells(s)}</tr>' for p, s in players.items())
        + f"</tbody><tfoot><tr>{cells(totals)}</tr></tfoot></table>" for team, (totals, players) in game["teams"].items()
    )
    return f'<div class="scorebox_meta"><div>{game["day"]:%B} {game["day"].day}, {game["day"].year}</div></div>{tables}'


def form(history, key, game, stat):
    values = [v for k, g, stats in history if k == key and g["season"] == game["season"] and g["day"] < game["day"] for v in [stats[stat]] if v != ""]
    return fmean(values) if values else None


def test_projected_records(spark):
    names = spark.createDataFrame([("OWL", "Owls"), ("ELK", "Elks"), ("COD", "Cods")], "team string, name string")
    results = spark.createDataFrame([("OWL", "ELK", 3), ("OWL", "ELK", -1), ("ELK", "OWL", -9), ("ELK", "OWL", 0)], "home_code string, away_code string, margin int")
    records = records_of(results, names)
    assert {tuple(r) for r in records.collect()} == {("Owls", 2, 1), ("Elks", 1, 2)}
    day = dt.date(2026, 4, 13)
    listed = [(day, "Owls ", "Elks", "u"), (day, "Owls", "Elks", None), (day + dt.timedelta(1), "Elks", "Owls", None), (day, "Cods", "Owls", None), (day, "Newts", "Cods", None), (day - dt.timedelta(1), "Owls", "Cods", None)]
    games = games_to_come(spark.createDataFrame(listed, "game_date date, visitor string, home string, box_url string"), day, dt.date(2026, 6, 30))
    assert games.count() == 4
    scores = spark.createDataFrame([("Owls", "m", 100.0), ("Elks", "m", 99.0), ("Cods", "m", None), ("Idle", "m", 1.0), ("Owls", "n", 5.0), ("Elks", "n", 5.0), ("Cods", "n", 7.0)], "team string, model string, predicted_score double")
    assert [r["missing_team"] for r in open_games_of(games, scores).collect()] == ["Newts"]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in season_projection_of(records, games, scores).collect()}
    assert found == {
        ("Owls", "m"): (2, 1, 3, 2, 0, 1, 0.8), ("Elks", "m"): (1, 2, 2, 0, 2, 0, 0.2), ("Cods", "m"): (0, 0, 2, 0, 0, 2, None), ("Idle", "m"): (0, 0, 0, 0, 0, 0, None),
        ("Owls", "n"): (2, 1, 3, 0, 1, 2, 0.5), ("Elks", "n"): (1, 2, 2, 0, 0, 2, pytest.approx(1 / 3)), ("Cods", "n"): (0, 0, 2, 1, 0, 1, 1.0),
    }
