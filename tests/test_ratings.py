"""Team ratings against a dense solution, on made-up results."""

import random

import numpy as np
import pytest

from courtline.operators.ratings import team_strength_ratings_of

SCHEMA = "season string, home_code string, away_code string, margin int"


def dense(games):
    """Least-norm solution of a season's equations, which centres every linked group."""
    teams = sorted({t for h, a, _ in games for t in (h, a)})
    at = {t: i for i, t in enumerate(teams)}
    matrix, total, n = np.zeros((len(teams),) * 2), np.zeros(len(teams)), np.zeros(len(teams))
    for home, away, margin in games:
        for one, other, sign in ((at[home], at[away], 1), (at[away], at[home], -1)):
            matrix[one, one] += 1
            matrix[one, other] -= 1
            total[one] += sign * margin
            n[one] += 1
    rating = np.linalg.lstsq(matrix, total, rcond=1e-12)[0]
    return {t: (int(n[i]), total[i] / n[i], rating[i] - total[i] / n[i], rating[i]) for t, i in at.items()}


@pytest.fixture(scope="module")
def seasons():
    draw = random.Random(2)
    rounds = {"busy": [(*draw.sample("ABCDEFGHIJKL", 2), draw.randint(-30, 30)) for _ in range(300)]}
    rounds["apart"] = [("A", "B", 7), ("C", "D", -3), ("D", "E", 4), ("C", "D", 9)]
    rounds["chain"] = [(f"T{i:02}", f"T{i + 1:02}", i % 5 - 1) for i in range(25)]
    rounds["level"] = [("A", "B", 5), ("B", "A", 5)]
    return rounds


def test_ratings_solve_the_equations(spark, seasons):
    rows = [(s, *g) for s, games in seasons.items() for g in games] + [(None, "A", "B", 40)]
    found = {(r["season"], r["team"]): tuple(r)[2:] for r in team_strength_ratings_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {(s, t): row for s, games in seasons.items() for t, row in dense(games).items()}
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row, abs=1e-6), key
    assert found["apart", "A"][-1] == pytest.approx(3.5)


def test_home_and_away_are_alike(spark, seasons):
    games = seasons["busy"][:40]
    one = spark.createDataFrame([("s", *g) for g in games], SCHEMA)
    other = spark.createDataFrame([("s", a, h, -m) for h, a, m in games], SCHEMA)
    ratings = [{r["team"]: r["rating"] for r in team_strength_ratings_of(t).collect()} for t in (one, other)]
    assert ratings[0] == pytest.approx(ratings[1], abs=1e-9)


def test_no_games(spark):
    assert team_strength_ratings_of(spark.createDataFrame([], SCHEMA)).count() == 0
