"""Recent form against a pandas brute force, with busy months and months of few games."""

import datetime as dt
import random

import pytest

from courtline.operators.analytics import game_results_of
from courtline.operators.form import rolling_form_of, team_sides
from courtline.operators.games import game_file_load_rows


def check(sides, n):
    got = rolling_form_of(sides, n=n).toPandas()
    pdf = sides.toPandas().sort_values(["team", "game_date", "game_url"], kind="mergesort")
    g = pdf.groupby("team", sort=False)
    pdf["want_for"] = g["pts_for"].transform(lambda s: s.shift(1).rolling(n, min_periods=1).mean())
    pdf["want_against"] = g["pts_against"].transform(lambda s: s.shift(1).rolling(n, min_periods=1).mean())
    pdf["want_n"] = g.cumcount().clip(upper=n)
    merged = pdf.merge(got, on=["team", "game_url"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all() and len(merged) == len(pdf)
    assert (merged["want_n"] == merged["prior_games"]).all()
    for a, b in [("want_for", "form_pts_for"), ("want_against", "form_pts_against")]:
        both_null = merged[a].isna() & merged[b].isna()
        assert (both_null | ((merged[a] - merged[b]).abs() < 1e-9)).all()


def test_rolling_form_matches_brute_force(spark, odd):
    check(team_sides(game_results_of(game_file_load_rows(spark, odd))).cache(), 3)


@pytest.mark.parametrize("n", [1, 4, 30])
def test_rolling_form_over_months(spark, n):
    draw = random.Random(n)
    days = [dt.date(2024, 12, 1) + dt.timedelta(draw.choice([draw.randint(0, 9), draw.randint(0, 400)])) for _ in range(200)]
    rows = [("s", draw.choice("AAAB"), f"u{i}", day, draw.randint(80, 120), draw.randint(80, 120)) for i, day in enumerate(days)]
    check(spark.createDataFrame(rows, "season string, team string, game_url string, game_date date, pts_for int, pts_against int"), n)


def test_no_games(spark):
    rows = spark.createDataFrame([], "season string, team string, game_url string, game_date date, pts_for int, pts_against int")
    assert rolling_form_of(rows).count() == 0
