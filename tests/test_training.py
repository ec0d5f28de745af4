"""Training runs and scoring against NumPy, on made-up rows."""

import numpy as np
import pytest

from courtline import schema as S
from courtline.operators.forecast import slate_for_date


def matrix(spark, features, n=400, extra=()):
    """Rows whose points follow the features, with a little noise."""
    draw = np.random.default_rng(5)
    x = draw.normal(size=(n, len(features))) * 3 + 1
    y = x @ np.linspace(-1, 1, len(features)) + 90 + draw.normal(size=n)
    rows = [(f"g{i:04}", "AAA", float(t), *map(float, v), *(f(i, float(t)) for f in extra)) for i, (t, v) in enumerate(zip(y, x, strict=True))]
    columns = ", ".join(f"{c} double" for c in ["pts", *features])
    return x, y, rows, f"game_url string, team string, {columns}"


def test_slate_lists_the_games_of_one_date(spark, tmp_path):
    cell = '<tr><th data-stat="date_game">{}</th><td data-stat="visitor_team_name">{} </td><td data-stat="home_team_name">{}</td></tr>'
    html = cell.format("Wed, Mar 5, 2025", "Owls", "Bears") + cell.format("Thu, Mar 6, 2025", "Bears", "Owls") + cell.format("Wed, Mar 5, 2025", "Elks", "Rams")
    page = (f"{S.BASE_URL}/leagues/NBA_2025_games-march.html", 200, "2025-03-01 00:00:00", html)
    table = spark.createDataFrame([page], "url string, status int, fetched_at string, html string").selectExpr("url", "status", "cast(fetched_at as timestamp) fetched_at", "html")
    table.write.parquet(str(tmp_path / "schedule_pages.parquet"))
    found = slate_for_date(spark, str(tmp_path), "2025-03-05").collect()
    assert {(r["visitor"], r["home"]) for r in found} == {("Owls", "Bears"), ("Elks", "Rams")}
