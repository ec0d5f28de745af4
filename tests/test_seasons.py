"""Versions of team averages and team names, on made-up season pages."""

import datetime as dt
import random

import pytest

from courtline.operators.seasons import AVERAGES, averages_at, team_directory_of, team_snapshot_history_of
from courtline.operators.snapshot import ADVANCED_STATS, PER_GAME_STATS

URL = "https://site.example/leagues/NBA_{}.html"
SCHEMA = "url string, status int, fetched_at timestamp, html string"


def season_page(teams, tables=("per_game-team", "advanced-team"), year=2025):
    """``teams`` maps (code, name) to the value that all averages have."""
    html = ""
    for table, stats in zip(("per_game-team", "advanced-team"), (PER_GAME_STATS, ADVANCED_STATS), strict=True):
        if table not in tables:
            continue
        head = "".join(f'<th data-stat="{c}">{c}</th>' for c in ["team", *stats])
        rows = "".join(
            f'<tr><td data-stat="team"><a href="/teams/{code}/{year}.html">\n{name}\xa0</a></td>' + "".join(f'<td data-stat="{c}">{value}</td>' for c in stats) + "</tr>"
            for (code, name), value in teams.items()
        )
        html += f'<table id="{table}"><thead><tr>{head}</tr></thead><tbody>{rows}<tr><td data-stat="team">Nobody</td></tr></tbody></table>'
    return html


def at(hour):
    return dt.datetime(2025, 3, 1, hour)


def test_versions_are_runs_of_equal_fetches(spark):
    draw = random.Random(3)
    teams = [("OWL", "Owls"), ("BEA", "Bears"), ("ELK", "Elks")]
    shown = [{t: draw.choice([1.5, 2.0, ""]) for t in teams if draw.random() < 0.8} for _ in range(20)]
    pages = [(URL.format(2025), 200, at(i), season_page(s)) for i, s in enumerate(shown)]
    other = [(URL.format(2024), 200, at(3), season_page({teams[0]: 9.0})), (URL.format(2025), 500, at(21), None),
             (URL.format(2025), 200, at(22), season_page({teams[0]: 3.0}, tables=("per_game-team",))), ("https://site.example/leagues/", 200, at(1), "x")]
    history = team_snapshot_history_of(spark.createDataFrame([*pages, *pages[:4], *other], SCHEMA)).cache()
    want = set()
    for code, name in teams:
        values = [s.get((code, name)) for s in shown]
        start = 0
        for i in range(1, 21):
            if i == 20 or values[i] != values[start]:
                if values[start] is not None:
                    want.add((2025, name, at(start), None if i == 20 else at(i), values[start] or None))
                start = i
    found = {tuple(r)[:5] for r in history.where("season = 2025 and team <> 'Nobody'").collect()}
    assert found == want and len(want) > 15
    assert {tuple(r) for r in history.where("season = 2024").select("team", "valid_to", "ft_rate").collect()} == {("Owls", None, 9.0), ("Nobody", None, None)}
    assert history.columns == ["season", "team", "valid_from", "valid_to", *AVERAGES]
    now = averages_at(history, 2025, at(7)).where("team <> 'Nobody'").select("team", "pf").collect()
    assert {tuple(r) for r in now} == {(name, value or None) for (_, name), value in shown[7].items()}


def test_directory_takes_the_first_name(spark):
    page = season_page({("owl", "Owls"): 1, ("OWL", "Night Owls"): 1, ("BEA", "Bears"): 1, ("NIL", " "): 1})
    old = season_page({("OWL", "Old Owls"): 1}, year=2024)
    table = spark.createDataFrame([(URL.format(2025), 200, at(1), "x"), (URL.format(2025), 200, at(2), page), (URL.format(2024), 200, at(1), old)], SCHEMA)
    assert {tuple(r) for r in team_directory_of(table).collect()} == {
        ("2024-2025", "OWL", "Owls"), ("2024-2025", "BEA", "Bears"), ("2023-2024", "OWL", "Old Owls")
    }


@pytest.mark.parametrize("make", [team_snapshot_history_of, team_directory_of])
def test_no_pages(spark, make):
    assert make(spark.createDataFrame([], SCHEMA)).count() == 0
