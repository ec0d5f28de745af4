"""Player rows on made-up pages, and season totals against plain Python."""

import datetime as dt
import random

import pytest

from courtline.operators.players import COUNTS, player_box_rows_of, player_season_stats_of, player_totals_audit_of

SCHEMA = "url string, status int, fetched_at timestamp, html string"


def table(name, rows, totals=None):
    """``rows`` holds (player id, name, stats); without an id, the name heads a section."""
    body = ""
    for player, label, stats in rows:
        link = f'<a href="/players/{player}.html">{label}</a>' if player else label
        body += f'<tr><th data-stat="player">{link}</th>' + "".join(f'<td data-stat="{k}">{v}</td>' for k, v in stats.items()) + "</tr>"
    foot = "".join(f'<td data-stat="{k}">{v}</td>' for k, v in (totals or {}).items())
    return f'<table id="{name}"><tbody>{body}</tbody><tfoot><tr><th data-stat="player">Totals</th>{foot}</tr></tfoot></table>'


def page(*tables, date="7:30 PM, March 5, 2025"):
    return f'<div class="scorebox"><div class="scorebox_meta"><div>{date}</div><div>Hall</div></div></div>' + "".join(tables)


def fetch(url, html, hour=1, status=200):
    return url, status, dt.datetime(2025, 3, 6, hour), html


@pytest.fixture(scope="module")
def rows(spark):
    basic = table("box-owl-game-basic", [
        ("ann1", "\nAnn\xa0", {"mp": "34:05", "fg": "5", "fg_pct": ".500", "plus_minus": "+7", "pts": "11"}),
        ("", "Reserves", {"mp": "MP", "pts": "PTS"}), ("bo2", "Bo", {"reason": "Did Not Play"}),
        ("ann1", "Ann", {"mp": "34:05", "fg": "6", "fg_pct": "", "plus_minus": "-2", "pts": "x"}),
    ])
    advanced = table("box-OWL-game-advanced", [("cy3", "Cy", {"mp": "1:00", "ts_pct": ".575"}), ("ann1", "A.", {"mp": "9:09", "off_rtg": "101"})])
    decoy = table("box-OWL-q1-basic", [("zed9", "Zed", {"pts": "3"})])
    fetches = [fetch("u1", "old", 1), fetch("u1", page(basic, advanced, decoy), 2), fetch("u1", None, 3, 503), fetch("u2", page(basic, date="soon"))]
    found = player_box_rows_of(spark.createDataFrame(fetches, SCHEMA)).collect()
    return {(r["game_url"], r["player_id"]): r for r in found}


def test_rows_join_both_tables(rows):
    assert set(rows) == {("u1", "ann1"), ("u1", "bo2"), ("u1", "cy3"), ("u2", "ann1"), ("u2", "bo2")}
    ann = rows["u1", "ann1"]
    assert (ann["team"], ann["player"], ann["seconds_played"], ann["fg"], ann["fg_pct"], ann["plus_minus"], ann["pts"], ann["off_rtg"]) == ("OWL", "Ann", 2045, 6, None, -2, None, 101.0)
    assert (ann["game_date"], ann["season"]) == (dt.date(2025, 3, 5), "2024-2025")


def test_rows_without_play_or_date(rows):
    assert all(v is None for v in tuple(rows["u1", "bo2"])[6:]) and rows["u1", "bo2"]["player"] == "Bo"
    cy = rows["u1", "cy3"]
    assert (cy["player"], cy["seconds_played"], cy["ts_pct"], cy["pts"]) == ("Cy", 60, 0.575, None)
    assert rows["u2", "ann1"]["season"] is None


def test_season_totals(spark):
    draw = random.Random(6)
    columns = ["season", "player_id", "player", "team", "game_date", "game_url", "seconds_played", *COUNTS]
    games = [dict(zip(columns, [draw.choice(["s1", "s2", None]), draw.choice("abc"), f"n{i}", draw.choice("XY"), dt.date(2025, 1, draw.randint(1, 9)), f"u{i}",
                                draw.choice([None, 0, 60]), *[draw.choice([None, 0, draw.randint(0, 9)]) for _ in COUNTS]], strict=True)) for i in range(60)]
    games.append(dict.fromkeys(columns) | {"season": "s1", "player_id": "idle", "player": "Idle", "team": "X"})
    numbers = ", ".join(f"{c} int" for c in columns[6:])
    data = spark.createDataFrame([tuple(g.values()) for g in games], f"season string, player_id string, player string, team string, game_date date, game_url string, {numbers}")
    found = {(r["season"], r["player_id"]): r for r in player_season_stats_of(data).collect()}
    assert set(found) == {(g["season"], g["player_id"]) for g in games if g["season"]}
    for key, r in found.items():
        own = [g for g in games if (g["season"], g["player_id"]) == key]
        played = sum((g["seconds_played"] or 0) > 0 for g in own)
        assert (r["games"], r["teams"]) == (played, len({g["team"] for g in own}))
        if key[1] != "idle":
            assert r["player"] == max(own, key=lambda g: (g["game_date"], g["game_url"], g["team"]))["player"]
        for c in COUNTS:
            values = [g[c] for g in own if g[c] is not None]
            assert r[c] == (sum(values) if values else None)
        both = [(g["ft"], g["fta"]) for g in own if None not in (g["ft"], g["fta"])]
        tried = sum(b for _, b in both)
        assert r["ft_pct"] == (pytest.approx(sum(a for a, _ in both) / tried) if tried else None)
        assert r["pts_per_game"] == (pytest.approx(r["pts"] / played) if played and r["pts"] is not None else None)


def test_audit_lists_differing_sums_of_the_latest_fetch(spark):
    players = [("a", "A", {c: "2" for c in COUNTS} | {"fg3": ""}), ("b", "B", {c: "3" for c in COUNTS} | {"fg3": "", "stl": ""}), ("c", "C", {"reason": "Did Not Play"})]
    totals = {c: "5" for c in COUNTS} | {"ast": "6", "stl": "2", "blk": "", "fg3": "4"}
    right = page(table("box-OWL-game-basic", players, totals), table("box-ELK-game-basic", players[:1], {"pts": " 2\xa0", "pf": "0"}))
    wrong = page(table("box-OWL-game-basic", players, {"pts": "99"}))
    pages = spark.createDataFrame([fetch("u", wrong, 1), fetch("u", right, 2), fetch("u", right, 2)], SCHEMA)
    assert {tuple(r) for r in player_totals_audit_of(pages).collect()} == {("u", "OWL", "ast", 5, 6, -1), ("u", "ELK", "pf", 2, 0, 2)}
