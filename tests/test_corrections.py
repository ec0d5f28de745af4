"""Corrected stats and page layouts, on made-up pages."""

import datetime as dt

from courtline.operators.corrections import mend_stored_games, stat_corrections_of
from courtline.operators.layout import page_layout_history_of

SCHEMA = "url string, status int, fetched_at timestamp, html string"
TEAMS = '<div class="scorebox"><strong><a>Owls</a></strong><strong><a>Elks</a></strong><div class="scorebox_meta"><div>March 5, 2025</div></div></div>'


def page(players, ast):
    """``players`` maps an id to its mp and pts; the total has ``ast``."""
    rows = "".join(f'<tr><th data-stat="player"><a href="/players/{p}.html">{p}</a></th><td data-stat="mp">{mp}</td><td data-stat="pts">{pts}</td></tr>' for p, (mp, pts) in players.items())
    return f'{TEAMS}<table id="box-OWL-game-basic"><tbody>{rows}</tbody><tfoot><tr><td data-stat="ast">{ast}</td></tr></tfoot></table>'


def at(hour):
    return dt.datetime(2025, 3, 6, hour)


def fetches(spark):
    first, second = page({"a": ("1:00", 5), "b": ("2:00", "")}, 3), page({"a": ("1:00", 6), "b": ("2:00", "")}, 3)
    return spark.createDataFrame([
        ("u", 200, at(1), first), ("u", 200, at(2), second), ("u", 200, at(2), second), ("u", 200, at(2), "-"), ("u", 200, at(3), second), ("u", 503, at(4), None),
        ("u", 200, at(5), page({"a": ("1:00", 5), "c": ("0:10", 1)}, 4)), ("u", 404, at(6), "gone"),
        ("once", 200, at(1), first), ("same", 200, at(1), first), ("same", 200, at(2), first), ("lost", 200, at(1), page({}, 2)), ("lost", 200, at(2), "<p>"),
    ], SCHEMA)


WANT = {
    ("u", "OWL", "a", "pts", at(2), 5, 6), ("u", "OWL", "a", "pts", at(5), 6, 5), ("u", "OWL", "b", "seconds_played", at(5), 120, None),
    ("u", "OWL", "c", "seconds_played", at(5), None, 10), ("u", "OWL", "c", "pts", at(5), None, 1), ("u", "OWL", "", "ast", at(5), 3, 4),
    ("lost", "OWL", "", "ast", at(2), 2, None),
}


def test_corrections_follow_the_fetches(spark):
    found = [tuple(r) for r in stat_corrections_of(fetches(spark)).collect()]
    assert len(found) == len(WANT) and set(found) == WANT
    assert stat_corrections_of(fetches(spark).limit(0)).count() == 0


def test_stored_rows_of_corrected_games_are_replaced(spark, tmp_path):
    from courtline.operators.extract import parse_box_pages, team_game_rows_of
    from courtline.operators.players import player_box_rows_of

    pages = fetches(spark)
    first = pages.where(pages.fetched_at == at(1))
    team_game_rows_of(parse_box_pages(first)).write.parquet(f"{tmp_path}/old/team_rows")
    player_box_rows_of(first).write.parquet(f"{tmp_path}/old/player_rows")
    mend_stored_games(pages, f"{tmp_path}/old", f"{tmp_path}/new")
    teams = {r["game_url"]: r["ast"] for r in spark.read.parquet(f"{tmp_path}/new/team_rows").collect()}
    assert teams == {"u": 4, "once": 3, "same": 3}
    players = {(r["game_url"], r["player_id"], r["pts"]) for r in spark.read.parquet(f"{tmp_path}/new/player_rows").collect()}
    assert players == {("u", "a", 5), ("u", "c", 1), ("once", "a", 5), ("once", "b", None), ("same", "a", 5), ("same", "b", None)}


def test_layout_history(spark):
    def table(name, label, more=""):
        return f'<table id="{name}"><thead><tr><th></th><th data-stat="team"> {label}\xa0</th></tr></thead><tbody><tr><th data-stat="team">x</th>{more}</tr></tbody></table>'

    pages = spark.createDataFrame([
        ("h/leagues/NBA_2015.html", 200, at(1), table("t", "Tm")), ("h/leagues/NBA_2016.html", 200, at(1), table("t", "old")),
        ("h/leagues/NBA_2016.html", 200, at(2), f"<!-- {table('t', 'Team')} --><script>{table('s', 'no')}</script>"),
        ("h/leagues/NBA_2018.html", 200, at(2), table("t", "Team", '<td data-stat="pts">1</td>') + table("", "no")),
        ("h/boxscores/202410300OWL.html", 200, at(2), table("box-OWL-game-basic", "T") + table("box-ELK-game-basic", "T")),
        ("h/boxscores/202406010OWL.html", 200, at(2), table("box-ELK-game-basic", "T")), ("h/leagues/", 200, at(1), table("index", "T")),
    ], SCHEMA)
    assert {tuple(r) for r in page_layout_history_of(pages).collect()} == {
        ("t", "team", "Tm", 2015, 2015, 1, 1), ("t", "team", "Team", 2016, 2018, 2, 2), ("t", "pts", "", 2018, 2018, 1, 1),
        ("box-*-game-basic", "team", "T", 2024, 2025, 2, 2),
    }
