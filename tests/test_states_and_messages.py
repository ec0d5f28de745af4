"""Frontier states, stored models without a time, prediction messages, header-keyed tables."""

import datetime as dt
import os
import tempfile

from courtline.operators.forecast import write_prediction_message
from courtline.operators.frontier import frontier_reconcile_of
from courtline.operators.scoring import latest_models
from courtline.operators.snapshot import label_keyed_snapshot


def test_frontier_states(spark):
    frontier = spark.createDataFrame(
        [("loaded", 1), ("ready", 0), ("lost", 1), ("waiting", 0), ("page only, done", 1)], "game_url string, scraped_status int"
    )
    pages = spark.createDataFrame(
        [("ready", 200, "x"), ("page only, done", 200, "x"), ("failed", 500, None)], "url string, status int, html string"
    )
    games = spark.createDataFrame([("loaded",)], "game_url string")
    states = {r["url"]: r["state"] for r in frontier_reconcile_of(frontier, pages, games).collect()}
    assert states == {"loaded": "loaded", "ready": "ready", "lost": "lost", "waiting": "waiting",
                      "page only, done": "stray", "failed": "stray"}


def test_latest_model_with_unknown_times(spark):
    day = dt.datetime(2025, 1, 1)
    store = spark.createDataFrame([("a", 1, None), ("a", 2, day), ("b", 3, None)], "model string, v int, trained_at timestamp")
    assert {r["model"]: r["v"] for r in latest_models(store).collect()} == {"a": 2, "b": 3}


def test_message_is_written_only_with_predictions(spark):
    folder = tempfile.mkdtemp(prefix="run-message-")
    blocks = spark.createDataFrame([("V", "H", "====\nbody\n")], "visitor string, home string, block string")
    assert not write_prediction_message(blocks.where("false"), "2025-03-05", f"{folder}/none")
    assert not os.path.exists(f"{folder}/none")
    assert write_prediction_message(blocks, "2025-03-05", f"{folder}/some")
    text = "\n".join(r["value"] for r in spark.read.text(f"{folder}/some").collect())
    assert text.startswith("Score predictions for 2025-03-05") and text.endswith("body")


def test_label_keyed_snapshot(spark):
    def cells(*rows):
        return spark.createDataFrame(rows, "row_number int, stat string, label string, value string, col_index int")

    first = cells((1, "team", "Team", "Owls", 0), (1, "ranker", "Rk", "1", 1), (1, "pts", "PTS", "99", 2), (1, "pace", "Pace", "9", 3))
    second = cells((1, "team", "Team", "Owls", 0), (1, "pace", "Pace", "8", 1), (1, "x", "", "7", 2), (1, "void", "V", "", 3),
                   (1, "last", "Last", "6", 4), (2, "team", "Team", "Bears", 0), (2, "pace", "Pace", "5", 1))
    out = label_keyed_snapshot({"PerGame": first, "Advanced": second}, trim=1)
    assert [r.asDict() for r in out.collect()] == [
        {"Team": "Owls", "PTS": "99", "Pace_PerGame": "9", "Pace_Advanced": "8", "Unnamed_4": "7"}
    ]
