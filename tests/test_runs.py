"""End-to-end runs with side effects: daily forecast report, snapshot refresh, link lists."""

import glob
import os
import tempfile

import pytest

from courtline.operators import forecast as FC
from courtline.operators import links as L
from courtline.plans.daily import run_daily_forecast
from courtline.plans.snapshot import run_snapshot_refresh
from courtline.sources.tables import read_table


def test_daily_run_writes_report_only_when_predicting(spark, sf001):
    day = FC.default_as_of_date(read_table(spark, sf001, "schedule_pages"))
    out = tempfile.mkdtemp(prefix="run-daily-")
    preds = run_daily_forecast(spark, sf001, day, out)
    assert preds.count() > 0
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/report/part-*")))
    assert text.startswith(f"Score predictions for {day.isoformat()}\n")
    assert text.count("Game: ") == preds.select("visitor", "home").distinct().count()
    empty = tempfile.mkdtemp(prefix="run-daily-")
    assert run_daily_forecast(spark, sf001, "2024-08-01", empty).count() == 0
    assert not os.path.exists(f"{empty}/report")


def test_snapshot_refresh_replaces_and_fails_on_missing_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-snap-")
    first = run_snapshot_refresh(spark, sf001, out).count()
    assert run_snapshot_refresh(spark, sf001, out).count() == first == 30
    assert len(glob.glob(f"{out}/team_average_csv/part-*.csv")) == 1
    with pytest.raises(ValueError):
        run_snapshot_refresh(spark, sf001, out, season=1950)
    assert spark.read.parquet(f"{out}/team_average").count() == first


def test_harvest_appends_only_new_links(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-links-"), "game_urls")
    harvest = L.boxscore_link_harvest(spark, sf001)
    first = L.append_new_game_urls(harvest, path).count()
    assert first == harvest.count()
    assert L.append_new_game_urls(harvest, path).count() == 0
