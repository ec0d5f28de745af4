"""Job laws: idempotent registration and loading, crash-safe ingestion, stream equals batch."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtline.operators import extract as X
from courtline.operators import frontier as FR
from courtline.plans import ingest
from courtline.sources.tables import latest_success, read_table
from courtline.streaming import jobs as J


def test_register_twice_adds_nothing(spark, odd):
    lines, frontier = read_table(spark, odd, "url_lines"), read_table(spark, odd, "frontier")
    first = FR.frontier_register_of(lines, frontier)
    again = FR.frontier_register_of(lines, first.select("game_url", "scraped_status"))
    assert again.where("is_new").count() == 0
    assert again.count() == first.count()
    counts = FR.register_counts_of(lines, first).first()
    assert counts["urls_inserted"] == first.where("is_new").count()


def test_ingest_rerun_and_crash_between_write_and_mark(spark, odd):
    out = tempfile.mkdtemp(prefix="run-ingest-")
    pages, frontier = read_table(spark, odd, "box_pages"), read_table(spark, odd, "frontier")
    first = ingest.run_box_score_ingest(spark, pages, frontier, out).count()
    expected = X.team_game_rows(spark, odd).join(
        FR.frontier_pending(spark, odd), "game_url", "left_semi").count()
    assert first == expected
    assert ingest.run_box_score_ingest(spark, pages, frontier, out).count() == 0
    # Simulate a crash after the rows were written but before the marks: drop the marks.
    shutil.rmtree(os.path.join(out, "completed"))
    ingest.run_box_score_ingest(spark, pages, frontier, out)
    stored = spark.read.schema(ingest.STORED_GAME_SCHEMA).parquet(f"{out}/games")
    assert stored.count() == stored.select("game_url", "team").distinct().count() == first


def _split_parquet(src, folder, parts):
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_ingest_stream_with_restart_equals_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="run-src-")
    _split_parquet(os.path.join(odd, "box_pages.parquet"), src, 4)
    out = tempfile.mkdtemp(prefix="run-stream-")
    J.ingest_stream(spark, src, out, max_files=1)
    # A second start resumes from the checkpoint and finds nothing new.
    J.ingest_stream(spark, src, out, max_files=2)
    got = J.ingested_rows(spark, out, src)
    want = X.team_game_rows(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_register_stream_equals_batch(spark, odd):
    src = tempfile.mkdtemp(prefix="run-src-")
    _split_parquet(os.path.join(odd, "url_lines.parquet"), src, 3)
    out = tempfile.mkdtemp(prefix="run-stream-")
    frontier = read_table(spark, odd, "frontier")
    J.register_stream(spark, src, frontier, out, max_files=1)
    got = J.registered_state(spark, frontier, out)
    want = FR.frontier_register(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_arrival_stream_matches_file_order_scan(spark, odd):
    src = tempfile.mkdtemp(prefix="run-src-")
    _split_parquet(os.path.join(odd, "box_pages.parquet"), src, 3)
    out = tempfile.mkdtemp(prefix="run-stream-")
    J.arrival_stream(spark, src, out, chunk_rows=50, max_files=1)
    got = {r["window_start"]: (r["n_rows"], r["n_ok"], r["n_urls"]) for r in J.arrival_counts(spark, out).collect()}
    # Brute force: running maximum over all rows in file order.
    t = pq.read_table(os.path.join(odd, "box_pages.parquet")).to_pandas()
    best = None
    kept = []
    for row in t.itertuples(index=False):
        ts = row.fetched_at.tz_convert(None).to_pydatetime()
        if best is None or ts >= best - __import__("datetime").timedelta(days=1):
            kept.append(row)
        best = ts if best is None else max(best, ts)
    want = {}
    for row in kept:
        w = row.fetched_at.tz_convert(None).floor("h").to_pydatetime()
        n, ok, urls = want.get(w, (0, 0, set()))
        want[w] = (n + 1, ok + int(row.status == 200 and row.html is not None), urls | {row.url})
    assert got == {k: (n, ok, len(u)) for k, (n, ok, u) in want.items()}
    assert J.late_rows(spark, out) == len(t) - len(kept)


def test_harvest_counts_against_link_rows(spark, odd):
    from courtline.operators import links as L

    parsed = L.parse_schedule_pages(read_table(spark, odd, "schedule_pages"))
    harvest = L.boxscore_link_harvest_of(parsed)
    links = L.boxscore_links_of(parsed)
    assert harvest.agg(F.sum("n_links")).first()[0] == links.count()


def test_stream_ties_and_late_older_fetches(spark):
    import datetime as dt

    import pyarrow as pa

    from pages import box_page

    t0 = dt.datetime(2025, 3, 6, 12, 0)
    # Made-up fetches: the same URL at the same time in two files (the greater body must
    # win, as in the batch query), and an older fetch arriving after a newer one.
    a = box_page(basic={"AAA": {"pts": "10"}, "BBB": {"pts": "11"}})
    b = box_page(basic={"AAA": {"pts": "20"}, "BBB": {"pts": "21"}})
    newer = box_page(basic={"AAA": {"pts": "30"}, "BBB": {"pts": "31"}})
    older = box_page(basic={"AAA": {"pts": "40"}, "BBB": {"pts": "41"}})
    files = [
        [("tie", 200, t0, min(a, b)), ("late", 200, t0 + dt.timedelta(days=2), newer)],
        [("tie", 200, t0, max(a, b)), ("late", 200, t0, older)],
    ]
    src = tempfile.mkdtemp(prefix="run-src-")
    for i, rows in enumerate(files):
        table = pa.table({
            "url": [r[0] for r in rows], "status": pa.array([r[1] for r in rows], pa.int32()),
            "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "html": [r[3] for r in rows],
        })
        path = os.path.join(src, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    out = tempfile.mkdtemp(prefix="run-stream-")
    J.ingest_stream(spark, src, out, max_files=1)
    got = {(r["game_url"], r["team"]): r["pts"] for r in J.ingested_rows(spark, out, src).collect()}
    batch = X.team_game_rows_of(X.parse_box_pages(latest_success(spark.read.parquet(src))))
    want = {(r["game_url"], r["team"]): r["pts"] for r in batch.collect()}
    assert got == want
    assert got[("late", "AAA")] == 30
