"""Structured Streaming jobs over landed tables, restartable from their checkpoints.

Each job reads its source with ``readStream`` and handles every micro-batch in
``foreachBatch``. Writes go to folders keyed by the batch id and are overwritten on a
replay, so a batch that is re-run after a failure replaces its own output instead of
adding to it. The current state is read back from those folders (merge on read).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators.extract import parse_box_pages, parsed_rejects, team_game_rows_of
from courtline.operators.frontier import clean_lines, frontier_state
from courtline.session import new_run_dir, path_exists
from courtline.sources.tables import is_success, latest_success, read_table

log = logging.getLogger(__name__)

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path a file stream can watch: a folder as is; a single file as an exact glob.

    File stream sources list a folder (or glob) for new files; a table stored as one
    file is watched through a glob that matches only that file name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Output of batches before ``batch_id`` (a replayed batch never sees its own output)."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


def _run(stream: DataFrame, handler, checkpoint: str, timeout: float | None = None):
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


# --- frontier registration -------------------------------------------------------------


def register_stream(spark: SparkSession, lines_path: str, frontier: DataFrame, out: str,
                    max_files: int | None = None) -> None:
    """Register link-file lines from ``lines_path`` as they arrive, each new URL once."""
    reader = spark.readStream.schema("line string")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(stream_source_path(spark, lines_path))
    known = frontier.select("game_url").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        urls = clean_lines(batch).select(F.col("url").alias("game_url")).distinct()
        new = urls.join(known, "game_url", "left_anti")
        earlier = _earlier_batches(spark, f"{out}/added", batch_id)
        if earlier is not None:
            new = new.join(earlier.select("game_url"), "game_url", "left_anti")
        new.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/added/batch_id={batch_id}"
        )

    _run(stream, handle, f"{out}/checkpoint")


def registered_state(spark: SparkSession, frontier: DataFrame, out: str) -> DataFrame:
    """Frontier after every processed batch: stored URLs plus URLs added by the stream."""
    known = frontier_state(frontier).select(
        "game_url", F.col("done").cast("int").alias("scraped_status"), F.lit(False).alias("is_new")
    )
    if not path_exists(spark, f"{out}/added"):
        return known
    added = spark.read.parquet(f"{out}/added").select(
        "game_url", F.lit(0).alias("scraped_status"), F.lit(True).alias("is_new")
    )
    return known.unionByName(added)


def frontier_register_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the link-file lines into the frontier; returns the final frontier state."""
    out = new_run_dir(spark, "frontier-register-stream")
    frontier = read_table(spark, folder, "frontier")
    register_stream(spark, f"{folder.rstrip('/')}/url_lines.parquet", frontier, out)
    return registered_state(spark, frontier, out)


# --- box-score ingestion --------------------------------------------------------------

#: Files per micro-batch; a backlog is worked off in batches of bounded size.
FILES_PER_BATCH = 256
PAGE_SCHEMA = "url string, status int, fetched_at timestamp, html string"


def ingest_stream(spark: SparkSession, pages_path: str, out: str, max_files: int = FILES_PER_BATCH) -> None:
    """Parse usable box-score fetches as they land; upsert rows by (game_url, team).

    Per batch: the batch's best fetch per URL is parsed once; its fetch time and a digest of
    its body go to ``versions``, its rows to ``rows``, bad pages to ``rejects`` and URLs to
    ``completed``, all under the batch id. A later batch holding an older fetch adds a
    version that loses at read time, so it never replaces newer rows.
    """
    stream = spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(
        stream_source_path(spark, pages_path)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = latest_success(batch).withColumn("digest", F.sha2("html", 256))
        parsed = parse_box_pages(best, keep=("url", "fetched_at", "digest")).persist()
        try:
            outputs = {
                "versions": parsed.select("url", "fetched_at", "digest"),
                "rows": team_game_rows_of(parsed, keep=("fetched_at",)),
                "rejects": parsed_rejects(parsed),
                "completed": parsed.select(F.col("url").alias("game_url")),
            }
            for name, rows in outputs.items():
                rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    _run(stream, handle, f"{out}/checkpoint")


def ingested_rows(spark: SparkSession, out: str, pages_path: str) -> DataFrame:
    """Current team-game rows: for each URL, the rows of its latest (then greatest) version.

    Where several batches hold different bodies of one URL's latest fetch time, these
    bodies are read again from the landed pages and the greatest one wins.
    """
    if not path_exists(spark, f"{out}/versions"):
        return spark.createDataFrame([], S.GAME_SCHEMA)
    versions = spark.read.parquet(f"{out}/versions")
    latest = versions.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    at_latest = versions.join(latest, ["url", "fetched_at"])
    found = at_latest.groupBy("url", "fetched_at").agg(
        F.max("batch_id").alias("batch_id"), (F.min("digest") != F.max("digest")).alias("tied")
    )
    tied = found.where("tied").select("url", "fetched_at")
    pages = spark.read.schema(PAGE_SCHEMA).parquet(pages_path).where(is_success())
    greatest = pages.join(tied, ["url", "fetched_at"], "left_semi").groupBy("url").agg(F.max("html").alias("html"))
    tie_winners = at_latest.join(
        greatest.select("url", F.sha2("html", 256).alias("digest")), ["url", "digest"]
    ).groupBy("url").agg(F.max("batch_id").alias("batch_id"))
    winners = found.where("not tied").select("url", "batch_id").unionByName(tie_winners).withColumnRenamed("url", "game_url")
    rows = spark.read.parquet(f"{out}/rows")
    return rows.join(winners, ["game_url", "batch_id"], "left_semi").select(*S.GAME_COLUMNS)


def box_score_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed box-score pages through extraction; returns the upserted rows."""
    out = new_run_dir(spark, "box-score-ingest-stream")
    pages = f"{folder.rstrip('/')}/box_pages.parquet"
    ingest_stream(spark, pages, out)
    return ingested_rows(spark, out, pages)


# --- page arrivals --------------------------------------------------------------------


def arrival_stream(spark: SparkSession, pages_path: str, out: str, lateness_micros: int = DAY_MICROS,
                   chunk_rows: int = 1 << 20, max_files: int = FILES_PER_BATCH) -> None:
    """Hourly fetch counts; a row more than ``lateness_micros`` behind every earlier row's
    maximum fetched_at (in file order, across batches) is dropped as late.

    The running maximum is a distributed prefix scan: rows are cut into ordered chunks
    of at most ``chunk_rows``; chunk maxima (one row per chunk) give each chunk's
    starting value, and a window inside each chunk finishes the scan. The carried
    maximum between batches is stored with each batch's output.
    """
    reader = spark.readStream.schema(PAGE_SCHEMA).option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(stream_source_path(spark, pages_path)).select(
        "url", "status", "fetched_at", F.col("html").isNull().alias("no_html"),
        F.col("_metadata.file_modification_time").alias("f_time"),
        F.col("_metadata.file_path").alias("f_path"),
        F.col("_metadata.row_index").alias("f_row"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = _earlier_batches(spark, f"{out}/carry", batch_id)
        carry = None
        if earlier is not None:
            carry = earlier.agg(F.max("max_micros")).first()[0]
        rows = batch.withColumn("t", F.unix_micros("fetched_at")).withColumn(
            "chunk", F.floor(F.col("f_row") / chunk_rows)
        ).persist()
        try:
            chunks = rows.groupBy("f_time", "f_path", "chunk").agg(F.max("t").alias("cmax"))
            n_chunks = chunks.count()
            if n_chunks == 0:
                return
            ordered = chunks.orderBy("f_time", "f_path", "chunk").collect()
            running = carry
            starts = []
            for r in ordered:
                starts.append((r["f_time"], r["f_path"], r["chunk"], running))
                running = r["cmax"] if running is None else max(running, r["cmax"])
            start_df = spark.createDataFrame(
                starts, "f_time timestamp, f_path string, chunk bigint, start_micros bigint"
            )
            w = Window.partitionBy("f_time", "f_path", "chunk").orderBy("f_row").rowsBetween(
                Window.unboundedPreceding, -1
            )
            scanned = rows.join(F.broadcast(start_df), ["f_time", "f_path", "chunk"]).withColumn(
                "prior", F.greatest(F.col("start_micros"), F.max("t").over(w))
            )
            late = F.col("prior").isNotNull() & (F.col("t") < F.col("prior") - F.lit(lateness_micros))
            flagged = scanned.withColumn("late", late).persist()
            kept = flagged.where(~F.col("late"))
            window_start = F.timestamp_micros(F.floor(F.col("t") / HOUR_MICROS) * HOUR_MICROS)
            ok = (F.col("status") == 200) & ~F.col("no_html")
            kept.groupBy(window_start.alias("window_start"), "url").agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if(ok).alias("n_ok")
            ).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{out}/counts/batch_id={batch_id}"
            )
            n_late = flagged.where("late").count()
            spark.createDataFrame([(batch_id, int(running), int(n_late))],
                                  "batch_id int, max_micros bigint, late_rows bigint").write.mode(
                "overwrite").parquet(f"{out}/carry/batch_id={batch_id}")
            if n_late:
                log.info("batch %d dropped %d late rows", batch_id, n_late)
            flagged.unpersist()
        finally:
            rows.unpersist()

    _run(stream, handle, f"{out}/checkpoint")


def arrival_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final hourly counts over every processed batch."""
    schema = "window_start timestamp, n_rows bigint, n_ok bigint, n_failed bigint, n_urls bigint"
    if not path_exists(spark, f"{out}/counts"):
        return spark.createDataFrame([], schema)
    per_url = spark.read.parquet(f"{out}/counts").groupBy("window_start", "url").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_ok").alias("n_ok")
    )
    return per_url.groupBy("window_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_ok").cast("bigint").alias("n_ok"),
        (F.sum("n_rows") - F.sum("n_ok")).cast("bigint").alias("n_failed"),
        F.count(F.lit(1)).alias("n_urls"),
    )


def late_rows(spark: SparkSession, out: str) -> int:
    if not path_exists(spark, f"{out}/carry"):
        return 0
    return int(spark.read.parquet(f"{out}/carry").agg(F.sum("late_rows")).first()[0] or 0)


def page_arrival_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of landed box-score fetches from a stream, late rows dropped."""
    out = new_run_dir(spark, "page-arrival-stream")
    arrival_stream(spark, f"{folder.rstrip('/')}/box_pages.parquet", out)
    return arrival_counts(spark, out)

