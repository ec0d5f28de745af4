"""URL frontier as set-based jobs: cleaning link files, pending work, registration, marks.

The stored frontier is append-only and may repeat rows; a URL's status is derived:
done when any of its rows (or the completion log) says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.text import trim_ws
from courtline.sources.tables import is_success, read_table


def clean_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Trimmed non-blank URLs of a link file, one row per line (repeats kept)."""
    url = trim_ws(F.col(column))
    return lines.select(url.alias("url")).where(F.col("url") != "")


def url_list_clean_of(lines: DataFrame) -> DataFrame:
    return clean_lines(lines).groupBy("url").agg(F.count(F.lit(1)).alias("n_lines"))


def url_list_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable URLs of the game URL list with how many lines gave each."""
    return url_list_clean_of(read_table(spark, folder, "url_lines"))


def frontier_state(frontier: DataFrame) -> DataFrame:
    """One row per stored URL: its row count and whether any row is done."""
    return frontier.groupBy("game_url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.coalesce(F.col("scraped_status") == 1, F.lit(False))).alias("done"),
    )


def frontier_pending_of(frontier: DataFrame, n: int | None = None) -> DataFrame:
    pending = frontier_state(frontier).where(~F.col("done")).select("game_url")
    if n is not None:
        pending = pending.orderBy("game_url").limit(n)
    return pending


def frontier_pending(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Frontier URLs with no done row; with ``n``, the first n in URL order."""
    return frontier_pending_of(read_table(spark, folder, "frontier"), n)


def frontier_register_of(lines: DataFrame, frontier: DataFrame) -> DataFrame:
    """The frontier after registering the link-file URLs, flagging those this run adds."""
    known = frontier_state(frontier).select(
        "game_url", F.col("done").cast("int").alias("scraped_status"), F.lit(False).alias("is_new")
    )
    urls = clean_lines(lines).select(F.col("url").alias("game_url")).distinct()
    new = urls.join(known.select("game_url"), "game_url", "left_anti").select(
        "game_url", F.lit(0).alias("scraped_status"), F.lit(True).alias("is_new")
    )
    return known.unionByName(new)


def frontier_register(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier state after adding every new link-file URL as pending."""
    return frontier_register_of(read_table(spark, folder, "url_lines"), read_table(spark, folder, "frontier"))


def register_counts_of(lines: DataFrame, registered: DataFrame) -> DataFrame:
    """Load report: lines read, blank lines, URLs inserted and URLs already present."""
    url = trim_ws(F.col("line"))
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(url == "").alias("blank_lines")
    )
    urls = clean_lines(lines).select(F.col("url").alias("game_url")).distinct()
    flags = urls.join(registered.select("game_url", "is_new"), "game_url", "left").agg(
        F.count_if(F.col("is_new")).alias("urls_inserted"),
        F.count_if(~F.col("is_new")).alias("urls_already_present"),
    )
    return line_counts.crossJoin(flags)


def append_new_to_frontier(registered: DataFrame, frontier_path: str) -> None:
    """Append this run's new URLs to the stored frontier as pending rows."""
    (
        registered.where("is_new")
        .select("game_url", F.lit(0).alias("scraped_status"))
        .write.mode("append")
        .parquet(frontier_path)
    )


def success_urls(box_pages: DataFrame) -> DataFrame:
    return box_pages.where(is_success()).select("url").distinct()


def frontier_status_of(frontier: DataFrame, marks: DataFrame) -> DataFrame:
    """Per stored URL after marking ``marks`` (column url) done: rows, status, newly marked."""
    state = frontier_state(frontier)
    m = marks.select(F.col("url").alias("game_url"), F.lit(True).alias("marked")).distinct()
    joined = state.join(m, "game_url", "left")
    marked = F.coalesce(F.col("marked"), F.lit(False))
    return joined.select(
        "game_url",
        "n_rows",
        (F.col("done") | marked).cast("int").alias("scraped_status"),
        (~F.col("done") & marked).alias("marked_now"),
    )


def frontier_status(spark: SparkSession, folder: str) -> DataFrame:
    """Frontier URLs after marking every successfully fetched page done."""
    return frontier_status_of(
        read_table(spark, folder, "frontier"), success_urls(read_table(spark, folder, "box_pages"))
    )


def append_completions(urls: DataFrame, completed_path: str, run_id: str) -> None:
    """Record URLs as done in the append-only completion log, under the run's id.

    Rewriting the same run id replaces that run's marks, so a retried run never
    duplicates entries.
    """
    (
        urls.select(F.col("url").alias("game_url"))
        .distinct()
        .withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .parquet(f"{completed_path.rstrip('/')}/run_id={run_id}")
    )


def frontier_reconcile_of(frontier: DataFrame, box_pages: DataFrame, team_games: DataFrame) -> DataFrame:
    """Classify every known game URL by frontier, page and fact presence (one shuffle)."""
    f = frontier.select(
        F.col("game_url").alias("url"),
        F.lit(True).alias("in_frontier"),
        F.coalesce(F.col("scraped_status") == 1, F.lit(False)).alias("done"),
        F.lit(False).alias("has_page"),
        F.lit(False).alias("has_facts"),
    )
    p = box_pages.select(
        "url", F.lit(False).alias("in_frontier"), F.lit(False).alias("done"),
        is_success().alias("has_page"), F.lit(False).alias("has_facts"),
    )
    g = team_games.select(
        F.col("game_url").alias("url"), F.lit(False).alias("in_frontier"), F.lit(False).alias("done"),
        F.lit(False).alias("has_page"), F.lit(True).alias("has_facts"),
    )
    flags = f.unionByName(p).unionByName(g).where(F.col("url").isNotNull()).groupBy("url").agg(
        *[F.max(c).alias(c) for c in ["in_frontier", "done", "has_page", "has_facts"]]
    )
    state = (
        F.when(F.col("has_facts"), "loaded")
        .when(F.col("has_page") & ~F.col("done"), "ready")
        .when(F.col("done") & ~F.col("has_page"), "lost")
        .when(F.col("in_frontier") & ~F.col("done"), "waiting")
        .otherwise("stray")
    )
    return flags.withColumn("state", state)


def frontier_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Every known game URL classified as loaded, ready, lost, waiting or stray."""
    return frontier_reconcile_of(
        read_table(spark, folder, "frontier"),
        read_table(spark, folder, "box_pages"),
        read_table(spark, folder, "team_games"),
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what each ingestion stage found, loaded and rejected, as (stage, metric, value)."""
    lines = read_table(spark, folder, "url_lines")
    frontier = read_table(spark, folder, "frontier")
    pages = read_table(spark, folder, "box_pages")
    games = read_table(spark, folder, "team_games")

    def long(df: DataFrame, stage: str) -> DataFrame:
        cols = df.columns
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("metric"),
                                        F.col(c).cast("bigint").alias("value")) for c in cols]))
        )

    url = trim_ws(F.col("line"))
    links = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(url == "").alias("blank_lines"),
        F.count_distinct(F.when(url != "", url)).alias("distinct_urls"),
    )
    state = frontier_state(frontier)
    new_urls = (
        clean_lines(lines).select(F.col("url").alias("game_url")).distinct()
        .join(state.select("game_url"), "game_url", "left_anti").agg(F.count(F.lit(1)).alias("new_urls"))
    )
    front = frontier.agg(F.count(F.lit(1)).alias("rows")).crossJoin(
        state.agg(F.count(F.lit(1)).alias("distinct_urls"), F.count_if(~F.col("done")).alias("pending_urls"))
    ).crossJoin(new_urls)
    per_url = pages.groupBy("url").agg(F.count_if(is_success()).alias("ok"), F.count(F.lit(1)).alias("n"))
    page_stats = per_url.agg(
        F.sum("n").alias("fetch_rows"),
        (F.sum("n") - F.sum("ok")).alias("failed_rows"),
        F.count(F.lit(1)).alias("distinct_urls"),
        F.count_if(F.col("ok") == 0).alias("urls_without_success"),
    )
    distinct_rows = games.groupBy(*games.columns).agg(F.count(F.lit(1)).alias("c"))
    per_key = distinct_rows.groupBy("game_url", "team").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    files = per_key.agg(
        F.sum("rows").alias("rows"),
        F.sum("versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
    )
    return (
        long(links, "links")
        .unionByName(long(front, "frontier"))
        .unionByName(long(page_stats, "pages"))
        .unionByName(long(files, "files"))
    )


# The same results stated in SQL (DuckDB dialect) over the landed tables; tests use them as an independent
# statement of what the jobs above return.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(160)"

URL_LIST_CLEAN_SQL = f"""
SELECT url, count(*) AS n_lines
FROM (SELECT trim(line, {_WS}) AS url FROM url_lines)
WHERE url <> ''
GROUP BY url
"""

FRONTIER_PENDING_SQL = """
SELECT game_url
FROM frontier
GROUP BY game_url
HAVING NOT bool_or(coalesce(scraped_status = 1, false))
"""

FRONTIER_REGISTER_SQL = f"""
WITH st AS (
  SELECT game_url, CAST(max(CASE WHEN scraped_status = 1 THEN 1 ELSE 0 END) AS INTEGER) AS scraped_status
  FROM frontier GROUP BY game_url
), lines AS (
  SELECT DISTINCT trim(line, {_WS}) AS game_url FROM url_lines WHERE trim(line, {_WS}) <> ''
)
SELECT game_url, scraped_status, false AS is_new FROM st
UNION ALL
SELECT game_url, 0 AS scraped_status, true AS is_new FROM lines
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.game_url = lines.game_url)
"""

FRONTIER_STATUS_SQL = """
WITH st AS (
  SELECT game_url, count(*) AS n_rows, bool_or(coalesce(scraped_status = 1, false)) AS done
  FROM frontier GROUP BY game_url
), m AS (
  SELECT DISTINCT url FROM box_pages WHERE status = 200 AND html IS NOT NULL
)
SELECT st.game_url, st.n_rows,
       CAST(CASE WHEN st.done OR m.url IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS scraped_status,
       (NOT st.done AND m.url IS NOT NULL) AS marked_now
FROM st LEFT JOIN m ON st.game_url = m.url
"""

FRONTIER_RECONCILE_SQL = """
WITH u AS (
  SELECT game_url AS url, true AS in_frontier, coalesce(scraped_status = 1, false) AS done,
         false AS has_page, false AS has_facts FROM frontier
  UNION ALL
  SELECT url, false, false, (status = 200 AND html IS NOT NULL), false FROM box_pages
  UNION ALL
  SELECT game_url, false, false, false, true FROM team_games
), f AS (
  SELECT url, bool_or(in_frontier) AS in_frontier, bool_or(done) AS done,
         bool_or(has_page) AS has_page, bool_or(has_facts) AS has_facts
  FROM u WHERE url IS NOT NULL GROUP BY url
)
SELECT url, in_frontier, done, has_page, has_facts,
       CASE WHEN has_facts THEN 'loaded'
            WHEN has_page AND NOT done THEN 'ready'
            WHEN done AND NOT has_page THEN 'lost'
            WHEN in_frontier AND NOT done THEN 'waiting'
            ELSE 'stray' END AS state
FROM f
"""
