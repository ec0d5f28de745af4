"""Scans of the landed tables and the 'latest successful fetch' view of page tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when a scan yields fewer splits than cores.

    A table stored as one small file is read by a single task; CPU-heavy row work
    (typing 49 text columns, say) then runs serially. Large inputs have many splits and
    pass through unchanged, so this adds a shuffle only where it buys parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def is_success(status: Column | str = "status", html: Column | str = "html") -> Column:
    """A usable fetch: HTTP 200 with a body."""
    status = F.col(status) if isinstance(status, str) else status
    html = F.col(html) if isinstance(html, str) else html
    return (status == 200) & html.isNotNull()


def latest_success(pages: DataFrame) -> DataFrame:
    """One row per URL: its latest successful fetch (greatest fetched_at, ties: greatest html).

    Only (url, fetched_at, html) cross the shuffle; the aggregate is partial per map task,
    so a URL fetched very many times still leaves one candidate per task.
    """
    best = (
        pages.where(is_success())
        .select("url", F.struct("fetched_at", "html").alias("w"))
        .groupBy("url")
        .agg(F.max("w").alias("w"))
    )
    return best.select("url", F.col("w.fetched_at").alias("fetched_at"), F.col("w.html").alias("html"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Latest successful fetch per URL with its fetch and failure counts (one aggregation)."""
    ok = is_success()
    agg = pages.groupBy("url").agg(
        F.max(F.when(ok, F.struct("fetched_at", "html"))).alias("w"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(~ok).alias("n_failed"),
    )
    return agg.where(F.col("w").isNotNull()).select(
        "url",
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.html").alias("html"),
        "n_fetches",
        "n_failed",
    )


def latest_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable copy of every landed box-score page, with fetch counts."""
    return latest_pages(read_table(spark, folder, "box_pages"))


def latest_success_of(spark: SparkSession, folder: str, table: str, url: str | None = None) -> DataFrame:
    pages = read_table(spark, folder, table)
    if url is not None:
        pages = pages.where(F.col("url") == url)
    return latest_success(pages)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
