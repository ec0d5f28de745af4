"""Which columns the site's tables had, season by season, so that a changed layout is noticed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.arrow_pass import python_pass
from courtline.sources.tables import latest_success, read_table

PAGE_TABLES = ["box_pages", "player_pages", "schedule_pages", "league_pages"]

_COLUMNS = T.StructType([T.StructField("columns", T.ArrayType(T.StructType([
    T.StructField("table_id", T.StringType()), T.StructField("stat", T.StringType()), T.StructField("label", T.StringType()),
])))])


def _columns_fn(html):
    from courtline.functions.html import table_columns

    return {"columns": [{"table_id": table, "stat": stat, "label": label} for table, stat, label in table_columns(html)]}


def season_of_url(url: Column) -> Column:
    """The year in which the season of a season, schedule or box-score page ends; null for other pages."""
    named = F.regexp_extract(url, r"NBA_(\d{4})", 1).try_cast("int")
    year, month = (F.regexp_extract(url, r"/boxscores/(\d{4})(\d{2})", k).try_cast("int") for k in (1, 2))
    return F.coalesce(named, year + F.when(month >= 10, 1).otherwise(0))


def page_layout_history_of(pages: DataFrame) -> DataFrame:
    """Per table, column and header label: the first and last season, and the numbers of seasons and pages that have it.

    Only the latest successful fetch of a page counts. A column that was renamed gives a row
    for each of its labels.
    """
    latest = latest_success(pages.where(season_of_url(F.col("url")).isNotNull()))
    found = python_pass(latest, _columns_fn, ["html"], ["url"], _COLUMNS)
    column = ["table_id", "stat", "label"]
    by_season = found.select(season_of_url(F.col("url")).alias("season"), F.inline("columns")).groupBy(*column, "season").agg(F.count("*").alias("pages"))
    return by_season.groupBy(*column).agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"), F.count("*").alias("seasons"), F.sum("pages").alias("pages")
    )


def page_layout_history(spark: SparkSession, folder: str) -> DataFrame:
    """Column history of all landed pages."""
    tables = [read_table(spark, folder, t).select("url", "status", "fetched_at", "html") for t in PAGE_TABLES]
    return page_layout_history_of(reduce(DataFrame.unionByName, tables))
