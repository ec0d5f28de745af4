"""Reading tables and cutting lineage through the session's shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import new_run_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder; Python workers get this package first."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to a fresh folder that all executors share, and read it back.

    Later steps then read files: a lost executor costs its own tasks only, never the
    steps before. The files stay, since the returned DataFrame reads them lazily.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, most: int) -> int:
    """The least ``n`` that at most ``most`` rows of ``counts`` reach.

    Found from how many rows have each n, with larger n taken together by their leading 10
    bits. So neither a sort nor more than some thousands of rows are needed.
    """
    cut = F.greatest(F.floor(F.log2("n")).cast("int") - 9, F.lit(0))
    level = F.expr("shiftleft(shiftright(n, _cut), _cut)")
    sizes = counts.withColumn("_cut", cut).groupBy(level.alias("n")).agg(F.count("*").alias("rows")).collect()
    least, total = 1 << 62, 0
    for row in sorted(sizes, key=lambda r: -r["n"]):
        total += row["rows"]
        if total > most:
            break
        least = row["n"]
    return least


def numbered(df: DataFrame) -> DataFrame:
    """Add ``_row``, a number that each row keeps however often the DataFrame is read.

    Rows of files are numbered by their place. Other rows are written first.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    except AnalysisException:
        return staged(df.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    files = placed.select("_file").distinct().withColumn("_nth", F.row_number().over(Window.orderBy("_file")))
    row = F.shiftleft(F.col("_nth").cast("long"), 40) + F.col("_at")
    return placed.join(staged(files, "files"), "_file").withColumn("_row", row).drop("_file", "_at", "_nth")
