"""Model input: the clean feature matrix, the seeded split, moments and standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators.games import game_file_load_rows

KEY = ["game_url", "team"]


def feature_matrix_of(games: DataFrame, features=S.FEATURES, label: str = S.LABEL) -> DataFrame:
    """Key, label and ordered features as doubles; rows with a null or NaN value dropped."""
    cols = [label] + list(features)
    out = games.select(*KEY, *[F.col(c).cast("double").alias(c) for c in cols])
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return out.where(complete)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Label pts and the 27 ordered model features for every complete loaded row."""
    return feature_matrix_of(game_file_load_rows(spark, folder))


def in_test_column(test_share: float = 0.2, seed: int = 42) -> Column:
    """Seeded hash of the row key: a fixed function of seed and key, independent of order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY]), F.lit(1_000_000))
    return bucket < F.lit(int(round(test_share * 1_000_000)))


def train_test_split_of(matrix: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return matrix.select(*KEY, in_test_column(test_share, seed).alias("in_test"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic ~80/20 train/test membership of every clean feature row."""
    return train_test_split_of(feature_matrix(spark, folder))


def feature_moments_of(matrix: DataFrame, features=S.FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    one = matrix.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("feature"),
            F.col(f"m_{c}").alias("mean"),
            F.col(f"s_{c}").alias("std"),
        )
        for i, c in enumerate(features)
    ]
    return one.select("n", F.inline(F.array(*entries))).select(
        "position", "feature", "n", "mean", "std",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def feature_moments(spark: SparkSession, folder: str, rows: str = "all") -> DataFrame:
    """Scaler parameters per feature; ``rows`` is 'all', 'train' or 'test'."""
    matrix = feature_matrix(spark, folder)
    if rows != "all":
        matrix = matrix.where(in_test_column() == (rows == "test"))
    return feature_moments_of(matrix)


def moments_to_lists(moments: DataFrame) -> tuple[list[float], list[float]]:
    """Collect the 27 (mean, scale) pairs to the driver, in feature order."""
    rows = sorted(moments.select("position", "mean", "scale").collect(), key=lambda r: r["position"])
    means = [float(r["mean"]) if r["mean"] is not None else 0.0 for r in rows]
    scales = [float(r["scale"]) if r["scale"] is not None else 1.0 for r in rows]
    return means, scales


def scaled_columns(center: list[float], scale: list[float], features=S.FEATURES) -> list[Column]:
    """(x - center) / scale for each feature as literal arithmetic (stays in codegen)."""
    return [
        ((F.col(c) - F.lit(m)) / F.lit(s if s != 0 else 1.0)).alias(c)
        for c, m, s in zip(features, center, scale)
    ]


def standard_scale_of(matrix: DataFrame, center: list[float], scale: list[float]) -> DataFrame:
    return matrix.select(*KEY, S.LABEL, *scaled_columns(center, scale))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean feature row standardised with the moments over all rows."""
    matrix = feature_matrix(spark, folder)
    center, scale = moments_to_lists(feature_moments_of(matrix))
    return standard_scale_of(matrix, center, scale)
