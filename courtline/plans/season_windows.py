"""How much history gives the best forecasts: models of each season from different spans of earlier ones.

All models come from one pass over the rows. It adds up the products of all columns per
season. The sums of a span of seasons are those of its seasons added together, and they are
all that ridge regression needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators.analytics import game_results_of
from courtline.operators.games import game_file_load_rows
from courtline.operators.pregame import PREGAME_FEATURES, pregame_matrix_of
from courtline.session import new_run_dir, ship_package

MODEL_SCHEMA = (
    "season string, seasons_back int, first_season string, n_train bigint, feature_names array<string>, "
    "center array<double>, scale array<double>, coef array<double>, intercept double"
)


def season_products(rows: DataFrame, columns: list[str], shift: list[float]) -> dict[str, np.ndarray]:
    """Per season the matrix of summed products of (1, columns), each column less its ``shift``.

    Every task adds up its own rows, then one task adds up each season's matrices. The driver
    receives one small matrix per season.
    """
    ship_package(rows.sparkSession)
    schema, width, origin = "season string, v array<double>", len(columns) + 1, np.array(shift)

    def emit(sums):
        import pyarrow as pa

        for season, m in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([season]), pa.array([m.ravel()], type=pa.list_(pa.float64()))], ["season", "v"])

    def multiply(batches):
        sums = {}
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), *[batch.column(c).to_numpy(zero_copy_only=False) - s for c, s in zip(columns, origin, strict=True)]])
            seasons = np.array(batch.column("season").to_pylist(), dtype=object)
            for season in set(seasons):
                own = x[seasons == season]
                sums[season] = sums.get(season, 0.0) + own.T @ own
        yield from emit(sums)

    def add(batches):
        sums = {}
        for batch in batches:
            for season, v in zip(batch.column("season").to_pylist(), batch.column("v"), strict=True):
                sums[season] = sums.get(season, 0.0) + v.values.to_numpy()
        yield from emit(sums)

    found = rows.select("season", *columns).mapInArrow(multiply, schema).repartition("season").mapInArrow(add, schema).collect()
    return {r["season"]: np.array(r["v"]).reshape(width, width) for r in found}


def ridge_of_products(products: np.ndarray, shift: list[float], alpha: float) -> tuple:
    """Number of rows, center, scale, weights and intercept of ridge regression; the label is the last column."""
    n = products[0, 0]
    mean = products[0, 1:] / n
    spread = products[1:, 1:] / n - np.outer(mean, mean)
    variance = np.diag(spread)[:-1]
    # What rounding leaves of a constant column counts as no spread at all.
    constant = variance <= 1e-12 * np.diag(products)[1:-1] / n
    scale = np.where(constant, 1.0, np.sqrt(np.where(constant, 1.0, variance)))
    gram = n * spread[:-1, :-1] / np.outer(scale, scale)
    coef = np.linalg.solve(gram + alpha * np.eye(len(scale)), n * spread[:-1, -1] / scale)
    center = mean + shift
    return int(n), center[:-1].tolist(), scale.tolist(), coef.tolist(), float(center[-1])


def run_season_windows(rows: DataFrame, out: str, windows=(1, 3, 10, 50), features=PREGAME_FEATURES, alpha: float = 1.0) -> DataFrame:
    """Errors of every season's forecasts by models trained on the last ``windows`` seasons before it.

    Seasons are ordered by label. The first has no models, and a window may reach back
    further than the rows do. Writes all models with their scaling below ``out``. ``best``
    marks the smallest window whose mean error is the season's least.
    """
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    columns = [*features, S.LABEL]
    shift = [m or 0.0 for m in rows.agg(*[F.avg(c) for c in columns]).first()]
    products = season_products(rows, columns, shift)
    seasons = sorted(products)
    models = []
    for i, season in enumerate(seasons[1:], start=1):
        for w in windows:
            used = seasons[max(0, i - w):i]
            n, *model = ridge_of_products(sum(products[s] for s in used), shift, alpha)
            models.append((season, w, used[0], n, list(features), *model))
    spark.createDataFrame(models, MODEL_SCHEMA).write.mode("overwrite").parquet(f"{out}/models")
    fitted = spark.read.parquet(f"{out}/models").drop("feature_names")
    z = F.zip_with(F.zip_with(F.array(*features), "center", lambda x, m: x - m), "scale", lambda x, s: x / s)
    forecast = F.aggregate(F.zip_with(z, "coef", lambda x, w: x * w), F.col("intercept"), lambda total, x: total + x)
    span = ["season", "seasons_back", "first_season", "n_train"]
    errors = rows.join(fitted, "season").select(*span, (F.col(S.LABEL) - forecast).alias("e")).groupBy(*span).agg(
        F.count("*").alias("n_test"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")
    )
    of_season = Window.partitionBy("season")
    good = F.col("mae") <= F.min("mae").over(of_season) * (1 + 1e-6)
    errors = errors.withColumn("good", F.when(good, F.col("seasons_back")))
    return errors.withColumn("best", F.col("seasons_back").eqNullSafe(F.min("good").over(of_season))).drop("good")


def season_window_training(spark: SparkSession, folder: str) -> DataFrame:
    """Errors per season and span of history, from what is known before tip-off."""
    games = game_file_load_rows(spark, folder)
    return run_season_windows(pregame_matrix_of(games, game_results_of(games)), new_run_dir(spark, "season-windows"))
