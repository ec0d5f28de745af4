"""Model store I/O and scoring with stored scaler and models.

Stored parameters are a handful of small rows; they are read to the driver once and
turned into literal column arithmetic, so scoring any number of rows is a narrow,
code-generated projection with no join.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schema as S
from courtline.operators.models import LinearModel, MLPModel, with_scores
from courtline.sources.tables import read_table


def latest_models(store: DataFrame) -> DataFrame:
    """One row per model name: the latest trained_at wins; an unknown time counts as earliest."""
    return store.groupBy("model").agg(F.max_by(F.struct(*store.columns), F.struct("trained_at")).alias("r")).select("r.*")


def _usable(latest: DataFrame) -> Column:
    n = F.size("feature_names")
    h = F.size("hidden_bias")
    usable = (
        F.when(F.col("model") == S.SCALER_KEY, (F.size("center") == n) & (F.size("scale") == n))
        .when(F.col("kind") == "linear", (F.size("coef") == n) & F.col("intercept").isNotNull())
        .when(
            F.col("kind") == "mlp",
            (h > 0) & (F.size("hidden_coef") == h * n) & (F.size("output_coef") == h) & F.col("intercept").isNotNull(),
        )
        .otherwise(F.lit(False))
    )
    return F.coalesce(usable, F.lit(False))


def model_store_load_of(store: DataFrame) -> DataFrame:
    """Each stored entry with its feature count and whether its parameter shapes are usable."""
    latest = latest_models(store)
    return latest.select("model", "kind", F.size("feature_names").cast("int").alias("n_features"),
                         _usable(latest).alias("usable"))


def model_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scaler and models with a shape check of each entry."""
    return model_store_load_of(read_table(spark, folder, "model_store"))


def load_models(store: DataFrame, names: list[str] | None = None):
    """(center, scale, {model: LinearModel | MLPModel}) from the usable latest entries.

    ``names`` limits the models to load; by default all are loaded, so a store with very
    many models should name those to score with.

    Returns (None, None, {}) when there is no usable scaler, which means no scoring.
    """
    latest = latest_models(store)
    if names is not None:
        latest = latest.where(F.col("model").isin(S.SCALER_KEY, *names))
    rows = latest.where(_usable(latest)).collect()
    scaler = next((r for r in rows if r["model"] == S.SCALER_KEY), None)
    if scaler is None:
        return None, None, {}
    models = {}
    for r in sorted(rows, key=lambda r: r["model"]):
        if r["model"] == S.SCALER_KEY:
            continue
        if r["kind"] == "linear":
            models[r["model"]] = LinearModel(float(r["intercept"]), list(r["coef"]))
        elif r["kind"] == "mlp":
            models[r["model"]] = MLPModel(float(r["intercept"]), list(r["hidden_coef"]),
                                          list(r["hidden_bias"]), list(r["output_coef"]))
    return list(scaler["center"]), list(scaler["scale"]), models


def _all_present(features) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def scaled(center, scale, features=S.FEATURES) -> list[Column]:
    return [
        ((F.col(c) - F.lit(float(m))) / F.lit(float(s) if s else 1.0)).alias(c)
        for c, m, s in zip(features, center, scale)
    ]


def score_long(rows: DataFrame, keep: list[str], center, scale, models: dict, features=S.FEATURES) -> DataFrame:
    """One row per input row and model: ``keep`` columns, model, predicted_score.

    A null feature gives a null score for every model.
    """
    z, scores = with_scores(rows.select(*keep, *scaled(center, scale, features)), models, features)
    present = _all_present(features)
    entries = [
        F.struct(F.lit(name).alias("model"), F.when(present, scores[name]).alias("predicted_score"))
        for name in models
    ]
    if not entries:
        return z.select(*keep, F.lit(None).cast("string").alias("model"),
                        F.lit(None).cast("double").alias("predicted_score")).limit(0)
    return z.select(*keep, F.inline(F.array(*entries)))


def predict_scores_of(serving: DataFrame, store: DataFrame) -> DataFrame:
    center, scale, models = load_models(store)
    if center is None:
        return serving.select("team", F.lit(None).cast("string").alias("model"),
                              F.lit(None).cast("double").alias("predicted_score")).limit(0)
    return score_long(serving, ["team"], center, scale, models)


def predict_scores(spark: SparkSession, folder: str, season: int = 2025) -> DataFrame:
    """Every snapshot team scored by every stored model from its season averages."""
    from courtline.operators.snapshot import serving_features

    return predict_scores_of(serving_features(spark, folder, season), read_table(spark, folder, "model_store"))


def evaluation_of(rows: DataFrame, center, scale, models: dict, label: str = S.LABEL) -> DataFrame:
    """Error metrics per model in a single global aggregation (every model scored in-row)."""
    z, scores = with_scores(rows.select(label, *scaled(center, scale)), models)
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(label).alias("var_y")]
    for i, name in enumerate(models):
        e = F.col(label) - scores[name]
        aggs += [F.avg(F.abs(e)).alias(f"mae_{i}"), F.avg(e * e).alias(f"mse_{i}")]
    one = z.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("model"), F.col(f"mae_{i}").alias("mae"), F.col(f"mse_{i}").alias("mse"))
        for i, name in enumerate(models)
    ]
    return one.select("n", "var_y", F.inline(F.array(*entries))).select(
        "model", "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"),
    )


def stored_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean feature row scored with each stored model; error metrics per model."""
    from courtline.operators.features import feature_matrix

    center, scale, models = load_models(read_table(spark, folder, "model_store"))
    if center is None:
        raise ValueError("model store has no usable scaler")
    return evaluation_of(feature_matrix(spark, folder), center, scale, models)


def model_store_rows(spark: SparkSession, center, scale, models: dict, trained_at: datetime | None = None,
                     labels=S.FEATURE_LABELS) -> DataFrame:
    """Parameter rows for the scaler and models, in the model store layout."""
    trained_at = trained_at or datetime.now(timezone.utc).replace(tzinfo=None)
    labels = list(labels)
    rows = [(S.SCALER_KEY, "scaler", labels, [float(x) for x in center], [float(x) for x in scale],
             None, None, None, None, None, trained_at)]
    for name, m in models.items():
        if isinstance(m, MLPModel):
            rows.append((name, "mlp", labels, None, None, None, float(m.intercept),
                         [float(x) for x in m.hidden_coef], [float(x) for x in m.hidden_bias],
                         [float(x) for x in m.output_coef], trained_at))
        else:
            rows.append((name, "linear", labels, None, None, [float(x) for x in np.asarray(m.coef)],
                         float(m.intercept), None, None, None, trained_at))
    return spark.createDataFrame(rows, S.MODEL_STORE_SCHEMA)


# Shape check of each stored entry stated in SQL (DuckDB dialect), for tests; names are unique.
MODEL_STORE_LOAD_SQL = """
SELECT model, kind, CAST(len(feature_names) AS INTEGER) AS n_features,
       coalesce(CASE
         WHEN model = 'feature_scaler'
           THEN len(center) = len(feature_names) AND len(scale) = len(feature_names)
         WHEN kind = 'linear'
           THEN len(coef) = len(feature_names) AND intercept IS NOT NULL
         WHEN kind = 'mlp'
           THEN len(hidden_bias) > 0 AND len(hidden_coef) = len(hidden_bias) * len(feature_names)
                AND len(output_coef) = len(hidden_bias) AND intercept IS NOT NULL
         ELSE false END, false) AS usable
FROM model_store
"""
