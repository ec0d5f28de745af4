"""Each regressor fitted on all clean rows, standardised with moments over all rows.

These return every row's fitted points so the fits can be inspected and compared; the
training run (``courtline.plans.training``) fits the same models on a train split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import models as M
from courtline.operators.features import feature_matrix, feature_moments_of, moments_to_lists, standard_scale_of
from courtline.session import shared_dir


def _scaled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised rows written to the shared checkpoint folder.

    Iterative fits read them many times; the checkpoint cuts the lineage back to the
    page and file tables, and a lost executor rereads the files instead of recomputing.
    """
    shared_dir(spark)
    matrix = feature_matrix(spark, folder)
    center, scale = moments_to_lists(feature_moments_of(matrix))
    return standard_scale_of(matrix, center, scale).checkpoint(eager=True)


def _fitted(spark: SparkSession, folder: str, fit) -> DataFrame:
    rows = _scaled_rows(spark, folder)
    model = fit(rows)
    return M.predictions_of(rows, model)


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fitted points of every clean row."""
    return _fitted(spark, folder, M.fit_linear_model)


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge (alpha 1.0) fitted points of every clean row."""
    return _fitted(spark, folder, lambda df: M.fit_ridge_model(df, 1.0))


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso (alpha 0.01) fitted points of every clean row."""
    return _fitted(spark, folder, lambda df: M.fit_lasso_model(df, 0.01))


def fit_sgd(spark: SparkSession, folder: str) -> DataFrame:
    """SGD-fitted linear model's points for every clean row."""
    return _fitted(spark, folder, M.fit_sgd_model)


def fit_svr(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVR (C 100, epsilon 0.1) fitted points of every clean row."""
    return _fitted(spark, folder, lambda df: M.fit_svr_model(df, 100.0, 0.1))


def fit_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """One-hidden-layer network (50 ReLU units) fitted points of every clean row."""
    return _fitted(spark, folder, M.fit_mlp_model)
