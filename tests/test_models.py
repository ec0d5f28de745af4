"""Fits against NumPy brute force on made-up rows, and the laws on the landed rows."""

import numpy as np
import pytest

from courtline.operators import features as FE
from courtline.operators import models as M

FEATS = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def synthetic(spark):
    # Made-up regression rows with a collinear column (x3 = x1 + x2) and noise.
    rng = np.random.default_rng(7)
    n = 3000
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    y = 3 + 2 * x1 - x2 + rng.normal(scale=0.5, size=n) + 0.3 * x1 * x2
    rows = [(f"g{i}", "T", float(a), float(b), float(a + b), float(t)) for i, (a, b, t) in enumerate(zip(x1, x2, y))]
    df = spark.createDataFrame(rows, "game_url string, team string, x1 double, x2 double, x3 double, pts double")
    X = np.column_stack([x1, x2, x1 + x2])
    return df.cache(), X, y


def _pred(model, X):
    return model.intercept + X @ np.asarray(model.coef)


def test_linear_and_ridge_match_closed_forms(synthetic):
    df, X, y = synthetic
    A = np.column_stack([np.ones(len(y)), X])
    ols = A @ np.linalg.lstsq(A, y, rcond=None)[0]
    lin = M.fit_linear_model(df, FEATS)
    assert np.max(np.abs(_pred(lin, X) - ols)) < 1e-8
    P = np.eye(4)
    P[0, 0] = 0
    beta = np.linalg.lstsq(A.T @ A + P, A.T @ y, rcond=None)[0]
    ridge = M.fit_ridge_model(df, 1.0, FEATS)
    assert np.max(np.abs(_pred(ridge, X) - A @ beta)) < 1e-8


def test_lasso_satisfies_optimality(synthetic):
    df, X, y = synthetic
    m = M.fit_lasso_model(df, 0.01, FEATS)
    r = y - _pred(m, X)
    grad = X.T @ r / len(y)
    w = np.asarray(m.coef)
    for g, wj in zip(grad, w):
        if abs(wj) > 1e-9:
            assert abs(g - 0.01 * np.sign(wj)) < 1e-6
        else:
            assert abs(g) <= 0.01 + 1e-6


def test_sgd_objective_within_one_percent(synthetic):
    df, X, y = synthetic
    n = len(y)
    m = M.fit_sgd_model(df, FEATS)

    def objective(b, w):
        return np.mean((y - b - X @ w) ** 2) / 2 + 0.5e-4 * w @ w

    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.lstsq(Xc.T @ Xc / n + 1e-4 * np.eye(3), Xc.T @ yc / n, rcond=None)[0]
    best = objective(y.mean() - X.mean(0) @ w, w)
    assert objective(m.intercept, np.asarray(m.coef)) <= 1.01 * best


def test_svr_beats_starting_point_and_linear_mae(synthetic):
    df, X, y = synthetic

    def objective(b, w):
        return 0.5 * w @ w + 100 * np.maximum(np.abs(y - b - X @ w) - 0.1, 0).sum()

    svr = M.fit_svr_model(df, 100.0, 0.1, FEATS)
    lin = M.fit_linear_model(df, FEATS)
    assert objective(svr.intercept, np.asarray(svr.coef)) <= objective(lin.intercept, np.asarray(lin.coef))
    # A random perturbation never improves a (near) optimum by more than 1%.
    rng = np.random.default_rng(0)
    base = objective(svr.intercept, np.asarray(svr.coef))
    for _ in range(20):
        d = rng.normal(scale=0.01, size=4)
        assert objective(svr.intercept + d[0], np.asarray(svr.coef) + d[1:]) >= 0.99 * base
    mae_svr = np.mean(np.abs(y - _pred(svr, X)))
    mae_lin = np.mean(np.abs(y - _pred(lin, X)))
    assert mae_svr <= 1.05 * mae_lin


def test_mlp_fits_at_least_as_well_as_allowed(synthetic, spark):
    df, X, y = synthetic
    mlp = M.fit_mlp_model(df, hidden=8, features=FEATS, max_passes=40)
    pred = np.array([r["predicted"] for r in M.predictions_of(df, mlp, FEATS).orderBy("game_url").collect()])
    order = np.argsort([f"g{i}" for i in range(len(y))])
    mse = np.mean((y[order] - pred) ** 2)
    lin = M.fit_linear_model(df, FEATS)
    assert mse <= 1.5 * np.mean((y - _pred(lin, X)) ** 2)


def test_split_is_keyed_and_near_eighty_twenty(spark, sf001):
    m = FE.feature_matrix(spark, sf001)
    a = FE.train_test_split_of(m).collect()
    b = FE.train_test_split_of(m.repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["in_test"] for r in a) / len(a)
    assert abs(share - 0.2) < 0.03
    other = {(r["game_url"], r["team"]): r["in_test"] for r in FE.train_test_split_of(m, seed=7).collect()}
    assert any(other[(r["game_url"], r["team"])] != r["in_test"] for r in a)


def test_standard_scale_law(spark, sf001):
    z = FE.standard_scale(spark, sf001).toPandas()
    for c in ["fga", "fg_pct", "def_rtg"]:
        assert abs(z[c].mean()) < 1e-9 and abs(z[c].std(ddof=0) - 1) < 1e-9


def test_vectorised_network_scores_match_column_arithmetic(spark):
    # Made-up network weights and rows, including a row with a missing feature.
    rng = np.random.default_rng(3)
    net = M.MLPModel(0.5, rng.normal(size=4 * 3).tolist(), rng.normal(size=4).tolist(), rng.normal(size=4).tolist())
    rows = [(float(a), float(b), float(c)) for a, b, c in rng.normal(size=(50, 3))] + [(1.0, None, 2.0)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double")
    scored, cols = M.with_scores(df, {"net": net}, FEATS)
    got = [r[0] for r in scored.select(cols["net"]).collect()]
    want = [r[0] for r in df.select(net.score_column(FEATS)).collect()]
    assert got[-1] is None
    assert np.allclose(got[:-1], want[:-1], rtol=1e-12, atol=1e-12)
