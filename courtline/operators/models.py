"""The six score regressors as distributed jobs.

Every fit works on standardised rows. Passes over the data run in executor tasks
(NumPy on Arrow batches inside ``mapInArrow``) and return per-partition partial sums or
parameters; only those small vectors reach the driver, where a 28x28 system is solved
or parameters are averaged.

* least squares and ridge: closed form from one Gram-matrix pass;
* lasso: coordinate descent on the same Gram matrix (covariance updates);
* SGD: each shard runs the epoch schedule on its own rows in whitened coordinates,
  shards are averaged (one-shot parameter averaging, Zinkevich et al., NIPS 2010);
* linear SVR: majorise-minimise on the epsilon-insensitive loss; each round is one
  weighted Gram pass (iteratively reweighted least squares);
* MLP: rounds of local mini-batch Adam from shared weights, averaged per round
  (federated averaging, McMahan et al., AISTATS 2017), warm-started from least squares.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline import schema as S

_VEC = T.StructType([T.StructField("v", T.ArrayType(T.DoubleType()))])
#: Most rows that one task of an iterative fit holds (about 15 MB of features).
SHARD_ROWS = 1 << 16
#: Partial sums that the driver receives of each pass over the rows.
SUMS = 8
#: Gradient steps that are solved together.
STEPS_AT_ONCE = 32


@dataclass
class LinearModel:
    intercept: float
    coef: list[float]
    kind: str = "linear"

    def score_column(self, features=S.FEATURES) -> Column:
        expr = F.lit(float(self.intercept))
        for c, w in zip(features, self.coef):
            expr = expr + F.lit(float(w)) * F.col(c)
        return expr


@dataclass
class MLPModel:
    intercept: float
    hidden_coef: list[float]
    hidden_bias: list[float]
    output_coef: list[float]
    kind: str = "mlp"
    extra: dict = field(default_factory=dict)

    def score_column(self, features=S.FEATURES) -> Column:
        """Network output as array expressions over literal weights (compact plans)."""
        d = len(features)
        z = F.array(*[F.col(c).cast("double") for c in features])
        units = F.array(*[
            F.array(*[F.lit(float(x)) for x in self.hidden_coef[k * d:(k + 1) * d]])
            for k in range(len(self.hidden_bias))
        ])
        bias = F.array(*[F.lit(float(x)) for x in self.hidden_bias])
        out = F.array(*[F.lit(float(x)) for x in self.output_coef])
        hidden = F.transform(
            units,
            lambda wk, k: F.greatest(
                F.lit(0.0),
                F.aggregate(F.zip_with(wk, z, lambda a, b: a * b), bias[k], lambda acc, x: acc + x),
            ),
        )
        return F.aggregate(F.zip_with(hidden, out, lambda a, b: a * b), F.lit(float(self.intercept)),
                           lambda acc, x: acc + x)


def _partition_vectors(df: DataFrame, cols: list[str], fn, whole: bool = False) -> np.ndarray:
    """Sum of ``fn(X) -> 1-D array`` over all rows, given as float matrices.

    ``fn`` sees one Arrow batch at a time, or with ``whole`` all rows of a partition at
    once, which ``_shard`` keeps bounded. Executors add the partitions' vectors up, so the
    driver receives ``SUMS`` of them at most.
    """
    from courtline.session import ship_package

    ship_package(df.sparkSession)

    def run(batches):
        import pyarrow as pa

        parts = (
            np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols]).astype(np.float64)
            for batch in batches if batch.num_rows
        )
        if whole:
            held = list(parts)
            parts = [np.vstack(held)] if held else []
        out = None
        for X in parts:
            out = fn(X) if out is None else out + fn(X)
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array([out.tolist()], type=pa.list_(pa.float64()))], ["v"])

    def add(batches):
        import pyarrow as pa

        out = None
        for batch in batches:
            for v in batch.column(0):
                x = v.values.to_numpy()
                out = x if out is None else out + x
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array([out], type=pa.list_(pa.float64()))], ["v"])

    rows = df.select(*cols).mapInArrow(run, _VEC).repartition(SUMS).mapInArrow(add, _VEC).collect()
    if not rows:
        raise ValueError("no rows to fit")
    return np.sum([np.asarray(r["v"], dtype=np.float64) for r in rows], axis=0)


def _design(X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a [label, features...] block into (y, [1, features...])."""
    y = X[:, 0]
    Z = np.column_stack([np.ones(len(X)), X[:, 1:]])
    return y, Z


def gram(df: DataFrame, features=S.FEATURES, label: str = S.LABEL) -> dict:
    """One pass: n, sums of y and y^2, [1,z]'[1,z] and [1,z]'y."""
    d = len(features) + 1

    def part(X):
        y, Z = _design(X)
        return np.concatenate([[len(y), y.sum(), y @ y], (Z.T @ Z).ravel(), Z.T @ y])

    v = _partition_vectors(df, [label, *features], part)
    n, sy, syy = v[0], v[1], v[2]
    G = v[3:3 + d * d].reshape(d, d)
    b = v[3 + d * d:]
    return {"n": n, "sy": sy, "syy": syy, "G": G, "b": b}


def _solve_penalised(stats: dict, penalty: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of (G + P) beta = b (features may be collinear)."""
    A = stats["G"] + penalty
    beta, *_ = np.linalg.lstsq(A, stats["b"], rcond=1e-12)
    return beta


def fit_linear_model(df: DataFrame, features=S.FEATURES, label: str = S.LABEL, stats=None) -> LinearModel:
    """Ordinary least squares with intercept."""
    stats = stats or gram(df, features, label)
    d = len(features) + 1
    beta = _solve_penalised(stats, np.zeros((d, d)))
    return LinearModel(float(beta[0]), beta[1:].tolist())


def fit_ridge_model(df: DataFrame, alpha: float = 1.0, features=S.FEATURES, label: str = S.LABEL,
                    stats=None) -> LinearModel:
    """Minimise sum of squared errors + alpha * ||w||^2; intercept not penalised."""
    stats = stats or gram(df, features, label)
    d = len(features) + 1
    P = np.eye(d) * alpha
    P[0, 0] = 0.0
    beta = _solve_penalised(stats, P)
    return LinearModel(float(beta[0]), beta[1:].tolist())


def fit_lasso_model(df: DataFrame, alpha: float = 0.01, features=S.FEATURES, label: str = S.LABEL,
                    stats=None, tol: float = 1e-12, max_sweeps: int = 100_000) -> LinearModel:
    """Minimise (1/2n) sum of squared errors + alpha * ||w||_1 by coordinate descent.

    Works on centred sufficient statistics, so each sweep costs O(d^2) on the driver
    and the data is read once.
    """
    stats = stats or gram(df, features, label)
    n = stats["n"]
    G, b = stats["G"], stats["b"]
    mean_z = G[0, 1:] / n
    mean_y = b[0] / n
    C = G[1:, 1:] / n - np.outer(mean_z, mean_z)
    c = b[1:] / n - mean_z * mean_y
    w = np.zeros(len(c))
    diag = np.diag(C).copy()
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(len(w)):
            if diag[j] <= 0:
                continue
            rho = c[j] - C[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    intercept = mean_y - mean_z @ w
    return LinearModel(float(intercept), w.tolist())


def _shard(df: DataFrame, n_rows: float, key_cols=("game_url", "team")) -> DataFrame:
    """Hash-shard rows by key and sort within shards, so iterative fits are repeatable.

    There are as many shards as cores, or more where a shard would exceed ``SHARD_ROWS``.
    """
    shards = max(df.sparkSession.sparkContext.defaultParallelism, -(-int(n_rows) // SHARD_ROWS))
    return df.repartition(shards, *key_cols).sortWithinPartitions(*key_cols)


def whitening(stats: dict, rel_floor: float = 1e-9) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature means, a whitening map P (features x k) and the kept covariance eigenvalues.

    Exactly collinear directions (eigenvalue below ``rel_floor`` of the largest) carry
    no information and are left out.
    """
    n = stats["n"]
    G = stats["G"]
    mu = G[0, 1:] / n
    cov = G[1:, 1:] / n - np.outer(mu, mu)
    lam, V = np.linalg.eigh(cov)
    keep = lam > rel_floor * max(lam.max(), 1e-300)
    lam, V = lam[keep], V[:, keep]
    return mu, V / np.sqrt(lam), lam


def fit_sgd_model(df: DataFrame, features=S.FEATURES, label: str = S.LABEL, alpha: float = 1e-4,
                  eta0: float = 0.01, power_t: float = 0.25, max_iter: int = 1000, tol: float = 1e-3,
                  n_iter_no_change: int = 5, seed: int = 42, stats=None) -> LinearModel:
    """Squared-loss SGD with L2 penalty; shards fit independently and are averaged.

    Within a shard: epochs over shuffled rows with step eta0 / t^power_t, stopping
    after ``n_iter_no_change`` epochs whose loss does not improve by ``tol``.
    Steps are taken in whitened coordinates (the covariance from one Gram pass),
    i.e. preconditioned SGD: the objective is unchanged, but near-collinear box-score
    columns no longer stall convergence. The L2 term, expressed in those coordinates,
    is applied as an implicit (proximal) shrink so it stays stable.
    """
    stats = stats or gram(df, features, label)
    mu, P, lam = whitening(stats)
    shrink_scale = alpha / lam

    def part(X):
        y = X[:, 0]
        Xt = (X[:, 1:] - mu) @ P
        rng = np.random.default_rng(seed)
        u = np.zeros(Xt.shape[1])
        b = 0.0
        t = 1.0
        best = np.inf
        stall = 0
        for _ in range(max_iter):
            loss = 0.0
            order = rng.permutation(len(y))
            for start in range(0, len(y), STEPS_AT_ONCE):
                rows = order[start:start + STEPS_AT_ONCE]
                x = Xt[rows]
                eta = eta0 / (t + np.arange(len(rows))) ** power_t
                # Each row's error after the steps of the rows before it, in one solve.
                earlier = np.tril((x @ x.T + 1.0) * eta, -1)
                err = np.linalg.solve(np.eye(len(rows)) + earlier, b + x @ u - y[rows])
                loss += 0.5 * float(err @ err)
                u = (u - (eta * err) @ x) / (1.0 + eta.sum() * shrink_scale)
                b -= float(eta @ err)
                t += len(rows)
            loss /= len(y)
            stall = stall + 1 if loss > best - tol else 0
            best = min(best, loss)
            if stall >= n_iter_no_change:
                break
        n = float(len(y))
        return np.concatenate([[n, n * b], n * u])

    v = _partition_vectors(_shard(df, stats["n"]), [label, *features], part, whole=True)
    n = v[0]
    u = v[2:] / n
    w = P @ u
    return LinearModel(float(v[1] / n - w @ mu), w.tolist())


def linear_objective_terms(df: DataFrame, model: LinearModel, features=S.FEATURES, label: str = S.LABEL,
                           epsilon: float = 0.1) -> dict:
    """n, sum of squared errors, sum of absolute errors and of epsilon-insensitive losses."""
    e = F.col(label) - model.score_column(features)
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.sum(F.greatest(F.abs(e) - F.lit(epsilon), F.lit(0.0))).alias("eps_loss"),
    ).first()
    return r.asDict()


def fit_svr_model(df: DataFrame, C: float = 100.0, epsilon: float = 0.1, features=S.FEATURES,
                  label: str = S.LABEL, max_iter: int = 5000, rel_tol: float = 1e-5,
                  start: LinearModel | None = None) -> LinearModel:
    """Linear SVR: minimise 0.5 ||w||^2 + C * sum max(0, |e| - epsilon).

    Uses max(0, |e| - eps) = (|e - eps| + |e + eps|) / 2 - eps and the bound
    |r| <= r^2 / (2a) + a / 2, so each round minimises a weighted least-squares
    surrogate (one distributed pass for the weighted Gram matrix, a 28x28 solve on the
    driver). The objective never increases; iteration stops when it settles.
    """
    d = len(features) + 1
    beta = np.concatenate([[start.intercept], start.coef]) if start else None
    if beta is None:
        base = fit_ridge_model(df, 1.0, features, label)
        beta = np.concatenate([[base.intercept], base.coef])
    penalty = np.eye(d)
    penalty[0, 0] = 0.0
    floor = 1e-8
    best_beta, best_obj, prev_obj = beta.copy(), np.inf, np.inf
    rounds = 0
    for _ in range(max_iter):
        current = beta.copy()

        def part(X, current=current):
            y, Z = _design(X)
            e = y - Z @ current
            a = np.maximum(np.abs(e - epsilon), floor)
            b = np.maximum(np.abs(e + epsilon), floor)
            p = (1.0 / a + 1.0 / b) / 4.0
            q = epsilon * (1.0 / b - 1.0 / a) / 2.0
            loss = np.maximum(np.abs(e) - epsilon, 0.0).sum()
            Zp = Z * p[:, None]
            return np.concatenate([[loss], (Zp.T @ Z).ravel(), Zp.T @ y, Z.T @ q])

        v = _partition_vectors(df, [label, *features], part)
        rounds += 1
        obj = 0.5 * float(current[1:] @ current[1:]) + C * v[0]
        if obj < best_obj:
            best_obj, best_beta = obj, current
        if prev_obj - obj <= rel_tol * max(abs(obj), 1.0) and np.isfinite(prev_obj):
            break
        prev_obj = obj
        G = v[1:1 + d * d].reshape(d, d)
        gy = v[1 + d * d:1 + d * d + d]
        gq = v[1 + d * d + d:]
        beta, *_ = np.linalg.lstsq(penalty + 2.0 * C * G, 2.0 * C * gy + C * gq, rcond=1e-14)
    model = LinearModel(float(best_beta[0]), best_beta[1:].tolist())
    model.rounds = rounds
    model.objective = best_obj
    return model


def fit_mlp_model(df: DataFrame, hidden: int = 50, features=S.FEATURES, label: str = S.LABEL,
                  alpha: float = 1e-4, learning_rate: float = 1e-3, batch_size: int = 200,
                  max_passes: int = 200, local_epochs: int = 20, tol: float = 1e-4,
                  n_iter_no_change: int = 2, seed: int = 42, warm_start: bool = True) -> MLPModel:
    """One hidden ReLU layer, squared loss with L2, Adam; federated averaging over shards.

    Each round ships the current weights to every shard, which runs ``local_epochs``
    passes of mini-batch Adam and returns its weights scaled by its row count and its
    loss; the driver averages. At most ``max_passes`` passes over the data in total.
    """
    d = len(features)
    rng = np.random.default_rng(seed)
    bound1 = np.sqrt(6.0 / (d + hidden))
    bound2 = np.sqrt(6.0 / (hidden + 1))
    W1 = rng.uniform(-bound1, bound1, (d, hidden))
    b1 = rng.uniform(-bound1, bound1, hidden)
    W2 = rng.uniform(-bound2, bound2, hidden)
    b2 = 0.0
    if warm_start:
        # Start from the least-squares fit, carried by unit 0 with a bias that keeps it
        # in its linear (positive) range on every training row; other units start silent.
        base = fit_linear_model(df, features, label)
        w = np.asarray(base.coef)
        lowest = df.agg(F.min(LinearModel(0.0, base.coef).score_column(features))).first()[0]
        shift = 1.0 - min(float(lowest), 0.0)
        W1[:, 0] = w
        b1[0] = shift
        W2[:] = 0.0
        W2[0] = 1.0
        b2 = base.intercept - shift
    sharded = _shard(df, df.count()).persist()
    total_n = None
    try:
        rounds = max(1, max_passes // local_epochs)
        best_loss = np.inf
        stall = 0
        for r in range(rounds):
            params = (W1.copy(), b1.copy(), W2.copy(), float(b2))

            def part(X, params=params, r=r):
                y, Z = X[:, 0], np.column_stack([X[:, 1:], np.ones(len(X))])
                n = len(y)
                local = np.random.default_rng(seed + 1000 * r + int(y.sum()) % 997)
                # All weights lie in one vector, so that each Adam step takes few array operations.
                weights = np.concatenate([np.ravel(p) for p in params])
                grad, m, s = (np.zeros_like(weights) for _ in range(3))
                # The hidden biases follow the hidden weights and belong to the column of ones.
                inner = (d + 1) * hidden
                W1, W2 = weights[:inner].reshape(d + 1, hidden), weights[inner:-1]
                gW1, gW2 = grad[:inner].reshape(d + 1, hidden), grad[inner:-1]
                penalty = np.full_like(weights, alpha)
                penalty[d * hidden:inner] = penalty[-1] = 0.0
                beta1, beta2, eps = 0.9, 0.999, 1e-8
                step = 0
                loss_sum = 0.0
                for _ in range(local_epochs):
                    order = local.permutation(n)
                    loss_sum = 0.0
                    for start in range(0, n, batch_size):
                        idx = order[start:start + batch_size]
                        z, t = Z[idx], y[idx]
                        bs = len(idx)
                        h = z @ W1
                        np.maximum(h, 0.0, out=h)
                        err = h @ W2 + weights[-1] - t
                        loss_sum += 0.5 * float(err @ err)
                        g_out = err / bs
                        np.matmul(g_out, h, out=gW2)
                        grad[-1] = g_out.sum()
                        z *= g_out[:, None]
                        np.matmul(z.T, (h > 0).astype(np.float64), out=gW1)
                        gW1 *= W2
                        grad += penalty * weights / bs
                        step += 1
                        lr = learning_rate * np.sqrt(1 - beta2 ** step) / (1 - beta1 ** step)
                        m += (1 - beta1) * (grad - m)
                        s += (1 - beta2) * (grad * grad - s)
                        weights -= lr * m / (np.sqrt(s) + eps)
                return np.concatenate([[n, loss_sum], n * weights])

            v = _partition_vectors(sharded, [label, *features], part, whole=True)
            total_n = v[0]
            loss = v[1] / total_n
            off = 2
            W1 = (v[off:off + d * hidden] / total_n).reshape(d, hidden)
            off += d * hidden
            b1 = v[off:off + hidden] / total_n
            off += hidden
            W2 = v[off:off + hidden] / total_n
            b2 = float(v[off + hidden] / total_n)
            if loss > best_loss - tol * max(best_loss, 1.0):
                stall += 1
            else:
                stall = 0
            best_loss = min(best_loss, loss)
            if stall >= n_iter_no_change:
                break
    finally:
        sharded.unpersist()
    # Stored layout is unit-major: hidden_coef[k * d + j] weights feature j in unit k.
    return MLPModel(b2, W1.T.ravel().tolist(), b1.tolist(), W2.tolist())


def with_scores(df: DataFrame, models: dict, features=S.FEATURES) -> tuple[DataFrame, dict[str, Column]]:
    """(rows, {model: score column}) for scoring many rows with several models.

    Linear models are literal column arithmetic (code-generated). Networks are scored
    in one Arrow pass with NumPy matrix products per batch, appending one column per
    network; a row with a null feature scores null.
    """
    mlps = [(name, m) for name, m in models.items() if isinstance(m, MLPModel)]
    scores = {name: m.score_column(features) for name, m in models.items() if not isinstance(m, MLPModel)}
    if not mlps:
        return df, scores
    from courtline.session import ship_package

    ship_package(df.sparkSession)
    d = len(features)
    params = [
        (np.asarray(m.hidden_coef, dtype=np.float64).reshape(len(m.hidden_bias), d).T,
         np.asarray(m.hidden_bias, dtype=np.float64), np.asarray(m.output_coef, dtype=np.float64),
         float(m.intercept))
        for _, m in mlps
    ]
    names = [f"_score_{i}" for i in range(len(mlps))]
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(n, T.DoubleType()) for n in names])
    feature_cols = list(features)

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            X = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for c in feature_cols]) if batch.num_rows else np.zeros((0, d))
            missing = np.zeros(batch.num_rows, dtype=bool)
            for c in feature_cols:
                missing |= batch.column(c).is_null().to_numpy(zero_copy_only=False)
            arrays = [batch.column(i).cast(arrow_schema.field(i).type) for i in range(batch.num_columns)]
            for W1, b1, W2, b2 in params:
                y = np.maximum(X @ W1 + b1, 0.0) @ W2 + b2
                arrays.append(pa.array(y, type=pa.float64(), mask=missing))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    scored = df.mapInArrow(run, out_schema)
    for (name, _), col in zip(mlps, names):
        scores[name] = F.col(col)
    ordered = {name: scores[name] for name in models}
    return scored, ordered


def predictions_of(df: DataFrame, model, features=S.FEATURES, label: str = S.LABEL) -> DataFrame:
    """game_url, team, label and the model's prediction."""
    rows, scores = with_scores(df.select("game_url", "team", label, *features), {"m": model}, features)
    return rows.select("game_url", "team", F.col(label).alias("pts"), scores["m"].alias("predicted"))
