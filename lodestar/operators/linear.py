"""Linear models from sufficient statistics.

One aggregation pass over the data yields the row count, the means and the
population covariance matrix of features and label (Spark merges these
moments map-side with a numerically stable update).  The fit itself then
works on a features-by-features system on the driver, so its cost does not
depend on the number of rows.

Penalized fits use the standardized scale: features by their population
deviation, label by its population deviation ``sy``, with the effective
penalty ``lam / sy`` (ridge then solves ``(C + lam/sy diag(C)) w = c``).
Constant features get weight 0.  The intercept makes residuals sum to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariances of features (C) and with the label (c)."""
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]

    def predict(self) -> Column:
        """Prediction as a built-in column expression (stays in generated code)."""
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(float(w)) * F.col(name).cast("double")
        return expr

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(f, float(w)) for f, w in zip(self.features, self.weights)]
        return spark.createDataFrame(rows, "term string, coefficient double")


def complete_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows with every feature and the label present."""
    return df.dropna(subset=[*features, label])


def moment_columns(features: Sequence[str], label: str) -> list[Column]:
    cols = [F.count("*").alias("n"), F.avg(label).alias("my"), F.var_pop(label).alias("vy")]
    for i, a in enumerate(features):
        cols.append(F.avg(a).alias(f"m_{i}"))
        cols.append(F.covar_pop(a, label).alias(f"cy_{i}"))
        for j in range(i, len(features)):
            cols.append(F.covar_pop(a, features[j]).alias(f"c_{i}_{j}"))
    return cols


def moments_from_row(row, p: int) -> Moments:
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] or 0.0
    return Moments(
        n=int(row["n"]), mean_x=np.array([row[f"m_{i}"] or 0.0 for i in range(p)]),
        mean_y=float(row["my"] or 0.0), cov_xx=cov,
        cov_xy=np.array([row[f"cy_{i}"] or 0.0 for i in range(p)]), var_y=float(row["vy"] or 0.0))


def moments(df: DataFrame, features: Sequence[str], label: str) -> Moments:
    """Sufficient statistics of complete rows: one aggregation, one small row to the driver."""
    row = complete_rows(df, features, label).agg(*moment_columns(features, label)).first()
    if row is None or row["n"] == 0:
        raise ValueError("no complete rows to fit")
    return moments_from_row(row, len(features))


def _soft(x: float, t: float) -> float:
    return float(np.sign(x) * max(abs(x) - t, 0.0))


def fit(m: Moments, features: Sequence[str], lam: float = 0.0, l1_ratio: float = 0.0,
        tol: float = 1e-15, max_sweeps: int = 1_000_000) -> LinearModel:
    """Least squares (lam = 0), ridge (l1_ratio = 0) or elastic net on the standardized scale."""
    p = len(features)
    sx = np.sqrt(np.clip(np.diag(m.cov_xx), 0.0, None))
    sy = float(np.sqrt(max(m.var_y, 0.0)))
    live = [i for i in range(p) if sx[i] > 0]
    w = np.zeros(p)
    if live and sy > 0:
        idx = np.array(live)
        corr = m.cov_xx[np.ix_(idx, idx)] / np.outer(sx[idx], sx[idx])
        r = m.cov_xy[idx] / (sx[idx] * sy)
        eff = lam / sy
        l1, l2 = eff * l1_ratio, eff * (1.0 - l1_ratio)
        if l1 == 0.0:
            b = np.linalg.lstsq(corr + l2 * np.eye(len(idx)), r, rcond=None)[0]
        else:
            b = np.zeros(len(idx))
            for _ in range(max_sweeps):
                delta = 0.0
                for j in range(len(idx)):
                    rho = r[j] - corr[j] @ b + corr[j, j] * b[j]
                    new = _soft(rho, l1) / (corr[j, j] + l2)
                    delta = max(delta, abs(new - b[j]))
                    b[j] = new
                if delta < tol:
                    break
        w[idx] = b * sy / sx[idx]
    intercept = float(m.mean_y - m.mean_x @ w)
    return LinearModel(tuple(features), intercept, tuple(float(x) for x in w))


def regression_metrics(scored: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """n, MAE, MSE, RMSE, R² (about the group's label mean; NULL if the label is constant) and MAPE
    (over rows with a non-zero label)."""
    res = F.col(label) - F.col(prediction)
    out = scored.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(F.abs(res)).alias("mae"), F.avg(res * res).alias("mse"),
        F.var_pop(label).alias("_vy"),
        F.avg(F.when(F.col(label) != 0, F.abs(res) / F.abs(F.col(label)))).alias("mape"))
    return out.select(*by, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_vy") > 0, 1 - F.col("mse") / F.col("_vy")).alias("r2"), "mape")
