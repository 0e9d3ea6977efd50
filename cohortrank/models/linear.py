"""Least squares fitted from per-fold moment sums.

For every fold (draft year) one aggregate pass sums the products of
z = [1, x with nulls as 0, null flags of x, y]. The scaled-mean fill of a
feature is a constant c, so the filled value is x0 + c * flag and the normal
equations of any training set (all folds but one) follow linearly from the
sum of the other folds' moment matrices. Every leave-one-year-out fit thus
costs one pass over the rows plus a (d+1)-square solve on the driver; only
these small matrices leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative cutoff for the pseudo-inverse of the normal matrix: eigenvalues below
# this share of the largest are treated as zero, giving the minimum-norm answer
# on a singular design.
PINV_RCOND = 1e-12


def _z_columns(features: Sequence[str], label: str):
    z = [F.lit(1.0)]
    z += [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features]
    z += [F.col(f).isNull().cast("double") for f in features]
    z += [F.col(label).cast("double")]
    return z


def fold_moments(df: DataFrame, fold_col: str, features: Sequence[str], label: str) -> dict:
    """Per fold value, the symmetric moment matrix of z. One hash aggregate; the
    result has one row per fold, so collecting it is bounded by the fold count."""
    z = _z_columns(features, label)
    m = len(z)
    aggs = []
    for i in range(m):
        for j in range(i, m):
            aggs.append(F.sum(z[i] * z[j]).alias(f"m_{i}_{j}"))
    rows = df.groupBy(fold_col).agg(*aggs).collect()
    # Struct group keys come back as Rows; make them hashable dict-like keys.
    out = {}
    for r in rows:
        mat = np.zeros((m, m))
        for i in range(m):
            for j in range(i, m):
                v = r[f"m_{i}_{j}"] or 0.0
                mat[i, j] = mat[j, i] = v
        key = r[fold_col]
        out[_Key(key.asDict()) if hasattr(key, "asDict") else key] = mat
    return out


class _Key(dict):
    """A hashable struct key (draft_year, flags) of a moment group."""

    def __hash__(self):
        return hash(tuple(sorted(self.items())))


@dataclass
class LinearFit:
    terms: list[str]
    coefficients: np.ndarray  # intercept first
    test_fill: np.ndarray  # value a missing test feature takes
    train_fill: np.ndarray
    n_train: int


def solve_from_moments(mat: np.ndarray, features: Sequence[str], factor: float = 0.1) -> LinearFit:
    """Fit with scaled-mean imputation from a summed moment matrix."""
    d = len(features)
    n = mat[0, 0]
    s_x = mat[0, 1:1 + d]
    s_f = mat[0, 1 + d:1 + 2 * d]
    seen = n - s_f
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(seen > 0, s_x / np.where(seen > 0, seen, 1), np.nan)
    train_fill = np.where(np.isnan(mean), 0.0, factor * mean)
    with np.errstate(invalid="ignore", divide="ignore"):
        filled_mean = (s_x + train_fill * s_f) / n if n > 0 else np.full(d, np.nan)
    test_fill = np.where(np.isnan(mean), np.nan, factor * filled_mean)
    # [1, x_filled, y] = A z
    a = np.zeros((d + 2, 2 * d + 2))
    a[0, 0] = 1.0
    for j in range(d):
        a[1 + j, 1 + j] = 1.0
        a[1 + j, 1 + d + j] = train_fill[j]
    a[d + 1, 2 * d + 1] = 1.0
    g = a @ mat @ a.T
    xtx = g[:d + 1, :d + 1]
    xty = g[:d + 1, d + 1]
    theta = np.linalg.pinv(xtx, rcond=PINV_RCOND, hermitian=True) @ xty
    # A feature with no training value cannot be estimated; it gets no weight.
    theta[1:][np.isnan(mean)] = 0.0
    return LinearFit(["intercept", *features], theta, test_fill, train_fill, int(round(n)))


def fit_per_fold(moments: dict, features: Sequence[str], factor: float = 0.1,
                 folds: Sequence | None = None) -> dict:
    """Leave-one-fold-out fits: for each fold, solve from the sum of all other folds."""
    total = sum(moments.values())
    folds = [f for f in (folds if folds is not None else moments) if f is not None]
    return {f: solve_from_moments(total - moments.get(f, 0.0), features, factor) for f in folds}


def coefficient_table(spark: SparkSession, fits: dict, features: Sequence[str],
                      fold_col: str = "draft_year") -> DataFrame:
    """One row per fold: intercept, coefficient and test fill per feature."""
    rows = []
    for fold, fit in fits.items():
        row = [int(fold), float(fit.coefficients[0])]
        row += [float(v) for v in fit.coefficients[1:]]
        row += [None if np.isnan(v) else float(v) for v in fit.test_fill]
        rows.append(row)
    schema = (f"{fold_col} int, b_intercept double, "
              + ", ".join(f"b_{f} double" for f in features) + ", "
              + ", ".join(f"t_{f} double" for f in features))
    return spark.createDataFrame(rows, schema)


def score_with(df: DataFrame, coefficients: DataFrame, features: Sequence[str],
               fold_col: str = "draft_year", out: str = "score") -> DataFrame:
    """Intercept plus dot product, missing test features taking the fold's test fill.

    The coefficient table has one row per fold (a calendar year), a size bound
    independent of the row count, so it is broadcast."""
    j = df.join(F.broadcast(coefficients), fold_col, "inner")
    score = F.col("b_intercept")
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.col(f"t_{f}"))
        score = score + F.col(f"b_{f}") * x
    drop = ["b_intercept"] + [f"b_{f}" for f in features] + [f"t_{f}" for f in features]
    return j.withColumn(out, score).drop(*drop)
