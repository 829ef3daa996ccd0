"""Gas well production modelling: loading, checks, splits, scaling, features,
correlations and linear models of daily production.

All model fits use sufficient statistics (one aggregation over the wells,
a features-by-features solve on the driver); see ``lodestar.operators.linear``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.hashing import hash_bucket
from lodestar.operators.linear import complete_rows, fit, moment_columns, moments, moments_from_row, regression_metrics
from lodestar.operators.periods import with_scalars
from lodestar.operators.profile import pair_correlations
from lodestar.sources.tables import read_table

FEATURES = ["porosity", "permeability", "acoustic_impedance", "brittleness", "organic_carbon",
            "vitrinite_reflectance"]
LABEL = "extr_per_day"
# Inclusive physical bounds of the well measurements.
BOUNDS = {
    "porosity": (0.0, 100.0),
    "permeability": (0.0, 1000.0),
    "acoustic_impedance": (0.0, 20.0),
    "brittleness": (0.0, 100.0),
    "organic_carbon": (0.0, 100.0),
    "vitrinite_reflectance": (0.0, 10.0),
    "extr_per_day": (0.0, 1e6),
}
SPLIT_SALT = "split"
FOLD_SALT = "fold"
TEST_SHARE = 0.2
FOLDS = 5
CV_PENALTIES = (0.0, 0.01, 0.1, 1.0, 10.0, 100.0)


def distinct_wells(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "wells").distinct()


def with_split(df: DataFrame, salt: str = SPLIT_SALT, test_share: float = TEST_SHARE, folds: int = FOLDS,
               fold_salt: str = FOLD_SALT) -> DataFrame:
    """Add bucket, is_test and fold (train rows only) from salted hashes of ``well_id``."""
    bucket = hash_bucket("well_id", salt)
    is_test = bucket < F.lit(int(round(test_share * 10_000)))
    return (df.withColumn("bucket", bucket).withColumn("is_test", is_test)
            .withColumn("fold", F.when(~F.col("is_test"), hash_bucket("well_id", fold_salt, folds))))


def wells_split(spark: SparkSession, tables: str) -> DataFrame:
    """Train/test and fold assignment of every well, independent of partitioning."""
    ids = read_table(spark, tables, "wells").select("well_id").distinct()
    return with_split(ids).select("well_id", "bucket", "is_test", "fold")


def range_findings(df: DataFrame, key: str, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """One row per (key, column) with a non-NULL value outside its inclusive bounds."""
    checks = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"),
                                F.lit(lo).alias("lower"), F.lit(hi).alias("upper"))
                       for c, (lo, hi) in bounds.items()])
    return (df.select(key, F.explode(checks).alias("c")).select(key, "c.*")
            .filter(F.col("value").isNotNull() & ~F.col("value").between(F.col("lower"), F.col("upper"))))


def wells_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Well values outside their physical bounds, such as negative organic carbon."""
    return range_findings(distinct_wells(spark, tables), "well_id", BOUNDS)


def standardize_from(df: DataFrame, features: Sequence[str], train: F.Column) -> DataFrame:
    """Z-scores from the training rows' mean and sample deviation; constant or undefined deviation gives 0."""
    stats = df.filter(train).agg(*[c for f in features for c in
                                   (F.avg(f).alias(f"_m_{f}"), F.stddev_samp(f).alias(f"_s_{f}"))])
    out = with_scalars(df, stats)
    for f in features:
        sd = F.col(f"_s_{f}")
        z = F.when(F.col(f).isNull(), F.lit(None).cast("double")).when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(
            (F.col(f) - F.col(f"_m_{f}")) / sd)
        out = out.withColumn(f, z)
    return out.drop(*[c for f in features for c in (f"_m_{f}", f"_s_{f}")])


def wells_standardize(spark: SparkSession, tables: str) -> DataFrame:
    """Well features z-scored with training-split statistics only."""
    rows = with_split(distinct_wells(spark, tables))
    out = standardize_from(rows, FEATURES, ~F.col("is_test"))
    return out.select("well_id", "is_test", *FEATURES, LABEL)


def poly_features(df: DataFrame, features: Sequence[str], degree: int = 2) -> list[F.Column]:
    """All monomials of total degree 2 to ``degree`` named 'a__b__...' in feature order."""
    cols = []
    for combo in itertools.chain(*(itertools.combinations_with_replacement(features, d) for d in range(2, degree + 1))):
        expr = F.col(combo[0]).cast("double")
        for name in combo[1:]:
            expr = expr * F.col(name).cast("double")
        cols.append(expr.alias("__".join(combo)))
    return cols


def wells_poly_features(spark: SparkSession, tables: str, degree: int = 2) -> DataFrame:
    """Power and interaction columns of the six features (degree two by default)."""
    rows = distinct_wells(spark, tables)
    return rows.select("well_id", LABEL, *poly_features(rows, FEATURES, degree))


def wells_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of every pair of well columns over rows where both are present."""
    columns = [*FEATURES, LABEL]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    return pair_correlations(distinct_wells(spark, tables), pairs)


def _fit_rows(spark: SparkSession, tables: str) -> DataFrame:
    return complete_rows(distinct_wells(spark, tables), FEATURES, LABEL)


def wells_ols(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares coefficients of daily production on the six features, with intercept."""
    return fit(moments(_fit_rows(spark, tables), FEATURES, LABEL), FEATURES).coefficients(spark)


def wells_ridge(spark: SparkSession, tables: str, lam: float = 1.0) -> DataFrame:
    """Ridge coefficients for penalty ``lam`` (standardized scale, free intercept)."""
    return fit(moments(_fit_rows(spark, tables), FEATURES, LABEL), FEATURES, lam=lam).coefficients(spark)


def wells_elastic_net(spark: SparkSession, tables: str, lam: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net coefficients (``l1_ratio`` 1 is the lasso) on the same scale as ridge."""
    m = moments(_fit_rows(spark, tables), FEATURES, LABEL)
    return fit(m, FEATURES, lam=lam, l1_ratio=l1_ratio).coefficients(spark)


def train_test_models(rows: DataFrame):
    """OLS fitted on the training split of complete rows."""
    train = rows.filter(~F.col("is_test"))
    return fit(moments(train, FEATURES, LABEL), FEATURES)


def wells_evaluate(spark: SparkSession, tables: str) -> DataFrame:
    """Training-split OLS scored on train and test wells: MAE, MSE, RMSE, R², MAPE."""
    rows = with_split(_fit_rows(spark, tables))
    model = train_test_models(rows)
    scored = rows.withColumn("prediction", model.predict()).withColumn(
        "set", F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")))
    return regression_metrics(scored, LABEL, "prediction", ["set"])


def cross_validate_from(train: DataFrame, features: Sequence[str], label: str, lams: Sequence[float],
                        fold: str = "fold") -> DataFrame:
    """Mean and deviation of held-out RMSE per ridge penalty over the folds; best flagged.

    Per-fold moments come from one grouped aggregation (folds are few);
    each fold's training moments are the pooled moments of the other folds,
    so no fold re-reads the data.  Held-out errors need one more pass.
    """
    spark = train.sparkSession
    p = len(features)
    per_fold = {r[fold]: r for r in train.groupBy(fold).agg(*moment_columns(features, label)).collect()}
    coef_rows = []
    for k in sorted(per_fold):
        others = [per_fold[j] for j in per_fold if j != k]
        pooled = _pool([moments_from_row(r, p) for r in others], p)
        for lam in lams:
            model = fit(pooled, features, lam=lam)
            coef_rows.append((int(k), float(lam), model.intercept, list(model.weights)))
    coefs = spark.createDataFrame(coef_rows, f"{fold} int, lam double, b0 double, w array<double>")
    pred = F.col("b0")
    for i, f in enumerate(features):
        pred = pred + F.col("w")[i] * F.col(f).cast("double")
    # The coefficient table has folds x penalties rows, a size fixed by the grid.
    scored = train.join(F.broadcast(coefs), fold).withColumn("_err", F.col(label) - pred)
    per = scored.groupBy("lam", fold).agg(F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"))
    out = per.groupBy("lam").agg(F.avg("rmse").alias("mean_rmse"), F.stddev_samp("rmse").alias("sd_rmse"))
    # One row per penalty of the grid, a size fixed by the parameters, so one window is enough.
    best = F.row_number().over(Window.orderBy(F.col("mean_rmse").asc(), F.col("lam").desc()))
    return out.withColumn("best", best == 1)


def _pool(parts, p: int):
    """Moments of the union of row groups from the moments of each group."""
    import numpy as np

    from lodestar.operators.linear import Moments

    n = sum(m.n for m in parts)
    mx = sum(m.n * m.mean_x for m in parts) / n
    my = sum(m.n * m.mean_y for m in parts) / n
    cxx = sum(m.n * (m.cov_xx + np.outer(m.mean_x - mx, m.mean_x - mx)) for m in parts) / n
    cxy = sum(m.n * (m.cov_xy + (m.mean_x - mx) * (m.mean_y - my)) for m in parts) / n
    vy = sum(m.n * (m.var_y + (m.mean_y - my) ** 2) for m in parts) / n
    return Moments(n=n, mean_x=mx, mean_y=my, cov_xx=cxx, cov_xy=cxy, var_y=vy)


def wells_cross_validate(spark: SparkSession, tables: str, lams: Sequence[float] = CV_PENALTIES) -> DataFrame:
    """Five-fold cross-validated RMSE of ridge fits per penalty on the training wells."""
    rows = with_split(_fit_rows(spark, tables)).filter(~F.col("is_test"))
    return cross_validate_from(rows, FEATURES, LABEL, lams)
