"""Tail probabilities for test statistics, evaluated on aggregated rows.

Spark has no erf or incomplete beta function, so these run as Arrow-batched
pandas UDFs.  They are only applied after aggregation (one row per test or
segment), never per input row.  The helpers are nested inside the UDF
factories so that the closures ship by value and the Python workers do not
need this package installed.
"""


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Two-sided critical values used by the experiment jobs.
Z_975 = 1.959964  # standard normal quantile at 0.975 (alpha 0.05, two-sided)
Z_80 = 0.841621   # standard normal quantile at 0.80 (power 0.8)


def _normal_two_sided_udf():
    import math

    import numpy as np
    import pandas as pd

    @F.pandas_udf(T.DoubleType())
    def normal_two_sided(z: pd.Series) -> pd.Series:
        values = z.to_numpy(dtype="float64", na_value=np.nan)
        out = [math.erfc(abs(v) / math.sqrt(2.0)) if np.isfinite(v) else np.nan for v in values]
        return pd.Series(out, dtype="float64")

    return normal_two_sided


def _chi2_1df_udf():
    import math

    import numpy as np
    import pandas as pd

    @F.pandas_udf(T.DoubleType())
    def chi2_upper(x: pd.Series) -> pd.Series:
        values = x.to_numpy(dtype="float64", na_value=np.nan)
        out = [math.erfc(math.sqrt(v / 2.0)) if np.isfinite(v) and v >= 0 else np.nan for v in values]
        return pd.Series(out, dtype="float64")

    return chi2_upper


def _student_t_two_sided_udf():
    import math

    import numpy as np
    import pandas as pd

    def beta_cf(a, b, x):
        # Continued fraction of the incomplete beta function (modified Lentz).
        tiny = 1e-300
        qab, qap, qam = a + b, a + 1.0, a - 1.0
        c, d = 1.0, 1.0 - qab * x / qap
        d = 1.0 / (d if abs(d) > tiny else tiny)
        h = d
        for m in range(1, 10_000):
            m2 = 2 * m
            aa = m * (b - m) * x / ((qam + m2) * (a + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            h *= d * c
            aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            delta = d * c
            h *= delta
            if abs(delta - 1.0) < 1e-15:
                break
        return h

    def reg_inc_beta(a, b, x):
        if x <= 0.0:
            return 0.0
        if x >= 1.0:
            return 1.0
        ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                    + a * math.log(x) + b * math.log1p(-x))
        front = math.exp(ln_front)
        if x < (a + 1.0) / (a + b + 2.0):
            return front * beta_cf(a, b, x) / a
        return 1.0 - front * beta_cf(b, a, 1.0 - x) / b

    def p_two_sided(t, df):
        if not (np.isfinite(t) and np.isfinite(df)) or df <= 0:
            return np.nan
        return reg_inc_beta(df / 2.0, 0.5, df / (df + t * t))

    @F.pandas_udf(T.DoubleType())
    def student_t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
        tv = t.to_numpy(dtype="float64", na_value=np.nan)
        dv = df.to_numpy(dtype="float64", na_value=np.nan)
        return pd.Series([p_two_sided(a, b) for a, b in zip(tv, dv)], dtype="float64")

    return student_t_two_sided


def normal_p_two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return _normal_two_sided_udf()(z)


def chi2_p_1df(x: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return _chi2_1df_udf()(x)


def student_t_p_two_sided(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees of freedom."""
    return _student_t_two_sided_udf()(t, df)


def holm_adjusted(tests: DataFrame, p_value: str, name: str) -> DataFrame:
    """Adds p-values corrected for testing several hypotheses, by Holm's step-down method.

    The smallest of m p-values is multiplied by m, the next by m - 1 and so
    on; none ends below one before it or above 1.  A NULL p-value is no test:
    it stays NULL and does not count.  ``tests`` has a row per hypothesis,
    which are few.
    """
    order = Window.orderBy(F.col(p_value).asc_nulls_last())
    left = F.count(p_value).over(Window.partitionBy()) - F.row_number().over(order) + 1
    raised = tests.withColumn(name, F.least(F.lit(1.0), F.when(F.col(p_value).isNotNull(), F.col(p_value) * left)))
    return raised.withColumn(name, F.when(F.col(p_value).isNotNull(), F.max(name).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
