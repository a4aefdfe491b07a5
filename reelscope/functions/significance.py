"""P-values of Welch's t-test, and their correction for many tests at once."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _log_gamma_step(a: np.ndarray) -> np.ndarray:
    """log gamma(a + 1/2) - log gamma(a), by its series where the two logarithms are large."""
    large = np.maximum(a, 20.0)
    series = 0.5 * np.log(large) - 1 / (8 * large) + 1 / (192 * large**3) - 1 / (640 * large**5)
    exact = [lgamma(x + 0.5) - lgamma(x) for x in np.minimum(a, 20.0)]
    return np.where(a < 20, exact, series)


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function, evaluated from the front."""
    tiny = 1e-300
    c, d = np.ones_like(x), 1 / (1 - (a + b) * x / (a + 1))
    value, m, settled = d.copy(), 0, len(x) == 0
    while not settled:
        m += 1
        before = value
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 + step * d, 1 + step / c
            d, c = 1 / np.where(d == 0, tiny, d), np.where(c == 0, tiny, c)
            value = value * d * c
        settled = bool((np.abs(value - before) <= 1e-15 * np.abs(value)).all())
    return value


def two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Chance that a t-distributed value with `df` degrees of freedom lies at least as far from 0 as `t`."""
    a, b = df / 2, np.full(len(df), 0.5)
    x, rest = df / (df + t * t), t * t / (df + t * t)
    scale = np.exp(_log_gamma_step(a) - 0.5 * np.log(np.pi) + a * np.log1p(-rest)) * np.sqrt(rest)
    near_zero = x > (a + 1) / (a + b + 2)  # there the other tail's fraction settles faster
    p = np.empty(len(t))
    p[near_zero] = 1 - scale[near_zero] * _beta_fraction(b[near_zero], a[near_zero], rest[near_zero]) / b[near_zero]
    far = ~near_zero
    p[far] = scale[far] * _beta_fraction(a[far], b[far], x[far]) / a[far]
    return np.clip(p, 0, 1)


def welch_t_test(n: tuple[Column, Column], mean: tuple[Column, Column], variance: tuple[Column, Column]) -> Column:
    """Two-sided p-value for equal means of two samples; not both variances may be 0."""

    def p_values(t: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series(two_sided_p(t.to_numpy(float), df.to_numpy(float)))

    errors = [v / size for v, size in zip(variance, n)]
    error = errors[0] + errors[1]
    freedom = error * error / (errors[0] * errors[0] / (n[0] - 1) + errors[1] * errors[1] / (n[1] - 1))
    return F.pandas_udf(p_values, "double")((mean[0] - mean[1]) / F.sqrt(error), freedom)


def with_q_values(tests: DataFrame, p_col: str = "p_value", q_col: str = "q_value") -> DataFrame:
    """Correct p-values for the number of tests (Benjamini-Hochberg).

    The q-value is the smallest p * m / r over all tests with a p at least as
    large, m being the number of tests and r how many have a p of at most that one.

    Tests are ranked in parallel: sorted ranges of p-values are ranked on their own,
    and only each range's count and smallest value are carried to the others.
    """
    ranges = tests.repartitionByRange(p_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    counts = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    counts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_tests"))
    rank = F.col("_before") + F.count("*").over(Window.partitionBy("_range").orderBy(p_col))
    ranked = ranges.join(F.broadcast(counts), "_range").withColumn("_ratio", F.col(p_col) * F.col("_tests") / rank)
    least = ranked.groupBy("_range").agg(F.min("_ratio").alias("_least")).select("_range", F.min("_least").over(after).alias("_later"))
    own = F.min("_ratio").over(Window.partitionBy("_range").orderBy(F.desc(p_col)))
    corrected = ranked.join(F.broadcast(least), "_range").withColumn(q_col, F.least(own, F.col("_later")))
    return corrected.select(*tests.columns, q_col)
