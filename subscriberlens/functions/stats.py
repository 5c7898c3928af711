"""Welch's unequal-variance t-test as a Spark aggregation.

Each group is reduced to its count, mean and sample variance by an ordinary
partial aggregate, so the test costs one small shuffle however many rows the
groups hold. The Student-t tail probability comes from the regularized
incomplete beta function of the commons-math library that ships with Spark,
called through the SQL ``reflect`` function, so nothing leaves the JVM:

    t  = (m1 - m2) / sqrt(v1/n1 + v2/n2)
    df = (v1/n1 + v2/n2)^2 / ((v1/n1)^2/(n1-1) + (v2/n2)^2/(n2-1))
    p  = I_x(df/2, 1/2) with x = df / (df + t^2)

The confidence interval inverts the same distribution with Newton steps.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import round_half_even

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"

STATS_COLUMNS = ["group_first", "group_second", "n_first", "n_second", "mean_first",
                 "mean_second", "t", "df", "p_value", "p_value_2dp", "ci_low", "ci_high", "status"]


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"),
                     x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def log_gamma(x: Column) -> Column:
    return F.reflect(F.lit(_GAMMA), F.lit("logGamma"), x.cast("double")).cast("double")


def chi_square_upper_p(statistic: Column, df: Column) -> Column:
    """Upper-tail probability of the chi-square distribution: Q(df/2, x/2)."""
    return F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), (df / 2.0).cast("double"),
                     (statistic / 2.0).cast("double")).cast("double")


def sample_ratio_test(counts: DataFrame, group: str, count: str, by: Sequence[str] = ()) -> DataFrame:
    """Chi-square goodness-of-fit of per-group counts against an even split.

    One row per combination of ``by``: number of groups, total count, the
    smallest and largest share, the statistic, its degrees of freedom and the
    upper-tail p-value. Fewer than two groups or a zero total give
    ``status = 'invalid'`` and NULL statistics. ``counts`` holds one row per
    group, so this is a small aggregate however large the groups are.
    """
    by = list(by)
    totals = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("groups"), F.sum(count).alias("units"),
                                     F.min(count).alias("_min"), F.max(count).alias("_max"),
                                     F.sum(F.col(count).cast("double") * F.col(count)).alias("_sq"))
    k, n = F.col("groups").cast("double"), F.col("units").cast("double")
    valid = (F.col("groups") >= 2) & (F.col("units") > 0)
    # sum((c - n/k)^2 / (n/k)) = k * sum(c^2) / n - n
    stat = F.when(valid, k * F.col("_sq") / n - n)
    out = totals.select(*by, "groups", "units",
                        F.when(valid, F.col("_min") / n).alias("min_share"),
                        F.when(valid, F.col("_max") / n).alias("max_share"),
                        stat.alias("chi_square"),
                        F.when(valid, F.col("groups") - 1).cast("int").alias("df"),
                        F.when(valid, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"))
    p = chi_square_upper_p(F.coalesce(F.col("chi_square"), F.lit(0.0)), F.coalesce(F.col("df"), F.lit(1)))
    return out.withColumn("p_value", F.when(F.col("status") == "ok", p)).select(
        *by, "groups", "units", "min_share", "max_share", "chi_square", "df", "p_value", "status")


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t at ``|t|`` with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return _regularized_beta(x, df / 2.0, F.lit(0.5))


def _t_quantile_steps(df: DataFrame, out: str, dfc: str, prob: float, steps: int = 6) -> DataFrame:
    """Adds column ``out``: the ``prob`` quantile (prob > 0.5) of Student's t at ``dfc``."""
    z = _normal_quantile(prob)
    nu = F.col(dfc)
    # Cornish-Fisher start, below the root for every df, where Newton then climbs monotonically;
    # six steps reach a relative error near 1e-12 for df from 1 to 1e6.
    guess = (F.lit(z) + (z ** 3 + z) / (4 * nu) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / (96 * nu * nu)
             + (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / (384 * nu * nu * nu))
    log_norm = (log_gamma((nu + 1) / 2) - log_gamma(nu / 2)) - 0.5 * F.log(nu * math.pi)
    df = df.withColumn("_tq_lognorm", log_norm).withColumn(out, guess)
    tail = 1.0 - prob
    for _ in range(steps):
        t = F.col(out)
        upper_tail = 0.5 * _regularized_beta(nu / (nu + t * t), nu / 2.0, F.lit(0.5))
        dens = F.exp(F.col("_tq_lognorm") - (nu + 1) / 2 * F.log1p(t * t / nu))
        df = df.withColumn(out, t - (F.lit(tail) - upper_tail) / dens)
    return df.drop("_tq_lognorm")


def _normal_quantile(p: float) -> float:
    """Standard normal quantile by bisection on ``erfc``; used once per call for a constant."""
    lo, hi = 0.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * math.erfc(mid / math.sqrt(2)) > 1 - p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def welch_t_test(df: DataFrame, value: str, group: str, by: Sequence[str] = (),
                 conf: float = 0.95) -> DataFrame:
    """Two-sided, unpaired, unequal-variance t-test of ``value`` between the groups.

    NULL values are dropped, and a group without values does not count. The first
    group is the smaller name and the difference is first minus second. A set of
    rows that has a group with fewer than two values or zero standard error gets
    ``status = 'invalid'`` and NULL test statistics; one that does not have exactly
    two groups has NULL names, counts and means as well. One output row per
    combination of ``by``, also where all values are NULL.
    """
    by = list(by)
    per_group = (df.groupBy(*by, group)
                 .agg(F.count(value).alias("n"), F.avg(F.col(value).cast("double")).alias("m"),
                      F.var_samp(F.col(value).cast("double")).alias("v")))
    summary = F.when(F.col("n") > 0, F.struct(F.col(group).alias("g"), "n", "m", "v"))
    pairs = per_group.groupBy(*by).agg(F.count(summary).alias("_groups"),
                                       F.min(summary).alias("_a"), F.max(summary).alias("_b"))
    two = F.col("_groups") == 2
    a = F.col("_a.v") / F.col("_a.n")
    b = F.col("_b.v") / F.col("_b.n")
    se = F.sqrt(a + b)
    valid = two & (F.col("_a.n") >= 2) & (F.col("_b.n") >= 2) & se.isNotNull() & (se > 0)
    out = pairs.select(
        *by,
        F.when(two, F.col("_a.g")).alias("group_first"),
        F.when(two, F.col("_b.g")).alias("group_second"),
        F.when(two, F.col("_a.n")).alias("n_first"),
        F.when(two, F.col("_b.n")).alias("n_second"),
        F.when(two, F.col("_a.m")).alias("mean_first"),
        F.when(two, F.col("_b.m")).alias("mean_second"),
        F.when(valid, F.col("_a.m") - F.col("_b.m")).alias("_diff"),
        F.when(valid, se).alias("_se"),
        F.when(valid, (a + b) * (a + b) / (a * a / (F.col("_a.n") - 1) + b * b / (F.col("_b.n") - 1))).alias("df"),
        F.when(valid, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
    )
    out = out.withColumn("t", F.col("_diff") / F.col("_se"))
    ok = F.col("status") == "ok"
    out = out.withColumn("p_value", F.when(ok, t_two_sided_p(F.coalesce(F.col("t"), F.lit(0.0)),
                                                             F.coalesce(F.col("df"), F.lit(1.0)))))
    out = out.withColumn("_dfq", F.when(ok, F.col("df")).otherwise(F.lit(1.0)))
    out = _t_quantile_steps(out, "_q", "_dfq", 1 - (1 - conf) / 2)
    out = (out.withColumn("ci_low", F.when(ok, F.col("_diff") - F.col("_q") * F.col("_se")))
              .withColumn("ci_high", F.when(ok, F.col("_diff") + F.col("_q") * F.col("_se")))
              .withColumn("p_value_2dp", round_half_even("p_value", 2)))
    return out.select(*by, *STATS_COLUMNS)
