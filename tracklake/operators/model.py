"""One-feature least squares with Spark's mergeable moment aggregates.

Covariance, variance and means are computed in a single pass with
numerically stable, map-side combined aggregates; the fit is their closed
form, so no rows leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_line(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: n, intercept, slope, r2 of ``y = intercept + slope * x``.

    NULL coefficients when fewer than two points or constant x; NULL r2
    when y is constant too (no variance to explain).
    """
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"))
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    intercept = F.when(fit, F.col("my") - slope * F.col("mx"))
    r2 = F.when(fit & (F.col("vy") > 0), (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")))
    return stats.select("n", intercept.alias("intercept"), slope.alias("slope"), r2.alias("r2"))


def popularity_from_plays(matches: DataFrame) -> DataFrame:
    """Fit popularity on ln(1 + playcount) over cross-feed matches."""
    pairs = matches.where(
        F.col("popularity").isNotNull() & F.col("playcount").isNotNull() & (F.col("playcount") >= 0)
    ).select(F.log1p(F.col("playcount").cast("double")).alias("x"),
             F.col("popularity").cast("double").alias("y"))
    return fit_line(pairs)
