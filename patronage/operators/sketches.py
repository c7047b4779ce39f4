"""One-pass summaries: frequent keys and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: Column, fraction: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``fraction`` of all rows, with estimated counts (``key``, ``estimate``).

    Every key with at least ``fraction * n`` rows is returned; no key with fewer
    than ``(fraction - error) * n`` rows is; every estimate lies within
    ``error * n`` above the true count.  Null is a key like any other.  One pass
    over the data, in which every task sends one summary of bounded size.
    """
    keys = math.ceil(1 / (fraction - error))
    # the summary's counts are off by at most 3.5 / tracked
    tracked = math.ceil(4 / error)
    top = F.call_function("approx_top_k", key.cast("string"), F.lit(keys), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count("*").alias("n")).select("n", F.inline("top"))
    return found.where(F.col("count") >= fraction * F.col("n")).select(
        F.col("item").alias("key"), F.col("count").alias("estimate")
    )


def quantiles(values: Column, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles as an array, one per probability, from a mergeable sketch.

    Each returned value is an observed value whose rank is within ``n / accuracy``
    of the exact rank.
    """
    return F.percentile_approx(values, probabilities, accuracy)
