"""Mergeable quantile sketches as DataFrames, based on DDSketch (Masson, Rim and Lee, VLDB 2019).

A sketch counts values in logarithmically spaced buckets. Sketches merge by adding counts, so unlike
a sampling-based sketch the result never depends on partitioning, row order or retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_INDEXABLE_VALUE = 1e-6
_ZERO_BUCKET = math.floor(math.log(_MIN_INDEXABLE_VALUE, _BUCKET_GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of ``keys``, ``bucket`` and ``n_values``.

    Nulls are skipped, and values below 1e-6 are treated as zero.
    """
    bucket = when(col(value_col) < _MIN_INDEXABLE_VALUE, _ZERO_BUCKET).otherwise(
        ceil(log(_BUCKET_GROWTH_FACTOR, value_col))
    )
    non_null_df = df.filter(isnotnull(value_col))
    return non_null_df.groupBy(*keys, bucket.alias("bucket")).agg(
        count("*").alias("n_values")
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, whether from finer-grained groups or multiple runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n_values").alias("n_values"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and each named quantile per group, accurate to ``RELATIVE_ERROR``.

    Each window partition holds only one group's buckets, about 116 per order of magnitude.
    """
    window = Window.partitionBy(*keys)
    cdf = sketches.select(
        *keys,
        "n_values",
        when(col("bucket") == _ZERO_BUCKET, 0.0)
        .otherwise(
            2
            * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket")
            / (_BUCKET_GROWTH_FACTOR + 1)
        )
        .alias("value"),
        (
            F.sum("n_values").over(window.orderBy("bucket"))
            / F.sum("n_values").over(window)
        ).alias("rank"),
    )
    return cdf.groupBy(*keys).agg(
        F.sum("n_values").alias("n_values"),
        *(
            F.min(when(col("rank") >= probability, col("value"))).alias(name)
            for name, probability in probabilities.items()
        ),
    )
