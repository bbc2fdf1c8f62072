"""Power-law fitting with an optimal lower cut-off (Clauset, Shalizi and Newman, 2009)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, struct

from insightmill.session import get_core_count

FIT_SCHEMA = (
    "series string, xmin bigint, tail_size bigint, alpha double, ks_distance double"
)


def fit_power_laws(histograms: DataFrame) -> DataFrame:
    """Fit a power law to each ``series`` of positive integers, given as distinct ``value`` and ``frequency`` rows.

    Every value except the largest is a candidate cut-off ``xmin``, with ``alpha`` the maximum-likelihood exponent of
    its tail. The candidate with the smallest ``ks_distance`` is selected. Candidates are sharded across cores and the
    histogram is replicated to each shard. The histogram is small for any graph: ``d`` distinct degrees require at
    least ``d * d / 4`` edges, so a trillion edges give at most two million rows.
    """
    num_shards = get_core_count(histograms.sparkSession)

    def fit_shard(histogram: pd.DataFrame) -> pd.DataFrame:
        histogram = histogram.sort_values("value")
        values = histogram["value"].to_numpy()
        frequencies = histogram["frequency"].to_numpy()
        fits = []
        for xmin_index in range(histogram["share"].iat[0], len(values) - 1, num_shards):
            log_ratios = np.log(values[xmin_index:] / values[xmin_index])
            counts = frequencies[xmin_index:]
            tail_size = counts.sum()
            alpha = 1 + tail_size / (counts @ log_ratios)
            cdf_diffs = (np.cumsum(counts) - counts) / tail_size + np.expm1(
                (1 - alpha) * log_ratios
            )
            fits.append(
                (
                    histogram["series"].iat[0],
                    values[xmin_index],
                    tail_size,
                    alpha,
                    np.abs(cdf_diffs).max(),
                )
            )
        return pd.DataFrame(
            fits, columns=["series", "xmin", "tail_size", "alpha", "ks_distance"]
        )

    replicated = histograms.withColumn(
        "share", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    fits = (
        replicated.repartition(num_shards, "series", "share")
        .groupBy("series", "share")
        .applyInPandas(fit_shard, FIT_SCHEMA)
    )
    best_fit = F.min(struct("ks_distance", "xmin", "tail_size", "alpha")).alias("best")
    return (
        fits.groupBy("series")
        .agg(best_fit)
        .select(
            "series", "best.xmin", "best.tail_size", "best.alpha", "best.ks_distance"
        )
    )
