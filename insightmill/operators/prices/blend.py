"""Blending the estimates of the three spans by ordinary least squares."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, lit, when

from insightmill.functions.numbers import finite_or_null
from insightmill.sources.prices import SPANS

ESTIMATE_COLUMNS = [f"estimate{span}" for span in SPANS]
WEIGHT_COLUMNS = ["w0", *(f"w{span}" for span in SPANS)]

# Relative variation below this threshold is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def pivot_estimates_by_span() -> list[Column]:
    """Return aggregate expressions that pivot a sample's ``estimate`` rows into one column per span."""
    return [
        F.max(when(col("span") == span, col("estimate"))).alias(name)
        for span, name in zip(SPANS, ESTIMATE_COLUMNS)
    ]


def has_all_estimates() -> Column:
    """Return a predicate that is true when a sample has an estimate for every span."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in ESTIMATE_COLUMNS))


def build_samples(estimates: DataFrame) -> DataFrame:
    """Return one row per sample with its three estimates and the label ``actual``, the change after its longest window."""
    actual = F.max(
        when(col("span") == max(SPANS), finite_or_null("next_change"))
    ).alias("actual")
    return estimates.groupBy("dataset", "sample_id").agg(
        *pivot_estimates_by_span(), actual
    )


@dataclass(frozen=True)
class BlendModel:
    """A linear blend. ``weights`` holds the intercept and three coefficients, or None if the fit is underdetermined."""

    weights: tuple[float, ...] | None
    train_samples: int

    def prediction(self) -> Column:
        """Return the blended estimate, or null if the model has no weights."""
        if self.weights is None:
            return lit(None).cast("double")
        return sum(
            (
                weight * col(name)
                for weight, name in zip(self.weights[1:], ESTIMATE_COLUMNS)
            ),
            lit(self.weights[0]),
        )

    def evaluation(self, test_df: DataFrame) -> DataFrame:
        """Return one row with the weights, the sample counts and the mean squared error on ``test_df``."""
        weights = self.weights or [None] * len(WEIGHT_COLUMNS)
        return test_df.filter(has_all_estimates()).agg(
            *(
                lit(weight).cast("double").alias(name)
                for name, weight in zip(WEIGHT_COLUMNS, weights)
            ),
            lit(self.train_samples).cast("bigint").alias("train_samples"),
            count("actual").alias("test_samples"),
            avg((self.prediction() - col("actual")) ** 2).alias("test_mse"),
        )


def _is_singular(covariances: np.ndarray, means: np.ndarray) -> bool:
    """Return whether any feature is constant or a linear combination of the others."""
    std_devs = np.sqrt(np.diag(covariances))
    if (std_devs <= _SINGULARITY_TOLERANCE * np.abs(means)).any():
        return True
    return (
        np.linalg.eigvalsh(covariances / np.outer(std_devs, std_devs))[0]
        <= _SINGULARITY_TOLERANCE
    )


def fit_blend(train_df: DataFrame) -> BlendModel:
    """Solve the normal equations using means and covariances computed in one pass over complete, labelled samples."""
    columns = [*ESTIMATE_COLUMNS, "actual"]
    covariance_aggs = (
        covar_pop(feature, column) for feature in ESTIMATE_COLUMNS for column in columns
    )
    num_samples, *moments = (
        train_df.dropna(subset=columns)
        .agg(count("*"), *map(avg, columns), *covariance_aggs)
        .first()
    )
    if num_samples < len(WEIGHT_COLUMNS):
        return BlendModel(None, num_samples)
    means, *covariances = np.reshape(moments, (len(columns), len(columns)))
    feature_cov, feature_label_cov = np.hsplit(
        np.array(covariances), [len(ESTIMATE_COLUMNS)]
    )
    if _is_singular(feature_cov, means[:-1]):
        return BlendModel(None, num_samples)
    coefficients = np.linalg.solve(feature_cov, feature_label_cov[:, 0])
    return BlendModel(
        (float(means[-1] - means[:-1] @ coefficients), *coefficients.tolist()),
        num_samples,
    )
