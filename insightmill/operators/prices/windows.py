"""Validation and normalization of price windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    col,
    element_at,
    lit,
    sqrt,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from insightmill.functions.numbers import is_finite
from insightmill.functions.vectors import all_finite
from insightmill.sources.prices import SPANS


def verdict() -> Column:
    """Return a window's first failed check (``bad_span``, ``bad_length``, ``bad_value``, ``flat``), or ``ok``."""
    return (
        when(~col("span").isin(*SPANS), "bad_span")
        .when(~array_size("prices").eqNullSafe(col("span")), "bad_length")
        .when(~all_finite("prices"), "bad_value")
        .when(array_min("prices") == array_max("prices"), "flat")
        .otherwise("ok")
    )


def validate_windows(windows: DataFrame) -> DataFrame:
    """Return each window's ``verdict``, whether it is labelled and, if valid, its mean, stddev and last price."""
    valid_prices = when(col("verdict") == "ok", col("prices"))
    mean = aggregate("prices", lit(0.0), lambda acc, price: acc + price) / col("span")
    sum_of_squares = aggregate(
        "prices", lit(0.0), lambda acc, price: acc + (price - col("mean_price")) ** 2
    )
    validated = windows.withColumn("verdict", verdict()).withColumn(
        "prices", valid_prices
    )
    return validated.withColumn("mean_price", mean).select(
        "dataset",
        "sample_id",
        "span",
        "verdict",
        "mean_price",
        sqrt(sum_of_squares / col("span")).alias("std_price"),
        element_at("prices", -1).alias("last_price"),
        is_finite("next_change").alias("has_target"),
    )


@arrow_udf(ArrayType(DoubleType()))
def _shape(prices: pa.Array) -> pa.Array:
    values = np.asarray(prices.flatten())
    lengths = np.asarray(prices.value_lengths())
    offsets = np.append(0, np.cumsum(lengths))

    def reduce_per_window(ufunc: np.ufunc, flat_values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(flat_values, offsets[:-1]), lengths)

    # Min-max scale each window to [0, 1] first, so small changes in a large price are not lost to rounding error.
    values = values - reduce_per_window(np.minimum, values)
    values /= reduce_per_window(np.maximum, values)
    values -= reduce_per_window(np.add, values) / np.repeat(lengths, lengths)
    return pa.ListArray.from_arrays(
        offsets, values / np.sqrt(reduce_per_window(np.add, values**2))
    )


def normalize_windows(windows: DataFrame) -> DataFrame:
    """Return the valid windows, centred and scaled to a unit ``vector`` so that dot products are correlations."""
    valid_windows = windows.filter(verdict() == "ok")
    return valid_windows.select(
        "dataset", "sample_id", "span", "next_change", _shape("prices").alias("vector")
    )
