"""Numeric expressions for finiteness checks and deterministic random values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64


def is_finite(value: Column | str) -> Column:
    """Return true for finite values and false for null, NaN and infinities. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite, otherwise null."""
    return when(is_finite(col_name), col(col_name))


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash of the seed and keys, which is stable across task retries and row orderings."""
    return xxhash64(lit(seed).cast("long"), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1) for each distinct combination of keys."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(1 << 53)
