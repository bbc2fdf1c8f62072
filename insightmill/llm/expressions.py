"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_PREFIX_SUM_CHUNK_SIZE = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_sums_from(start: Column, values: Column) -> Column:
    """Return ``start`` followed by ``start`` plus each prefix sum of ``values``. Takes quadratic time."""
    return aggregate(
        values,
        F.array(start),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def running_sums(values: Column) -> Column:
    """Return the running sums of a non-empty int array, computed in chunks to stay fast on very long arrays."""

    def split_into_chunks(array: Column) -> Column:
        return transform(
            sequence(lit(1), size(array), lit(_PREFIX_SUM_CHUNK_SIZE)),
            lambda start: F.slice(array, start, _PREFIX_SUM_CHUNK_SIZE),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(_prefix_sums_from(lit(0), chunk_totals), 1, size(chunks))
        return flatten(
            zip_with(
                offsets,
                chunks,
                lambda offset, chunk: F.slice(
                    _prefix_sums_from(offset, chunk), 2, _PREFIX_SUM_CHUNK_SIZE
                ),
            )
        )

    return bind(bind(values, split_into_chunks), accumulate_chunks)
