"""Arbitrary-precision decimals stored as strings, since Spark's DecimalType is limited to 38 digits.

Equality, ordering and sums are native Spark expressions: a number is split into fixed-width *limbs* that are added
position by position. Only division and roots need Python fractions, and they run on aggregates, not on every value.
"""

import decimal
from collections.abc import Callable, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    ltrim,
    overlay,
    pmod,
    regexp_replace,
    rpad,
    rtrim,
    sequence,
    split_part,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

LIMB_DIGITS = 8


def canonical(number: Column) -> Column:
    """Normalize a plain decimal string by removing redundant zeros and the sign of negative zero."""
    trimmed = regexp_replace(number, r"^(-?)0+(?=\d)", "$1")
    trimmed = when(
        number.contains("."), rtrim(rtrim(trimmed, lit("0")), lit("."))
    ).otherwise(trimmed)
    return regexp_replace(trimmed, "^-0$", "0")


def sort_key(number: Column) -> Column:
    """Return a key that sorts ``canonical`` decimal strings in numeric order, or null for null input."""
    is_negative = number.startswith("-")
    digits = ltrim(number, lit("-"))
    magnitude = F.length(substring_index(digits, ".", 1)) * when(
        is_negative, -1
    ).otherwise(1)
    complement = concat(translate(digits, "0123456789", "9876543210"), lit("~"))
    key = struct(
        magnitude.alias("magnitude"),
        when(is_negative, complement).otherwise(digits).alias("digits"),
    )
    return when(number.isNotNull(), key)


def _parse_fraction(value: str | int | list | None) -> Fraction | list | None:
    if isinstance(value, list):
        return list(map(_parse_fraction, value))
    return None if value is None else Fraction(decimal.Decimal(value))


def _format_canonical(value: Fraction | int | None) -> str | None:
    """Format a value as a canonical decimal string.

    Non-terminating decimals are floored at a precision well beyond that of the numerator and denominator.
    """
    if value is None:
        return None
    precision = value.numerator.bit_length() + value.denominator.bit_length() + 40
    context = decimal.Context(
        precision, decimal.ROUND_FLOOR, decimal.MIN_EMIN, decimal.MAX_EMAX
    )
    return format(
        context.normalize(context.divide(value.numerator, value.denominator)), "f"
    )


def apply_exact(
    func: Callable[..., Fraction | int | None], *cols: Column | str
) -> Column:
    """Apply ``func`` to the columns and return the result as a canonical decimal string.

    Strings and integers are passed to ``func`` as fractions, and arrays as lists.
    """

    @arrow_udf("string")
    def apply(rows: pa.Array) -> pa.Array:
        return pa.array(
            [
                _format_canonical(func(*map(_parse_fraction, row.values())))
                for row in rows.to_pylist()
            ],
            pa.string(),
        )

    columns = (col(number) if isinstance(number, str) else number for number in cols)
    return apply(struct(*(number.alias(f"_{i}") for i, number in enumerate(columns))))


def _split_decimal(number: Column) -> tuple[Column, Column]:
    """Return the digits before and after the decimal point."""
    digits = ltrim(number, lit("-"))
    return substring_index(digits, ".", 1), split_part(digits, lit("."), lit(2))


def _round_up_to_limbs(num_digits: Column) -> Column:
    """Round a digit count up to a multiple of ``LIMB_DIGITS``."""
    return (ceil(num_digits / LIMB_DIGITS) * LIMB_DIGITS).cast("int")


def _pad_digits(number: Column, int_width: Column, frac_width: Column) -> Column:
    """Strip the sign and decimal point, and zero-pad the integer and fractional parts to the given widths."""
    int_part, frac_part = _split_decimal(number)
    return concat(lpad(int_part, int_width, "0"), rpad(frac_part, frac_width, "0"))


def _extract_limb(digits: Column, offset: Column) -> Column:
    return substring(digits, offset + 1, LIMB_DIGITS).cast("long")


def add_exact(left: Column, right: Column) -> Column:
    """Return the exact sum of two numbers as a canonical decimal string, or null if either is null."""
    lengths = (
        greatest(*map(F.length, parts))
        for parts in zip(_split_decimal(left), _split_decimal(right))
    )
    int_width, frac_width = (_round_up_to_limbs(length + 1) for length in lengths)
    terms = [
        struct(
            _pad_digits(term, int_width, frac_width).alias("digits"),
            term.startswith("-").alias("minus"),
        )
        for term in (left, right)
    ]

    def add_with_carry(operands: Column) -> Column:
        larger = operands["larger"]
        smaller = operands["smaller"]
        sign = when(larger["minus"] == smaller["minus"], 1).otherwise(-1)

        def add_limb(acc: Column, offset: Column) -> Column:
            total = (
                _extract_limb(larger["digits"], offset)
                + sign * _extract_limb(smaller["digits"], offset)
                + acc["carry"]
            )
            limb_digits = lpad(
                pmod(total, 10**LIMB_DIGITS).cast("string"), LIMB_DIGITS, "0"
            )
            carry = floor(total / 10**LIMB_DIGITS).alias("carry")
            return struct(carry, concat(limb_digits, acc["digits"]).alias("digits"))

        offsets = sequence(
            F.length(larger["digits"]) - LIMB_DIGITS, lit(0), lit(-LIMB_DIGITS)
        )
        digits = aggregate(
            offsets, expr("struct(0L AS carry, '' AS digits)"), add_limb
        )["digits"]
        return concat(
            when(larger["minus"], "-").otherwise(""),
            overlay(digits, lit("."), operands["point"], 0),
        )

    operands = struct(
        greatest(*terms).alias("larger"),
        least(*terms).alias("smaller"),
        (int_width + 1).alias("point"),
    )
    return transform(transform(array(operands), add_with_carry), canonical)[0]


def aggregate_limb_sums(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate ``value`` and ``count`` rows into each group's count ``n``, sum ``total`` and sum of ``squares``.

    The last two are arrays of terms like ``123E-8``, one per decimal exponent of a limb or a product of two limbs.
    """
    value = col("value")
    first_offset = col("first")
    second_offset = col("second")
    int_width, frac_width = (
        _round_up_to_limbs(F.length(part)) for part in _split_decimal(value)
    )
    signed_count = (
        when(value.startswith("-"), -col("count"))
        .otherwise(col("count"))
        .cast("decimal(19)")
    )
    limb_pairs_df = (
        counts_df.filter(value.isNotNull())
        .select(
            *group_cols,
            signed_count.alias("signed"),
            int_width.alias("before"),
            _pad_digits(value, int_width, frac_width).alias("digits"),
        )
        .withColumn(
            "first", explode(sequence(lit(0), F.length("digits") - 1, lit(LIMB_DIGITS)))
        )
        .withColumn("second", explode(sequence(lit(0), first_offset, lit(LIMB_DIGITS))))
    )
    first_limb, second_limb = (
        _extract_limb(col("digits"), offset) for offset in (first_offset, second_offset)
    )
    sums_by_power_df = limb_pairs_df.groupBy(
        *group_cols,
        (2 * (col("before") - LIMB_DIGITS) - first_offset - second_offset).alias(
            "power"
        ),
    ).agg(
        F.sum(when(first_offset == 0, F.abs("signed"))).alias("n"),
        F.sum(when(first_offset == second_offset, col("signed") * first_limb)).alias(
            "total"
        ),
        F.sum(
            F.abs("signed")
            * (
                first_limb
                * second_limb
                * when(first_offset == second_offset, 1).otherwise(2)
            )
        ).alias("squares"),
    )
    return sums_by_power_df.groupBy(*group_cols).agg(
        F.sum("n").cast("long").alias("n"),
        expr("collect_list(concat(total, 'E', power div 2)) AS total"),
        expr("collect_list(concat(squares, 'E', power)) AS squares"),
    )
