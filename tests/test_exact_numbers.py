"""Test arbitrary-precision decimal sums in Spark expressions against Python fractions."""

import random
from fractions import Fraction

from pyspark.sql.functions import col

from insightmill.functions.decimals import add_exact, canonical, aggregate_limb_sums
from insightmill.operators.quiz.merging import combine_scores
from insightmill.session import create_local_dataframe
from tests.support import assert_same_rows, collect_tuples


def generate_number_strings(count):
    rng = random.Random(count)

    def generate_digits():
        length = rng.choice([1, 2, 7, 8, 9, 16, 60])
        return "".join(
            rng.choices(rng.choice(["0", "9", "09", "0123456789"]), k=length)
        )

    return [
        rng.choice(["", "-"])
        + generate_digits()
        + rng.choice(["", f".{generate_digits()}"])
        for _ in range(count)
    ]


def uses_python_udf(df):
    return (
        "Python" in (plan := df._jdf.queryExecution().executedPlan().toString())
        or "Arrow" in plan
    )


def test_add_exact_matches_fraction_addition(spark):
    pairs = [
        *zip(generate_number_strings(600), generate_number_strings(601)),
        ("1.50", "-1.5"),
        (None, "1"),
        ("1", None),
        (None, None),
    ]
    operands_df = create_local_dataframe(
        spark, pairs, "a string, b string"
    ).repartition(2)
    sums_df = operands_df.withColumn("sum", add_exact(col("a"), col("b")))
    assert not uses_python_udf(sums_df)
    for left, right, total, canonical_total in collect_tuples(
        sums_df.withColumn("tidied", canonical(col("sum")))
    ):
        assert total == canonical_total
        assert (
            total is None
            if None in (left, right)
            else Fraction(total) == Fraction(left) + Fraction(right)
        )


def test_sums_and_sums_of_squares_are_exact_without_python_udfs(spark):
    rows = [
        (i % 3, text, 10 ** (i % 16))
        for i, text in enumerate(generate_number_strings(500))
    ]
    counts_df = create_local_dataframe(
        spark,
        [*rows, (0, None, 5), (3, None, 1)],
        "group int, value string, count bigint",
    )
    sums_df = aggregate_limb_sums(counts_df, ["group"])
    assert not uses_python_udf(sums_df)
    actual = [
        (group, n, *(sum(map(Fraction, terms)) for terms in term_lists))
        for group, n, *term_lists in collect_tuples(sums_df)
    ]
    expected = [
        (
            group,
            *(
                sum(
                    count * Fraction(text) ** power for _, text, count in rows[group::3]
                )
                for power in range(3)
            ),
        )
        for group in range(3)
    ]
    assert sorted(actual) == expected


def test_combine_scores_sums_high_precision_grades_exactly(spark):
    grades = {
        "x": ["10000000000000000001", "0.1", "0." + "9" * 20],
        "y": ["-10000000000000000000", "0.2", "0"],
    }
    x_df, y_df = (
        create_local_dataframe(
            spark,
            [
                (student_id, -student_id, grade, 0)
                for student_id, grade in enumerate(side_grades)
            ],
            f"student_id bigint, row_no_{side} bigint, grade_{side} string, time_{side} int",
        )
        for side, side_grades in grades.items()
    )
    actual_df = combine_scores(x_df, y_df).select("student_id", "total_score", "is_top")
    assert_same_rows(
        actual_df, [(0, 1.0, True), (1, 0.3, False), (2, 1.0, False)], tolerance=0
    )
