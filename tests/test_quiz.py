"""Test quiz job behaviour that the SQL comparison tests do not cover."""

import random
import re
from decimal import Decimal

from pyspark.sql.functions import col

from insightmill.functions.decimals import canonical, sort_key
from insightmill.plans import quiz
from insightmill.storage.runs import get_latest_run
from tests.support import assert_same_rows, collect_tuples, write_files

# Synthetic export with a missing mark, a malformed mark and a duplicate row.
SAMPLE_EXPORT_CSV = """id,Time taken,Grade/8.00,Q. 10 /4.00,Q. 2 /4.00,Unnamed: 5
1,2 mins 10 secs,6,4,2,
2,-,-,-,oops,
1,2 mins 10 secs,6,4,2,
3,59 secs,3,1,2,
"""


def test_cleans_raw_export(spark, tmp_path):
    data_dir = write_files(tmp_path / "in", {"Functions.csv": SAMPLE_EXPORT_CSV})
    sheet_df = quiz.quiz_clean_sheet(spark, data_dir)
    assert sheet_df.columns[4:] == ["grade", "time", "Q.2/4.00", "Q.10/4.00"]
    expected = [
        (2, 1, False, 6.0, 130.0, 2.0, 4.0),
        (3, 2, False, 5.0, 0.0, 2.0, 3.0),
        (5, 3, False, 3.0, 59.0, 2.0, 1.0),
        (6, 4, True, 14 / 3, 63.0, 2.0, 8 / 3),
    ]
    assert_same_rows(sheet_df.drop("file_name"), expected)
    quiz.quiz_clean_gradebook(spark, data_dir, f"{tmp_path}/out")
    counts_df = get_latest_run(spark, f"{tmp_path}/out").read_table("cleaning_counts")
    assert collect_tuples(counts_df) == [("Functions.csv", 4, 2, 1, 1)]


def test_decimal_strings_deduplicate_and_sort_by_numeric_value(spark):
    rng = random.Random(0)
    parts = [
        ["", "-"],
        ["0", "00", "09", "9", "10", "100", "9" * 50],
        ["", ".0", ".05", ".5", ".50", ".55"],
    ]
    input_df = spark.createDataFrame(
        [("".join(map(rng.choice, parts)),) for _ in range(500)], ["text"]
    )
    actual_df = (
        input_df.select(canonical(col("text")).alias("number"))
        .distinct()
        .orderBy(sort_key(col("number")))
    )
    assert [Decimal(number) for (number,) in collect_tuples(actual_df)] == sorted(
        {Decimal(text) for (text,) in collect_tuples(input_df)}
    )
