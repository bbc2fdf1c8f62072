"""Test that jobs return the same results on raw export files as on the tables they were exported from."""

import csv
import io
from collections import defaultdict

import pytest

from insightmill.cli import JOBS
from tests.support import assert_same_rows, read_input_rows, write_files


def to_delimited_text(rows, separator, header=None):
    lines = [
        separator.join("" if value is None else str(value) for value in row)
        for row in rows
    ]
    return "".join(f"{line}\n" for line in ([header] if header else []) + lines)


def to_csv_text(rows, header):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *rows])
    return buffer.getvalue()


def to_single_line(text):
    return " ".join((text or "").splitlines())


def group_by_file(rows, key_func):
    rows_by_file = defaultdict(list)
    for row in rows:
        rows_by_file[key_func(row)].append(row)
    return rows_by_file.items()


@pytest.fixture(scope="module")
def exported(sample, tmp_path_factory):
    files = {
        "friend_edges.csv": to_delimited_text(
            read_input_rows(sample, "friend_edges"), ","
        )
    }
    for market, rows in group_by_file(
        sorted(read_input_rows(sample, "ad_bids")), lambda row: row[1]
    ):
        files[f"ad_bids.csv/market_id={market}/bids"] = to_csv_text(
            (row[2:] for row in rows), ["who", "on", "bid", "budget"]
        )
    for market, rows in group_by_file(
        sorted(read_input_rows(sample, "ad_queries")), lambda row: row[1]
    ):
        files[f"ad_queries.txt/market_id={market}/log"] = to_delimited_text(
            ([to_single_line(row[2])] for row in rows), ""
        )

    artists = sorted(read_input_rows(sample, "artist_lines"))
    files["artist_plays.txt"] = to_delimited_text(
        read_input_rows(sample, "artist_plays"), " "
    )
    files["artist_names.txt"] = to_delimited_text(
        (row[1:3] for row in artists if row[2] is not None), "\t"
    )
    files["artist_aliases.txt"] = to_delimited_text(
        (row[1::2] for row in artists if row[3] is not None), "\t"
    )

    for dataset, rows in group_by_file(
        sorted(read_input_rows(sample, "movie_ratings")), lambda row: row[1]
    ):
        files[f"{dataset}_ratings.tsv"] = to_delimited_text(
            (row[2:5] for row in rows), "\t", "viewer\tmovie\trating"
        )
    for name, rows in group_by_file(
        sorted(read_input_rows(sample, "movie_lines")), lambda row: row[1]
    ):
        files[f"{name}.tsv"] = to_delimited_text(
            (row[2:] for row in rows), "\t", "movie\tentry"
        )

    for (dataset, span), rows in group_by_file(
        read_input_rows(sample, "price_windows"), lambda row: row[1:3]
    ):
        windows = {row[0]: [*(row[3] or []), row[4]] for row in rows}
        lines = (windows.get(sample_id, []) for sample_id in range(1, max(windows) + 1))
        files[f"{dataset}_{span}.csv"] = to_delimited_text(lines, ",", "prices,change")

    for (dataset, label), rows in group_by_file(
        read_input_rows(sample, "posts"), lambda row: row[2:4]
    ):
        files[f"{dataset}-{label}.txt"] = to_delimited_text(
            ([to_single_line(row[4])] for row in rows), ""
        )
    files["stop.txt"] = to_delimited_text(
        (row[:1] for row in read_input_rows(sample, "word_lists") if row[1] == "stop"),
        "",
    )
    return write_files(tmp_path_factory.mktemp("exported"), files)


@pytest.mark.parametrize(
    "job",
    [
        "ad_revenue_report",
        "graph_articulation_points",
        "price_change_forecast",
        "sentiment_word_models",
    ],
)
def test_raw_files_and_tables_give_the_same_result(spark, sample, exported, job):
    assert_same_rows(JOBS[job](spark, exported), JOBS[job](spark, sample))
