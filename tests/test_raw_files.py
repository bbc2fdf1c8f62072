"""Test the raw export readers. All file contents, including malformed records, are synthetic."""

from decimal import Decimal

import pytest

from insightmill.plans import graphs
from insightmill.sources import ads, members, prices, quiz, text
from insightmill.sources.graphs import read_edge_file, read_edges
from insightmill.sources.lines import read_numbered_lines
from insightmill.storage.runs import get_latest_run
from tests.support import (
    assert_same_rows,
    collect_tuples,
    write_files,
    read_output_lines,
)


def test_line_numbers_preserve_file_order_across_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        f"{name}.txt": "".join(f"{n}\n" for n in range(start, start + 900))
        for name, start in (("b", 901), ("a", 1))
    }
    lines_df = read_numbered_lines(spark, write_files(tmp_path, files)).select(
        "line_no", "value"
    )
    assert_same_rows(lines_df, [(n, str(n)) for n in range(1, 1801)])


def test_reads_bids_and_queries(spark, tmp_path):
    header = "Advertiser,Keyword,Bid Value,Budget\n"
    files = {
        "ad_bids.csv/market_id=7/bids.csv": header
        + '0,"tea, green",0.2,103\n0,mug ,0.7,\nx,pot,dear,\n',
        "ad_queries.txt": " tea\n\nmug\n",
    }
    data_dir = write_files(tmp_path, files)
    expected = [
        (1, 7, 0, "tea, green", Decimal("0.20"), Decimal("103.00")),
        (2, 7, 0, "mug ", Decimal("0.70"), None),
        (3, 7, None, "pot", None, None),
    ]
    assert_same_rows(ads.read_bids(spark, data_dir), expected)
    assert_same_rows(
        ads.read_queries(spark, data_dir), [(1, 1, " tea"), (2, 1, ""), (3, 1, "mug")]
    )


@pytest.mark.parametrize(
    ("edge_format", "content"),
    [
        ("commas", "1,2\n\n 2 , 3\n4,x\n"),
        ("spaces", "# note\n1 2\n2\t3\n4\n"),
        ("spaces-header", "7 7\n1 2\n2 3\n4\n"),
        ("matrix", "1 2 0.5\n1 3 0\n2,3,1\n4\n"),
        ("adjacency", "# note\n1 2\n\n2 3\n4 x\n"),
    ],
)
def test_reads_edge_formats(spark, tmp_path, edge_format, content):
    edges_df = read_edge_file(
        spark, write_files(tmp_path, {"edges": content}), edge_format
    )
    assert_same_rows(edges_df, [(1, 2), (2, 3), (4, None)])


def test_degree_distribution_with_string_vertex_ids(spark, tmp_path):
    write_files(tmp_path, {"club.csv": "Ann Lee,Bo\nBo,Ann Lee\nBo,Cy\nDi,Di\nEd\n"})
    actual_df = graphs.graph_degree_distribution(
        spark,
        f"{tmp_path}/club.csv",
        f"{tmp_path}/out",
        edge_format="commas",
        id_type="string",
    )
    assert_same_rows(actual_df, [(1, 2), (2, 1)])
    run = get_latest_run(spark, f"{tmp_path}/out")
    assert run.figures == {
        "broken_lines": 1,
        "listed_edges": 5,
        "vertices": 4,
        "undirected_edges": 2,
    }
    assert read_output_lines(run.path("club.csv")) == ["degree,vertices", "1,2", "2,1"]


def test_reads_members_with_and_without_ids(spark, tmp_path):
    with_ids_dir = write_files(
        tmp_path / "a",
        {"member_traits.csv": "member_id,x,district_id,y\n5,1,9,0\n6,,,1\n"},
    )
    assert_same_rows(
        members.read_members(spark, with_ids_dir),
        [(5, 9, [1.0, 0.0]), (6, None, [None, 1.0])],
    )
    without_ids_dir = write_files(
        tmp_path / "b",
        {"member_traits.csv": "x,y\n1,0\n0,1\n", "friend_edges.txt": "0 1\n"},
    )
    assert_same_rows(
        members.read_members(spark, without_ids_dir),
        [(0, None, [1.0, 0.0]), (1, None, [0.0, 1.0])],
    )
    assert collect_tuples(read_edges(spark, without_ids_dir)) == [(0, 1)]


def test_reads_price_files(spark, tmp_path):
    keys = [(dataset, span) for dataset in prices.DATASETS for span in prices.SPANS]
    data_dir = write_files(
        tmp_path,
        {
            f"{dataset}_{span}.csv": f"x1,x2,Yi\n{span},2,0.5\n3,oops,\n"
            for dataset, span in keys
        },
    )
    expected = [
        row
        for key in keys
        for row in ((1, *key, [float(key[1]), 2.0], 0.5), (2, *key, [3.0, None], None))
    ]
    assert_same_rows(prices.read_windows(spark, data_dir), expected)


def test_reads_quiz_exports_with_different_schemas(spark, tmp_path):
    files = {
        "a+b Tuples [5m].csv": 'State,Time taken,Grade/8.00,Q. 1 /8.00,Unnamed: 4,id\nFinished,2 mins,"3,50",-,,17\n',
        "c.csv": "id,Grade/2.00,Q. 1 /1.00,Q. 2 /1.00\n18,2,1,1\n",
        "notes.txt": "not an export\n",
    }
    first, second = sorted(
        collect_tuples(quiz.read_quiz_rows(spark, write_files(tmp_path, files)))
    )
    cells = [
        {"header": "Q. 1 /8.00", "mark": "-"},
        {"header": "Unnamed: 4", "mark": None},
    ]
    assert first[1:] == (
        "a+b Tuples [5m].csv",
        17,
        "Finished",
        None,
        None,
        "2 mins",
        "Grade/8.00",
        "3,50",
        cells,
    )
    assert second[1:3] == ("c.csv", 18) and [cell["header"] for cell in second[9]] == [
        "Q. 1 /1.00",
        "Q. 2 /1.00",
    ]


def test_reads_corpora_and_word_lists(spark, tmp_path):
    names = [f"{dataset}-{label}" for dataset in text.DATASETS for label in text.LABELS]
    files = {f"{name}.txt": f"{name}\n" for name in names} | {
        "stop.txt": " the\n\nthe\nAnd\n",
        "vectors.txt": "tea 1 x\n",
    }
    data_dir = write_files(tmp_path, files)
    assert_same_rows(
        text.read_posts(spark, data_dir).drop("post_id", "posted_at"),
        [(*name.split("-"), name) for name in names],
    )
    assert_same_rows(text.read_word_list(spark, data_dir, "stop"), [("the",), ("And",)])
    assert_same_rows(text.read_word_vectors(spark, data_dir), [("tea", [1.0, None])])
