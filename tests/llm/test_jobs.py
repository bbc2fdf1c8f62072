"""Test the corpus jobs on sample data and the pipeline on a synthetic corpus with known bad documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from insightmill.llm import jobs, jobs_sql
from insightmill.llm.__main__ import JOBS
from insightmill.llm.tables import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    read_documents,
    read_labels,
)
from insightmill.session import create_local_dataframe
from insightmill.storage.runs import get_latest_run
from insightmill.storage.scratch import materialize
from tests.llm.corpus import (
    replace_random_words,
    make_test_dataframe,
    edge_case_rows,
    prose,
)
from tests.support import assert_same_table, query, collect_tuples


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.corpus_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.corpus_secrets, jobs_sql.SECRET_COUNTS),
        (jobs.corpus_collocations, jobs_sql.COLLOCATIONS),
    ],
    ids=["near duplicates", "secrets", "collocations"],
)
def test_jobs_match_reference_sql(spark, sample, job, statement):
    expected = query(sample, statement)
    assert_same_table(
        job(spark, sample).select(*expected.column_names).toArrow(), expected
    )


def test_quality_and_language_classifiers_meet_holdout_accuracy(spark, sample):
    quality_df = (
        jobs.corpus_quality(spark, sample)
        .filter("held_out")
        .join(read_labels(spark, sample), "doc_id")
    )
    assert (
        min(
            dict(
                collect_tuples(
                    quality_df.groupBy("quality").agg(
                        expr("avg(int(predicted = quality))")
                    )
                )
            ).values()
        )
        >= 0.85
    )
    languages_df = (
        jobs.corpus_languages(spark, sample)
        .filter("held_out")
        .join(read_documents(spark, sample), "doc_id")
    )
    assert languages_df.selectExpr("avg(int(lang_pred = lang))").first()[0] >= 0.98


def test_cli_registers_all_jobs():
    assert len(JOBS) == 14 and JOBS["corpus_token_files"] is jobs.corpus_token_files


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a test corpus and return its directory and rows. Ids below 100 are clean; 100-104 must be dropped."""
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("planted")
    texts, benchmark_item = {doc_id: prose(rng, 100) for doc_id in range(40)}, prose(
        rng, 30
    )
    texts |= {
        100: "12345",
        101: texts[0],
        102: replace_random_words(rng, texts[1], 1),
        103: f"{prose(rng, 70)} {benchmark_item}",
    }
    texts[104] = f"{replace_random_words(rng, benchmark_item, 3)} {prose(rng, 70)}"
    rows = [
        (doc_id, text, "aa", "wide" if doc_id % 4 else "narrow", len(text))
        for doc_id, text in texts.items()
    ]
    rows += [(40, prose(rng, 100, "cc"), "cc", "wide", None)]
    create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_dataframe(
        spark, [(0, benchmark_item)], BENCHMARK_SCHEMA
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir), rows


def test_each_stage_drops_only_expected_documents(spark, planted):
    data_dir, rows = planted
    docs_df = make_test_dataframe(
        spark,
        rows + [(doc_id, text, None, None, None) for doc_id, text in edge_case_rows()],
        DOCUMENTS_SCHEMA,
    )
    columns = docs_df.columns
    id_counts = [
        Counter(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))
        )
    assert id_counts[0] - id_counts[1] == Counter([100, 9001, 9002, 9003, 9004, None])
    assert id_counts[1] - id_counts[2] == Counter([101, 102, 9005])
    assert id_counts[2] - id_counts[3] == Counter([103, 104])
    # The "narrow" source is capped at 3,000 of the 25,142 words; "wide" gets 2/5 of the remainder, or 89 documents.
    assert [id_counts[4][doc_id] for doc_id in range(0, 40, 4)] == [3] * 10 and sum(
        id_counts[4][doc_id] for doc_id in range(41)
    ) == 30 + 89
    assert id_counts[5] == id_counts[4]


def test_pipeline_publishes_mix_matching_clean_corpus_size(spark, planted, tmp_path):
    documents = collect_tuples(corpus_pipeline.run(spark, planted[0], str(tmp_path)))
    assert len(documents) == 41 and all(row[0] < 100 for row in documents)
    index_df = get_latest_run(spark, str(tmp_path)).read_table("tokens/index")
    assert index_df.agg(F.sum("tokens")).first()[0] == sum(row[2] for row in documents)


def test_each_stage_handles_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            collect_tuples(
                stage(
                    spark, make_test_dataframe(spark, [], DOCUMENTS_SCHEMA), planted[0]
                )
            )
            == []
        )
