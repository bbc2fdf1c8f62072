"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from insightmill.llm import jaccard
from insightmill.llm.groups import connected_components
from tests.llm.corpus import (
    components,
    replace_random_words,
    make_test_dataframe,
    edge_case_rows,
    prose,
    words,
)
from tests.support import collect_tuples


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_similarity_join(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    degrees = Counter(vertex for edge in edges for vertex in edge)
    min_doc_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components(len(rows), edges)
    ]
    return [
        (doc_id, len(shingle_sets[i]), min_doc_ids[i], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_near_duplicate_corpus():
    rng = random.Random(1)
    boilerplate = prose(rng, 30)
    base_text = prose(rng, 80)
    chain_tokens = words(rng, 200)
    boundary_tokens = words(rng, 104)
    texts = [f"{boilerplate} {prose(rng, rng.randint(1, 12))}" for _ in range(60)]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(90)
    ]
    texts += [" ".join(chain_tokens[i : i + 60]) for i in range(0, 140, 7)]
    texts += [
        " ".join(boundary_tokens),
        " ".join(boundary_tokens[:79]),
        " ".join(boundary_tokens[26:]),
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "words two",
        "é a b",
        "É a b",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    return [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *edge_case_rows(),
        (None, base_text),
    ]


@pytest.mark.parametrize(("count_links", "rows_per_strip"), [(True, 16), (False, 4)])
def test_join_matches_brute_force_on_clusters_chains_and_edge_cases(
    spark, as_if_large, count_links, rows_per_strip
):
    rows = generate_near_duplicate_corpus()
    joined_df = jaccard.jaccard_join(
        make_test_dataframe(spark, rows),
        count_links=count_links,
        rows_per_strip=rows_per_strip,
    )
    assert Counter(collect_tuples(joined_df)) == Counter(
        row[: 3 + count_links] for row in brute_force_similarity_join(rows)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(2)
    text = prose(rng, 100)
    other_text = prose(rng, 100)
    near_duplicates = [(5, text), (3, replace_random_words(rng, text, 1)), (None, text)]
    docs_df = make_test_dataframe(
        spark, [*near_duplicates, (7, other_text), (7, other_text), (8, ""), (9, None)]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "key"))) == [
        (doc_id, "extra") for doc_id in (3, 7, 8, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(jaccard.jaccard_join(make_test_dataframe(spark, []))) == []


def test_each_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(40).filter("id != 29").selectExpr("id AS src", "id + 1 AS dst")
    )
    component_ids = dict(collect_tuples(connected_components(edges_df, 2)))
    assert [component_ids[vertex] for vertex in range(41)] == [
        component_ids[0]
    ] * 30 + [component_ids[40]] * 11
    assert component_ids[0] != component_ids[40]
