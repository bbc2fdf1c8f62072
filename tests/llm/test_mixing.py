"""Test source targets against hand-computed values and check pivotal sampling invariants."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from insightmill.functions.numbers import seeded_hash, seeded_uniform
from insightmill.llm import mixing
from insightmill.session import create_local_dataframe
from tests.llm.corpus import make_test_dataframe, edge_case_rows, prose
from tests.support import collect_tuples

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("one", [(0.3, 10), (0.9, 500), (0.5, 7)])
@pytest.mark.parametrize("other", [(0.5, 7), (0.05, 90), (0.99, 1)])
def test_pivotal_step_decides_one_document_and_preserves_expected_words_and_probabilities(
    one, other
):
    pair = [
        {"name": name, "chance": probability, "words": size}
        for name, (probability, size) in enumerate((one, other))
    ]
    probability_sums = np.zeros(2)
    for uniform_draw in (np.arange(2000) + 0.5) / 2000:
        decided, pending = mixing.pivotal_sampling_step(*pair, uniform_draw)
        assert decided["chance"] in (0, 1) and 0 <= pending["chance"] <= 1
        weighted_words = sum(row["chance"] * row["words"] for row in (decided, pending))
        assert abs(weighted_words - one[0] * one[1] - other[0] * other[1]) < 1e-9
        probability_sums[[decided["name"], pending["name"]]] += (
            decided["chance"],
            pending["chance"],
        )
    assert probability_sums / 2000 == pytest.approx([one[0], other[0]], abs=1e-3)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 600, "a": 80, "é": 10, None: 310, "z": 0}
    sizes_df = mixing.compute_document_sizes(
        make_test_dataframe(
            spark,
            [(0, "w " * n, source) for source, n in sizes.items()],
            SOURCED_DOCS_SCHEMA,
        )
    )
    weights = mixing.assign_cyclic_weights(sizes_df, (1.0, 2.0, 3.0))
    assert dict(collect_tuples(weights)) == {"B": 1, "a": 2, "z": 3, "é": 1, None: 2}
    targets = mixing.compute_source_targets(sizes_df, weights, 1.0, 3).select(
        "key.source", "target"
    )
    assert dict(collect_tuples(targets)) == pytest.approx(
        {"B": 730 / 3, "a": 240, "z": 0, "é": 30, None: 1460 / 3}
    )


def test_each_source_is_within_half_a_document_of_target(spark, configure):
    rng = random.Random(0)
    rows = [
        (i, prose(rng, rng.randint(1, 40)), rng.choice(["hot"] * 6 + ["a", "b", None]))
        for i in range(700)
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in edge_case_rows()] + [
        (800, "not in the mix", "unweighted")
    ]
    weights = create_local_dataframe(
        spark,
        [("hot", 1), ("a", 1), ("b", 9), (None, 1), ("odd", 9)],
        "source string, weight int",
    )

    def build_plan(input_rows):
        return mixing.plan_mixture(
            mixing.compute_document_sizes(
                make_test_dataframe(spark, input_rows, SOURCED_DOCS_SCHEMA)
            ),
            weights,
            fan_in=10,
        )

    plan = build_plan(rows)
    docs = make_test_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    mixed_df = mixing.apply_mixture(docs, plan)
    assert mixed_df.columns == docs.columns
    word_counts = Counter()
    for source, text in collect_tuples(mixed_df.select("source", "text")):
        word_counts[source] += len(text.encode().split())
    plan_rows = collect_tuples(
        plan.select("source", "size", "source_size", "target", "copies")
    )
    for source, size, source_size, target, copies in plan_rows:
        assert abs(copies - target / source_size) < 1 if size else copies == 0
        assert (
            abs(word_counts[source] - target)
            <= max(row[1] for row in plan_rows if row[0] == source) / 2
        )
    assert max(row[4] for row in plan_rows) == 3 and not word_counts["unweighted"]

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(collect_tuples(build_plan(rows[::-1])), key=repr) == sorted(
        collect_tuples(plan), key=repr
    )


def reference_copy_counts(documents, sampling_rate, fan_in):
    """Return copy counts for one source's documents, given as (ID, word count, leaf, random draws by tree level)."""
    sizes = {doc_id: size for doc_id, size, _, _ in documents}
    residual_words = {
        doc_id: sampling_rate % 1 * size for doc_id, size in sizes.items()
    }

    def is_undecided(doc_id):
        return 1e-9 < residual_words[doc_id] < sizes[doc_id] - 1e-9

    for level in range(len(documents[0][3])):
        candidates = [
            (leaf // fan_in ** (level + 1), -size, doc_id, draws[level])
            for doc_id, size, leaf, draws in documents
        ]
        for _, node in groupby(
            sorted(entry for entry in candidates if is_undecided(entry[2])),
            lambda entry: entry[0],
        ):
            pivot_id = None
            for _, _, candidate_id, uniform_draw in node:
                if pivot_id is not None:
                    max_increase = min(
                        sizes[pivot_id] - residual_words[pivot_id],
                        residual_words[candidate_id],
                    )
                    max_decrease = min(
                        residual_words[pivot_id],
                        sizes[candidate_id] - residual_words[candidate_id],
                    )
                    delta = (
                        max_increase
                        if uniform_draw < max_decrease / (max_increase + max_decrease)
                        else -max_decrease
                    )
                    residual_words[pivot_id], residual_words[candidate_id] = (
                        residual_words[pivot_id] + delta,
                        residual_words[candidate_id] - delta,
                    )
                pivot_id = next(
                    (
                        doc_id
                        for doc_id in (pivot_id, candidate_id)
                        if doc_id is not None and is_undecided(doc_id)
                    ),
                    None,
                )
    return {
        doc_id: int(sampling_rate) + round(residual_words[doc_id] / size)
        for doc_id, size in sizes.items()
    }


def test_tree_reduction_matches_reference_with_same_random_draws(spark, as_if_large):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(1, 60)), rng.choice("aab")) for i in range(300)]
    sizes_df = mixing.compute_document_sizes(
        make_test_dataframe(spark, rows, SOURCED_DOCS_SCHEMA)
    )
    weights = create_local_dataframe(
        spark, [("a", 3), ("b", 4)], "source string, weight int"
    )
    actual = dict(
        collect_tuples(
            mixing.plan_mixture(sizes_df, weights, fan_in=7).select(
                "document.doc_id", "copies"
            )
        )
    )
    draws = array(*(seeded_uniform(0, "document", lit(level)) for level in range(3)))
    random_values = {
        row[0]: row[1:]
        for row in collect_tuples(
            sizes_df.select("document.doc_id", seeded_hash(0, "document"), draws)
        )
    }
    word_counts = {doc_id: len(text.split()) for doc_id, text, _ in rows}
    expected = {}
    for source, share in (("a", 3 / 7), ("b", 4 / 7)):
        doc_ids = [doc_id for doc_id, _, doc_source in rows if doc_source == source]
        sampling_rate = (
            share
            * sum(word_counts.values())
            / sum(word_counts[doc_id] for doc_id in doc_ids)
        )
        expected |= reference_copy_counts(
            [
                (
                    doc_id,
                    word_counts[doc_id],
                    random_values[doc_id][0] % len(doc_ids),
                    random_values[doc_id][1],
                )
                for doc_id in doc_ids
            ],
            sampling_rate,
            7,
        )
    assert actual == expected


def test_empty_input_produces_empty_mixture(spark):
    docs = make_test_dataframe(spark, [], SOURCED_DOCS_SCHEMA)
    sizes_df = mixing.compute_document_sizes(docs)
    assert (
        collect_tuples(
            mixing.apply_mixture(
                docs,
                mixing.plan_mixture(
                    sizes_df, mixing.assign_cyclic_weights(sizes_df, [1.0])
                ),
            )
        )
        == []
    )
