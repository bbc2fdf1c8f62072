"""Test detection of injected benchmark items, and check local alignment against a Smith-Waterman reference."""

import random

import numpy as np
import pytest

from insightmill.llm import decontamination
from tests.llm.corpus import (
    replace_random_words,
    make_test_dataframe,
    edge_case_rows,
    prose,
)
from tests.support import collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def test_local_alignment_matches_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (rng.integers(4, size=rng.integers(15)) for _ in range(2))
        assert decontamination.local_alignment(item, passage)[
            0
        ] == reference_alignment_score(item, passage)


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 1000])
def test_detects_exact_and_fuzzy_matches_without_false_positives(spark, shard_bytes):
    rng = random.Random(1)
    items = [prose(rng, 40) for _ in range(5)] + ["Who wrote ülör heitung?"]
    item_tokens = [item.split() for item in items]
    contaminated = {
        0: (0, items[0]),
        1: (1, "“" + ",\n".join(item_tokens[1]).upper() + "”"),
        2: (2, replace_random_words(rng, items[2], 10)),
        3: (
            3,
            " ".join(
                f"{word} ung" if i % 5 == 0 else word
                for i, word in enumerate(item_tokens[3])
                if i % 9
            ),
        ),
        4: (4, " ".join(item_tokens[4][20:] + item_tokens[4][:20])),
        5: (5, "who wrote ÜLÖR heitung"),
        **{100 + i: (0, items[0]) for i in range(50)},
    }
    clean = [
        " ".join(item_tokens[0][:6]),
        " ".join(rng.sample(item_tokens[1], 40)),
        "who wrote ülör",
        "too short",
    ]
    passages = {doc_id: text for doc_id, (_, text) in contaminated.items()} | dict(
        enumerate(clean, 10)
    )
    rows = [
        (doc_id, f"{prose(rng, 50, 'cc')} {text} {prose(rng, 9, 'cc')}")
        for doc_id, text in passages.items()
    ]
    rows += [
        *edge_case_rows(),
        rows[0],
        (None, f"{prose(rng, 30_000, 'cc')} {items[1]}"),
    ]
    docs_df = make_test_dataframe(spark, rows)
    benchmark_df = make_test_dataframe(
        spark,
        [*enumerate(items), (0, items[0]), (7, None), (8, ""), (None, "too short")],
        ITEMS_SCHEMA,
    )

    matches_df = decontamination.find_benchmark_matches(
        docs_df, benchmark_df, shard_bytes=shard_bytes
    )
    actual = {
        document["doc_id"]: tuple(rest)
        for document, *rest in collect_tuples(matches_df)
    }
    assert {key: row[0] for key, row in actual.items()} == {None: 1} | {
        key: row[0] for key, row in contaminated.items()
    }
    assert actual[0] == (0, 1.0, 50, 89) and actual[None] == (1, 1.0, 30_000, 30_039)
    for doc_id in (2, 3, 4):
        assert (
            actual[doc_id][1]
            == reference_alignment_score(item_tokens[doc_id], passages[doc_id].split())
            / 80
        )

    flagged_df = decontamination.flag_contaminated(docs_df, matches_df)
    flags = collect_tuples(
        flagged_df.select("doc_id", "contaminated", "item_ids", "score")
    )
    assert (
        len(flags) == len(rows)
        and flags.count((0, True, [0], 1.0)) == 2
        and (9001, False, [], 0.0) in flags
    )
    clean_df = decontamination.drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(clean) + len(
        edge_case_rows()
    )


def test_seed_matching_agrees_with_all_pairs_alignment(spark):
    rng = random.Random(2)
    items = [prose(rng, rng.randint(25, 70)).split() for _ in range(12)]

    def edit_every_nth_word(period, edit_fn, item):
        return " ".join(
            edit_fn(word) if i % period == period - 1 else word
            for i, word in enumerate(item)
        )

    edit_fns = [lambda word: "ung", lambda word: "", lambda word: f"{word} ung"]
    passages = [
        edit_every_nth_word(period, edit_fn, item)
        for item in items
        for period in (2, 3, 4)
        for edit_fn in edit_fns
    ]
    passages += [
        replace_random_words(rng, " ".join(item), len(item) * tenths // 10)
        for item in items
        for tenths in range(1, 8)
    ]
    texts = [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for passage in passages]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if decontamination.local_alignment(np.array(item), np.array(text.split()))[0]
        >= min(len(item), 26)
    }
    benchmark_df = make_test_dataframe(
        spark,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        ITEMS_SCHEMA,
    )
    matches_df = decontamination.find_benchmark_matches(
        make_test_dataframe(spark, list(enumerate(texts))), benchmark_df
    )
    assert set(
        collect_tuples(matches_df.select("document.doc_id", "item_id"))
    ) == expected and 140 < len(expected) < len(texts)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    rows = [(1, "the same eight words stand on both sides")]
    assert (
        collect_tuples(
            decontamination.find_benchmark_matches(
                make_test_dataframe(spark, []),
                make_test_dataframe(spark, rows, ITEMS_SCHEMA),
            )
        )
        == []
    )
    assert (
        collect_tuples(
            decontamination.find_benchmark_matches(
                make_test_dataframe(spark, rows),
                make_test_dataframe(spark, [], ITEMS_SCHEMA),
            )
        )
        == []
    )
