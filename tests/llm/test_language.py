"""Test language identification on held-out texts and compare scores with a reference implementation."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from insightmill.llm import language
from tests.llm.corpus import SYLLABLES, make_test_dataframe, edge_case_rows, prose
from tests.support import assert_same_rows, collect_tuples

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, prose(rng, 40, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows += [(doc_id, text, "aa") for doc_id, text in edge_case_rows()] + [
        (99, "unlabelled", None),
        (98, "42", "digits"),
    ]
    return language.train_language_model(
        make_test_dataframe(spark, rows, LABELLED_DOCS_SCHEMA), max_entries=6000
    )


def test_model_respects_max_entries(model):
    assert (
        model.languages == ["aa", "bb", "cc"]
        and sum(len(table.hashes) for table in model.features) <= 6000
    )


def test_scores_are_independent_of_broadcast_limit(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60, lang), lang) for i, lang in enumerate(SYLLABLES)]
    rows += [(3, "shared " * 9, "aa"), (4, "shared", "bb")]
    texts = [
        None,
        "",
        "shared",
        "sharp",
        *rows[0][1].split()[:9],
        *(prose(rng, 2, lang) for lang in SYLLABLES),
    ]
    docs = make_test_dataframe(spark, list(enumerate(texts)))
    small_model, full_model = (
        language.train_language_model(
            make_test_dataframe(spark, rows, LABELLED_DOCS_SCHEMA), max_entries=n
        )
        for n in (150, 10**6)
    )
    actual, expected = (
        sorted(
            collect_tuples(
                language.identify_languages(docs, model).select(
                    "doc_id", "lang_pred", "score"
                )
            )
        )
        for model in (small_model, full_model)
    )
    assert actual == [
        (doc_id, lang, pytest.approx(score, abs=1e-9))
        for doc_id, lang, score in expected
    ]
    filtered_df = language.filter_by_language_score(docs, small_model, 0.95)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        score >= 0.95 for _, _, score in expected
    )


def reference_language_scores(training_rows, texts):
    """Yield the predicted language and its score for each text, computed directly from the definition."""

    def extract_features(word, n):
        padded = f" {word} " if n > 1 else word
        return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n else [word]

    languages = sorted({lang for _, _, lang in training_rows})
    counts = {(lang, n): Counter() for lang in languages for n in range(5)}
    for (_, text, lang), n in product(training_rows, range(5)):
        counts[lang, n].update(
            feature for word in text.split() for feature in extract_features(word, n)
        )

    def compute_gain(lang, n, feature):
        frequency = counts[lang, n][feature] / counts[lang, n].total()
        return frequency and max(math.log(frequency / 1e-8), 1)

    def compute_word_gains(word):
        for n in (0, 4, 3, 2, 1):
            if known_features := [
                feature
                for feature in extract_features(word, n)
                if any(feature in counts[lang, n] for lang in languages)
            ]:
                return [
                    np.mean(
                        [compute_gain(lang, n, feature) for feature in known_features]
                    )
                    for lang in languages
                ]
        return [0] * len(languages)

    for text in texts:
        mean_gains = np.mean(
            [compute_word_gains(word) for word in text.split()], axis=0
        )
        yield languages[mean_gains.argmax()], 1 / np.exp(
            mean_gains - mean_gains.max()
        ).sum()


@pytest.mark.parametrize("max_entries", [100, 10**6])
def test_scores_match_reference_above_and_below_broadcast_limit(spark, max_entries):
    rng = random.Random(4)

    def generate_text(letters, word_count):
        return " ".join(
            "".join(rng.choices(letters, k=rng.randint(1, 6)))
            for _ in range(word_count)
        )

    training_rows = [
        (i, generate_text(letters, 300), letters)
        for i, letters in enumerate(["abcd", "bcdé", "aabé"])
    ]
    texts = [generate_text("abcdéz", rng.randint(1, 9)) for _ in range(150)]
    model = language.train_language_model(
        make_test_dataframe(spark, training_rows, LABELLED_DOCS_SCHEMA),
        max_entries=max_entries,
    )
    actual_df = language.identify_languages(
        make_test_dataframe(spark, list(enumerate(texts))), model
    )
    expected = [
        (i, *result)
        for i, result in enumerate(reference_language_scores(training_rows, texts))
    ]
    assert_same_rows(actual_df.select("doc_id", "lang_pred", "score"), expected, 1e-5)


def test_identifies_short_texts_with_unseen_words(spark, model):
    rng = random.Random(1)
    rows = [
        (i, prose(rng, 2, lang).title(), lang)
        for i, lang in enumerate(list(SYLLABLES) * 50)
    ]
    predictions_df = language.identify_languages(
        make_test_dataframe(spark, rows, LABELLED_DOCS_SCHEMA), model
    )
    actual = collect_tuples(predictions_df.select("lang", "lang_pred", "score"))
    assert all(
        lang == predicted and 0.9 < score <= 1 for lang, predicted, score in actual
    )


def test_scoring_backs_off_from_words_to_longest_known_ngrams(spark):
    model = language.train_language_model(
        make_test_dataframe(
            spark, [(1, "ab ab cd", "x"), (2, "cd, EF!", "y")], LABELLED_DOCS_SCHEMA
        ),
        3,
    )

    def compute_gain(frequency):
        return math.log(frequency / 1e-8)

    expected = {
        "cd": [compute_gain(1 / 3), compute_gain(1 / 2)],
        "abz": [compute_gain(2 / 6), 0],
        "azf": [compute_gain(2 / 9) / 2, compute_gain(1 / 6) / 2],
        "zcz": [compute_gain(1 / 6), compute_gain(1 / 4)],
        "ab zz": [compute_gain(2 / 3) / 2, 0],
    }
    for actual_gains, expected_gains in zip(
        model.mean_gains(pa.array(list(expected))), expected.values()
    ):
        assert actual_gains == pytest.approx(expected_gains, rel=1e-5)


def test_handles_edge_cases_and_scores_full_text(spark, model):
    rng = random.Random(2)
    rows = [
        *edge_case_rows(),
        (1, f"{prose(rng, 2000, 'bb')} {prose(rng, 6000, 'cc')}"),
        (2, "漢字"),
        (3, "́"),
    ]
    docs = make_test_dataframe(spark, rows)
    actual = collect_tuples(
        language.identify_languages(docs, model).select(
            "doc_id", "lang_pred", "score", "key"
        )
    )
    by_id = {row[0]: row[1:] for row in actual}
    assert (
        len(actual) == len(rows)
        and by_id[1][0] == "cc"
        and by_id[2] == ("aa", pytest.approx(1 / 3), "extra")
    )
    assert all(
        by_id[doc_id] == ("und", 0.0, "extra") for doc_id in (3, 9001, 9002, 9003, 9004)
    )
    filtered_df = language.filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row[2] >= 0.6 for row in actual
    )


def test_language_is_undetermined_without_training_data(spark, model):
    empty_model = language.train_language_model(
        make_test_dataframe(spark, [], LABELLED_DOCS_SCHEMA)
    )
    assert collect_tuples(
        language.identify_languages(
            make_test_dataframe(spark, [(1, "text")]), empty_model
        ).select("lang_pred")
    ) == [("und",)]
    assert (
        collect_tuples(
            language.identify_languages(make_test_dataframe(spark, []), model)
        )
        == []
    )
    assert collect_tuples(
        language.filter_by_language_score(
            make_test_dataframe(spark, [(1, "text"), (2, "42")]), empty_model
        ).select("doc_id")
    ) == [(1,)]
