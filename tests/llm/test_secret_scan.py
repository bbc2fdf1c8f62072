"""Test secret scanning against Python regex matches and on held-out tokens. All credentials are synthetic."""

import math
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from insightmill.llm import secret_scan
from insightmill.llm.secret_samples import generate_labelled_samples
from insightmill.session import create_local_dataframe
from tests.llm.corpus import make_test_dataframe, edge_case_rows, prose
from tests.support import collect_tuples

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = make_test_dataframe(
        spark, [(i, prose(rng, 20)) for i in range(500)] + edge_case_rows()
    )
    return secret_scan.train_randomness_model(generate_labelled_samples(docs))


def scan_secret_spans(spark, rows, model):
    results = collect_tuples(
        secret_scan.scan_secrets(make_test_dataframe(spark, rows), model).select(
            "text", "secrets"
        )
    )
    assert len(results) == len(rows)
    return {text: [tuple(span.values()) for span in spans] for text, spans in results}


def find_pattern_spans(text):
    matches = [
        ("assign", m)
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_pattern_spans_match_python_regex(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "secret",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "Q7XW2M",
        "0a1b2c3d" * 2,
    ]
    fragments += [" ", "\n", "é", "\U0001f600", "abc", "token=", "AKIAQ7XW2M"]
    rows = [
        (i, "".join(rng.choices(fragments, k=40))) for i in range(300)
    ] + edge_case_rows()
    rows.append((1, "\U0001f600 token=short token=long-enough " * 700))
    for text, spans in scan_secret_spans(spark, rows, model).items():
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text or ""
        )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 40
    ]
    non_secrets = """
        getElementsByClassName NullPointerException MAXIMUM_RETRY_ATTEMPTS internationalization usr/share/doc/python3
        quarterly-sales-report-2019 read_configuration_file 4000123412341234 ConcurrentModificationException
        2021-03-04_meeting_notes ---------------------- org/wiki/Markov_chain XMLHttpRequestUpload
    """.split() + [prose(rng, 3).replace(" ", "") for _ in range(100)]
    spans_by_text = scan_secret_spans(
        spark, [(0, f"é {token}.") for token in keys + non_secrets], model
    )
    assert sum(
        spans_by_text[f"é {key}."] == [("random", 2, 2 + len(key))] for key in keys
    ) >= 0.95 * len(keys)
    assert [token for token in non_secrets if spans_by_text[f"é {token}."]] == []


def reference_log_likelihood(token, samples):
    """Sum the token's smoothed log transition probabilities, giving character-class transitions 20% of the weight."""
    char_classes = string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-"
    class_by_char = {
        character: members for members in char_classes for character in members
    }
    transitions = [transition for sample in samples for transition in pairwise(sample)]
    total = 0
    for prev_char, next_char in pairwise(token):
        class_successors, char_successors = [
            b for a, b in transitions if a in class_by_char[prev_char]
        ], [b for a, b in transitions if a == prev_char]
        backoff_prob = (
            (1 + sum(b in class_by_char[next_char] for b in class_successors))
            / (len(char_classes) + len(class_successors))
            / len(class_by_char[next_char])
        )
        total += math.log(
            0.8
            * (char_successors.count(next_char) + backoff_prob)
            / (len(char_successors) + 1)
            + 0.2 * backoff_prob
        )
    return total


def test_scores_match_reference_markov_log_likelihood_ratio(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=30))
        for _ in range(60)
    ]
    identifiers = [prose(rng, 3).replace(" ", "_") for _ in range(60)]
    rows = [(key, True) for key in keys[:50]] + [
        (identifier, False) for identifier in identifiers[:50]
    ]
    trained_model = secret_scan.train_randomness_model(
        create_local_dataframe(spark, rows, "token string, is_random boolean")
    )
    held_out_df = create_local_dataframe(
        spark,
        [(token,) for token in [*keys[50:], *identifiers[50:], "a", "-Z9"]],
        "token string",
    )
    scores = dict(
        collect_tuples(
            held_out_df.select(
                "token", trained_model.log_ratio(col("token")).alias("score")
            )
        )
    )
    assert len(scores) == 22
    for token, score in scores.items():
        expected = reference_log_likelihood(
            token, keys[:50]
        ) - reference_log_likelihood(token, identifiers[:50])
        assert score == pytest.approx(expected, abs=0.0005 * len(token))


def test_token_matched_by_pattern_is_reported_once(spark, model):
    text = 'password: "Zq8xW3vK9mT2pL7rYb4N"'
    assert scan_secret_spans(spark, [(1, text)], model)[text] == [
        ("assign", 0, len(text) - 1)
    ]


def test_handles_empty_input_and_invalid_samples(spark):
    assert generate_labelled_samples(make_test_dataframe(spark, []), 10).count() == 30
    rows = [(None, True), ("abc", None), ("", False), ("é", True)]
    samples = create_local_dataframe(spark, rows, "token string, is_random boolean")
    empty_model = secret_scan.train_randomness_model(samples)
    assert (
        not any(empty_model.ratios) and scan_secret_spans(spark, [], empty_model) == {}
    )
