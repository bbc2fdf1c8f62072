"""Test count transducers and phrase mining against brute-force counts."""

import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from insightmill.llm.collocations import (
    PhraseTable,
    find_collocations,
    count_frequent_phrases,
    score_phrases,
)
from insightmill.llm.count_automata import Automaton, Grams, union
from insightmill.session import create_local_dataframe
from tests.llm.corpus import make_test_dataframe, edge_case_rows
from tests.support import assert_same_rows, collect_tuples

TEXTS_SCHEMA = "lang string, text string"
PHRASES_SCHEMA = "lang string, words array<string>, count bigint"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def grams(sequences):
    return Grams.of(pa.array(list(map(list, sequences)), pa.list_(pa.string())))


def to_sequence_counts(ngrams):
    return dict(zip(map(tuple, ngrams.sequences().to_pylist()), ngrams.counts.tolist()))


def count_prefixes(sequences):
    return Counter(
        sequence[: i + 1] for sequence in sequences for i in range(len(sequence))
    )


@pytest.mark.parametrize("seed", range(5))
def test_automaton_counts_union_and_compose_match_counters(seed):
    rng = random.Random(seed)
    shards = [
        [
            tuple(rng.choices("abcdéf"[shard:], k=rng.randint(1, 4 - shard)))
            for _ in range(10**seed // 20 + 1)
        ]
        for shard in range(3)
    ]
    all_sequences = [sequence for shard in shards for sequence in shard]
    automata = [
        Automaton.from_bytes(Automaton.from_sorted(grams(shard).sorted()).to_bytes())
        for shard in shards
    ]
    merged = union(automata)
    expected = count_prefixes(all_sequences)
    assert to_sequence_counts(automata[0].phrases()) == count_prefixes(shards[0])
    assert to_sequence_counts(merged.phrases()) == expected and to_sequence_counts(
        merged.phrases(whole_only=True)
    ) == Counter(all_sequences)
    pruned = to_sequence_counts(union(automata, floor=3).phrases())
    assert {
        phrase: count for phrase, count in expected.items() if count >= 3
    }.items() <= pruned.items()
    lookups = [tuple(rng.choices("abcéz", k=rng.randint(1, 5))) for _ in range(300)]
    assert merged.compose(grams(lookups)).tolist() == [
        expected[phrase] for phrase in lookups
    ]
    assert automata[0].compose(grams(lookups)).tolist() == [
        count_prefixes(shards[0])[phrase] for phrase in lookups
    ]


def test_common_suffixes_share_states_and_ranges_include_lower_bound():
    ngrams = grams(["axy", "bxy", "cxy", "cx"]).sorted()
    assert [len(layer.labels) for layer in Automaton.from_sorted(ngrams).layers] == [
        3,
        2,
        1,
    ]
    range_sizes = {
        range_id: len(part.counts)
        for range_id, part in ngrams.cut(["A", "ay", "b", "cx", "cxy", "cxy", "d"])
    }
    assert range_sizes == {1: 1, 3: 1, 4: 1, 6: 1}


def count_phrases(rows):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words, lang_code = tuple(re.findall(r"[^ \t]+", clause)), (
                "und" if lang is None else lang
            )
            counts[lang_code, ()] += len(words)
            counts.update(
                (lang_code, words[i : i + n])
                for n in range(1, 5)
                for i in range(len(words) - n + 1)
            )
    return counts


def rank_top_phrases(counts, min_count, top_n):
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    scored = []
    for (lang, words), count in candidates.items():
        frequent_phrases = (
            other
            for (other_lang, other), other_count in candidates.items()
            if other_lang == lang and 100 * other_count >= 80 * count
        )
        if not any(
            words != other and words == other[i : i + len(words)]
            for other in frequent_phrases
            for i in range(3)
        ):
            split_counts = [
                (counts[lang, words[:split]], counts[lang, words[split:]])
                for split in range(1, len(words))
            ]
            prefix_count, suffix_count = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            scored.append(
                (
                    lang,
                    " ".join(words),
                    count,
                    prefix_count,
                    suffix_count,
                    counts[lang, ()],
                    2_000_000 * count // (prefix_count + suffix_count),
                )
            )
    ranks = Counter()
    for lang, *row in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_n:
            yield lang, ranks[lang], *row


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    tokens = [
        *["of the"] * 12,
        "New York",
        "new york city",
        "É",
        "é",
        "a\x01",
        "a",
        "\U0001f600",
        "￿",
        "\xa0",
    ]
    tokens += [".", "x,y", "\t", "\x0b", "salt and pepper", *string.ascii_lowercase]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(60))) for _ in range(200)]
    texts += [text for _, text in edge_case_rows()] + ["la " * 3000, texts[0], texts[0]]
    return [
        (rng.choice(["aa", "aa", "aa", "the", "", "und", None]), text) for text in texts
    ]


@pytest.mark.parametrize(
    "sizing", [{}, {"range_bytes": 9000, "fan_out": 3}], ids=["one turn", "three turns"]
)
def test_phrase_counts_are_exact_regardless_of_range_partitioning(spark, rows, sizing):
    actual = collect_tuples(
        count_frequent_phrases(
            make_test_dataframe(spark, rows, TEXTS_SCHEMA), min_count=3, **sizing
        )
    )
    expected = [
        (lang, words, count)
        for (lang, words), count in count_phrases(rows).items()
        if count >= 3
    ]
    assert sorted(
        (lang, tuple(words), count) for lang, words, count in actual
    ) == sorted(expected)


def test_collocations_match_brute_force(spark, rows, as_if_large):
    expected = list(rank_top_phrases(count_phrases(rows), 4, 60))
    assert len(expected) > 120
    assert_same_rows(
        find_collocations(
            make_test_dataframe(spark, rows, TEXTS_SCHEMA), top=60, min_count=4
        ),
        expected,
    )


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    large_count = 2**62
    counts = {
        "a": large_count + 9,
        "b": 2 * large_count - 1,
        "c": large_count + 5,
        "a b": large_count + 7,
        "b c": large_count + 3,
        "a b c": large_count // 2,
    }
    phrases_df = create_local_dataframe(
        spark,
        [("aa", phrase.split(), count) for phrase, count in counts.items()],
        PHRASES_SCHEMA,
    )
    expected = [
        ("aa", "a b", large_count + 7, large_count + 9, 2 * large_count - 1, 666_666),
        ("aa", "b c", large_count + 3, 2 * large_count - 1, large_count + 5, 666_666),
        ("aa", "a b c", large_count // 2, large_count + 9, large_count + 3, 499_999),
    ]
    assert_same_rows(score_phrases(phrases_df), expected)


def test_phrase_table_handles_repeated_lookups(spark):
    table = PhraseTable.of(
        create_local_dataframe(
            spark, [("aa", ["a", "b"], 7), ("aa", ["b"], 9)], PHRASES_SCHEMA
        )
    )
    lookups = [("aa", ["b"], i) for i in range(20)] + [
        ("aa", ["a"], 20),
        ("aa", ["a", "b"], 21),
        ("bb", ["b"], 22),
    ]
    counts_df = table.with_counts(
        create_local_dataframe(
            spark, lookups, "lang string, words array<string>, at int"
        ),
        4,
    )
    assert [
        count for _, count in sorted(collect_tuples(counts_df.select("at", "count")))
    ] == [9] * 20 + [0, 7, 0]


@pytest.mark.parametrize(
    "few", [[], [(None, None), ("aa", ""), ("aa", "?!")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_collocations(spark, few):
    assert (
        collect_tuples(find_collocations(make_test_dataframe(spark, few, TEXTS_SCHEMA)))
        == []
    )
