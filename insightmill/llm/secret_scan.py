"""Detect credentials in text using only DataFrame operations.

Regex rules match well-known formats. Other long tokens are scored with two character-level first-order Markov models,
one for random strings and one for ordinary identifiers. A token is flagged if it is far more likely under the first.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from insightmill.llm.expressions import bind, running_sums

# Token characters, grouped into classes used to smooth transitions that have little or no training data.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_CLASS_SMOOTHING_WEIGHT = 0.2
_ASCII_SIZE = 128


@dataclass(frozen=True)
class PatternRule:
    """Flags the leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``min_length`` or more characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def accepts(self, match: Column) -> Column:
        """Return whether a match is a secret."""
        return (
            length(regexp_extract(match, self.pattern, self.group)) >= self.min_length
        )


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{12,}"),
    PatternRule("hex", "[0-9a-f]{32,}"),
)


def _encode_transitions(token: Column) -> Column:
    """Encode each pair of adjacent characters in an ASCII token as an integer."""
    char_codes = transform(split(token, ""), lambda character: F.ascii(character))
    return bind(
        char_codes,
        lambda codes: transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: codes[i] * _ASCII_SIZE + code,
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Holds the log-likelihood ratio (random vs. ordinary) of each character transition.

    A token of ``min_length`` or more characters is a secret if its total ratio is at least ``min_ratio`` and its mean
    ratio per transition is at least ``min_ratio_per_step``.
    """

    ratios: tuple[float, ...]
    min_length: int = 16
    min_ratio: float = 12.0
    min_ratio_per_step: float = 0.4
    kind: str = "random"

    @property
    def pattern(self) -> str:
        """The regex that matches candidate tokens, including any base64 padding."""
        return f"{_TOKEN_CHAR_PATTERN}{{{self.min_length},}}={{0,2}}"

    def log_ratio(self, token: Column) -> Column:
        """Return the natural log of an ASCII token's likelihood ratio, random string vs. identifier."""
        ratio_lookup = split(
            lit(",".join(f"{ratio:.4g}" for ratio in self.ratios)), ","
        ).cast("array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + ratio_lookup[transition],
        )

    def accepts(self, match: Column) -> Column:
        """Return whether a token is a secret."""
        num_transitions = length(match) - 1
        return self.log_ratio(match) >= greatest(
            lit(self.min_ratio), num_transitions * self.min_ratio_per_step
        )


def _transition_log_probs(counts: Counter) -> dict[int, float]:
    """Compute each transition's log probability, interpolating character-level and class-level frequencies."""
    log_probs = {}
    alphabet = "".join(_CHARACTER_CLASSES)
    for src_class in _CHARACTER_CLASSES:
        rows = {
            src: {dst: ord(src) * _ASCII_SIZE + ord(dst) for dst in alphabet}
            for src in src_class
        }
        class_counts = {
            dst_class: 1
            + sum(counts[row[dst]] for row in rows.values() for dst in dst_class)
            for dst_class in _CHARACTER_CLASSES
        }
        prior = {
            dst: class_counts[dst_class] / sum(class_counts.values()) / len(dst_class)
            for dst_class in _CHARACTER_CLASSES
            for dst in dst_class
        }
        for row in rows.values():
            row_total = sum(counts[transition] for transition in row.values())
            for dst, transition in row.items():
                char_prob = (counts[transition] + prior[dst]) / (row_total + 1)
                log_probs[transition] = math.log(
                    (1 - _CLASS_SMOOTHING_WEIGHT) * char_prob
                    + _CLASS_SMOOTHING_WEIGHT * prior[dst]
                )
    return log_probs


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on any number of rows with a ``token`` and an ``is_random`` label.

    Rows containing a null are ignored. Only the transition counts (fewer than 10,000) are collected to the driver.
    """
    tokens_df = samples.select(
        "is_random",
        explode(regexp_extract_all("token", lit(f"{_TOKEN_CHAR_PATTERN}{{2,}}"), 0)),
    )
    count_rows = (
        tokens_df.select("is_random", explode(_encode_transitions(col("col"))))
        .groupBy("is_random", "col")
        .count()
        .collect()
    )
    random_log_probs, ordinary_log_probs = (
        _transition_log_probs(
            Counter(
                {
                    transition: count
                    for is_random, transition, count in count_rows
                    if is_random is label
                }
            )
        )
        for label in (True, False)
    )
    return RandomnessModel(
        tuple(
            random_log_probs.get(i, 0.0) - ordinary_log_probs.get(i, 0.0)
            for i in range(_ASCII_SIZE**2)
        )
    )


def _find_rule_spans(
    text: Column, rule: PatternRule | RandomnessModel, rank: int
) -> Column:
    """Return the spans of a rule's accepted matches, deriving offsets from the lengths of all matches and gaps."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = running_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["length"])
        )

        def build_span(match: Column, end: Column) -> Column:
            fields = {
                "start": end - match["length"],
                "rank": lit(rank),
                "end": end,
                "kind": lit(rule.kind),
            }
            return when(
                match["accepted"],
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        spans = array_compact(zip_with(matches, ends, build_span))
        return when(exists(matches, lambda match: match["accepted"]), spans).otherwise(
            array()
        )

    classified_matches = transform(
        regexp_extract_all(text, lit(rule.pattern), 0),
        lambda match: struct(
            length(match).alias("length"), rule.accepts(match).alias("accepted")
        ),
    )
    return bind(classified_matches, locate_matches)


def find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    """Return all secrets in a text as structs of ``kind``, ``start`` and ``end`` (0-based code points, end exclusive).

    Spans are sorted by start, then by rule. Matches of different patterns may overlap; a span detected by the model is
    dropped if the preceding span covers it. Null or empty text has no spans.
    """
    rules = enumerate((*PATTERN_RULES, model))
    sorted_spans = sort_array(
        concat(
            *(
                _find_rule_spans(coalesce(text, lit("")), rule, rank)
                for rank, rule in rules
            )
        )
    )

    def drop_covered_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (span["kind"] != model.kind) | (
                coalesce(get(spans, index - 1)["end"], lit(0)) < span["end"]
            )

        return F.filter(spans, should_keep)

    def select_output_fields(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return transform(bind(sorted_spans, drop_covered_spans), select_output_fields)


def scan_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Add a ``secrets`` column (see ``find_secret_spans``) without a shuffle."""
    return docs.withColumn("secrets", find_secret_spans(col("text"), model))
