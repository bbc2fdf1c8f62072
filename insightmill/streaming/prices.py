"""Streaming scoring of price windows."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession

from insightmill.operators.prices.blend import ESTIMATE_COLUMNS
from insightmill.operators.prices.kernel import BlockedHistory
from insightmill.operators.prices.windows import normalize_windows
from insightmill.sources.prices import SPANS, WINDOWS_SCHEMA, read_windows
from insightmill.streaming.feeds import Feed, InputSpec, Live
from insightmill.streaming.keyed_state import UpdateRule, update_by_key

TEST_WINDOWS_INPUT = InputSpec(
    WINDOWS_SCHEMA,
    lambda spark, data: read_windows(spark, data).filter("dataset = 'test'"),
)


def _merge_span_estimates(arrived: Iterator[dict], sample: Row | None) -> tuple:
    estimates_by_span = dict(zip(SPANS, sample or ())) | {
        window["span"]: window["estimate"] for window in arrived
    }
    return tuple(map(estimates_by_span.get, SPANS))


SPAN_ESTIMATES_RULE = UpdateRule(
    ", ".join(f"{name} double" for name in ESTIMATE_COLUMNS),
    _merge_span_estimates,
    is_final=lambda sample: None not in tuple(sample),
)


def stream_price_estimates(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    live: Live | None = None,
) -> DataFrame:
    """Score incoming test windows against the stored history and append completed samples to ``samples``.

    An incomplete sample stays in the state store until it has an estimate for every span, and is then evicted.
    """
    history = BlockedHistory(
        normalize_windows(read_windows(spark, data).filter("dataset = 'train1'"))
    )

    def score_windows(windows_df: DataFrame) -> DataFrame:
        estimates_df = history.estimates(
            normalize_windows(windows_df.filter("dataset = 'test'"))
        ).filter("estimate IS NOT NULL")
        return estimates_df.selectExpr(
            "sample_id AS key", "struct(span, estimate) AS value", "span AS position"
        )

    feed = Feed(spark, TEST_WINDOWS_INPUT, data, output, live)
    key_value_schema = "key bigint, value struct<span int, estimate double>"
    return update_by_key(
        feed, score_windows, key_value_schema, SPAN_ESTIMATES_RULE, "samples"
    ).withColumnRenamed("key", "sample_id")
