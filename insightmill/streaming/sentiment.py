"""Streaming sentiment analysis of posts."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.types import StructType

from insightmill.operators.ordering import with_row_number
from insightmill.operators.text.documents import has_tokens, tokens
from insightmill.operators.text.lexicon import (
    SENTIMENTS,
    WINDOW_SECONDS,
    label_tokens,
    count_sentiment_totals,
    extract_sentiment_words,
    compute_topic_scores,
    count_sentiment_by_window,
    add_neutral_stop_words,
)
from insightmill.operators.text.models import (
    TIE_MARGIN,
    WordModel,
    fit_bernoulli_naive_bayes,
    predict_label,
)
from insightmill.plans.text import read_lexicon, select_feature_words
from insightmill.session import create_local_dataframe
from insightmill.sources.text import POSTS_SCHEMA, read_posts, read_word_list
from insightmill.storage.runs import get_latest_run, job_run
from insightmill.storage.scratch import materialize
from insightmill.streaming.closing import WindowSpec, count_in_watermarked_windows
from insightmill.streaming.feeds import REPLAY_BATCHES, Feed, InputSpec, Live
from insightmill.streaming.keyed_state import UpdateRule, update_by_key
from insightmill.streaming.moods import SMOOTHING, smoothed_mood_rule
from insightmill.streaming.relay import StagingStream
from insightmill.streaming.tables import AppendTable, UpsertTable

STEPS_SCHEMA = "time_step int, sentiment string, post_count bigint, words bigint, running_total bigint"
WINDOWS_SCHEMA = (
    "window_start timestamp, sentiment string, words bigint, post_count bigint"
)
PREDICTIONS_SCHEMA = "post_id bigint, predicted string, log_odds double"

log = logging.getLogger(__name__)


def text_messages(messages: DataFrame, schema: str) -> DataFrame:
    """Decode plain-text Kafka messages into posts, deriving ``post_id`` from the offset and partition."""
    posts_df = messages.selectExpr(
        "shiftleft(offset, 16) + partition AS post_id",
        "timestamp AS posted_at",
        "string(value) AS body",
    )
    return posts_df.to(StructType.fromDDL(schema))


POSTS_INPUT = InputSpec(POSTS_SCHEMA, read_posts, text_messages)
ORDERED_POSTS_INPUT = replace(POSTS_INPUT, order_by="post_id")


def _count_by_batch(feed: Feed, lexicon_df: DataFrame) -> AppendTable:
    """Append each batch's word counts and running totals to the ``steps`` table, and log the totals."""
    steps = AppendTable(feed.spark, f"{feed.folder}/steps", STEPS_SCHEMA)
    totals_by_batch: dict[int, dict[str, int]] = {-1: dict.fromkeys(SENTIMENTS, 0)}

    def append_batch_counts(posts_df: DataFrame, batch_id: int) -> None:
        previous_totals = totals_by_batch.pop(batch_id - 1, None)
        previous_totals = previous_totals or dict(
            steps.last_batch(before=batch_id)
            .select("sentiment", "running_total")
            .collect()
        )
        batch_counts = count_sentiment_totals(posts_df, lexicon_df).first()
        totals = {
            name: previous_totals[name] + batch_counts[name] for name in SENTIMENTS
        }
        rows = [
            (batch_id, name, batch_counts.post_count, batch_counts[name], totals[name])
            for name in SENTIMENTS
        ]
        steps.append(create_local_dataframe(feed.spark, rows, STEPS_SCHEMA), batch_id)
        totals_by_batch[batch_id] = totals
        log.info("totals after batch %d: %s", batch_id, totals)

    feed.run(steps=feed.rows.writeStream.foreachBatch(append_batch_counts))
    return steps


def _final_totals(steps: AppendTable) -> DataFrame:
    sentiments_df = create_local_dataframe(
        steps.spark, [(name,) for name in SENTIMENTS], "sentiment string"
    )
    return sentiments_df.join(steps.last_batch(), "sentiment", "left").fillna(
        {"running_total": 0, "time_step": -1}
    )


def stream_sentiment_totals(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    live: Live | None = None,
) -> DataFrame:
    """Count the feed's positive and negative words, recording per-batch counts and running totals in ``steps``."""
    steps = _count_by_batch(
        Feed(spark, POSTS_INPUT, data, output, live),
        materialize(read_lexicon(spark, data)),
    )
    return _final_totals(steps).selectExpr("sentiment", "running_total AS words")


def stream_sentiment_batches(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    batches: int = 10,
    live: Live | None = None,
) -> DataFrame:
    """Return per-batch positive and negative word counts, with running totals, for the sentiment chart.

    Replays preserve post order. If the feed ends before ``batches`` steps, the series is padded with zero counts.
    """
    feed = Feed(spark, ORDERED_POSTS_INPUT, data, output, live, batches)
    steps = _count_by_batch(feed, materialize(read_lexicon(spark, data)))
    padding_df = _final_totals(steps).withColumn(
        "step", explode(sequence(lit(0), lit(batches - 1)))
    )
    padding_df = padding_df.filter("step > time_step").selectExpr(
        "step", "sentiment", "0L", "0L", "running_total"
    )
    return steps.read().union(padding_df)


def stream_sentiment_windows(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    seconds: int = WINDOW_SECONDS,
    live: Live | None = None,
) -> DataFrame:
    """Count sentiment words per event-time window and upsert the counts into the ``windows`` table.

    Each batch is joined with the lexicon, which can be any size, and pre-aggregated; the state store holds two sums per
    window and sentiment. There is no watermark, so a post updates its window no matter how late it arrives.
    """
    feed = Feed(spark, POSTS_INPUT, data, output, live)
    lexicon_df = materialize(read_lexicon(spark, data))
    windows_table = UpsertTable(
        spark, f"{feed.folder}/windows", WINDOWS_SCHEMA, ["window_start", "sentiment"]
    )
    staging_stream = StagingStream(feed, "counts", WINDOWS_SCHEMA, divisible=True)

    def stage_window_counts(posts_df: DataFrame, batch_id: int) -> None:
        staging_stream.hand_over(
            count_sentiment_by_window(posts_df, lexicon_df, seconds),
            f"batch-{batch_id}",
        )

    updates_df = staging_stream.rows.groupBy(*windows_table.keys).agg(
        *(F.sum(name).alias(name) for name in ("words", "post_count"))
    )
    sink = updates_df.writeStream.outputMode("update").foreachBatch(
        windows_table.upsert
    )
    feed.run_in_stages(
        {"counts": feed.rows.writeStream.foreachBatch(stage_window_counts)},
        {"windows": sink},
    )
    return windows_table.read()


def stream_sentiment_closed_windows(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    seconds: int = WINDOW_SECONDS,
    delay: int = 60,
    batches: int = REPLAY_BATCHES,
    live: Live | None = None,
    last_run: bool = False,
) -> DataFrame:
    """Append each window's post and sentiment word counts to ``windows`` once, using a ``delay``-second watermark.

    Closed windows are evicted from state, so the job can run indefinitely; late posts are written to ``late_rows``.
    All remaining windows are closed at the end of a replay, or of a live run with ``last_run`` set.
    """
    feed = Feed(spark, ORDERED_POSTS_INPUT, data, output, live, batches)
    lexicon_df = materialize(read_lexicon(spark, data))
    windows_df, late_df = count_in_watermarked_windows(
        feed,
        WindowSpec("posted_at", "post_id", seconds, delay),
        {"post_count": col("opens")}
        | {f"{name}_words": col("sentiment") == name for name in SENTIMENTS},
        lambda posts_df: label_tokens(posts_df, lexicon_df, "posted_at"),
        ends=last_run or not live,
    )
    late_counts_df = late_df.groupBy("window_start").agg(count("*").alias("late_posts"))
    return windows_df.join(late_counts_df, "window_start", "full").fillna(0)


def stream_topic_moods(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    rule: UpdateRule | None = None,
    *,
    smoothing: float = SMOOTHING,
    batches: int = REPLAY_BATCHES,
    live: Live | None = None,
) -> DataFrame:
    """Maintain state per topic word and upsert each batch's changes into the ``topics`` table.

    A post's topics are the tokens not found in any word list, and its score is its positive minus negative token count.
    ``rule`` receives each topic's posts (``post_id``, ``score``) in order; the default computes an exponential moving
    average of the scores.
    """
    feed = Feed(spark, ORDERED_POSTS_INPUT, data, output, live, batches)
    lexicon_df = materialize(
        add_neutral_stop_words(
            read_lexicon(spark, data), read_word_list(spark, data, "stop")
        )
    )

    def extract_topic_mentions(posts_df: DataFrame) -> DataFrame:
        scored_df = with_row_number(
            materialize(compute_topic_scores(posts_df, lexicon_df)),
            "position",
            ["post_id"],
        )
        return scored_df.selectExpr(
            "explode(topics) AS key", "struct(post_id, score) AS value", "position"
        )

    key_value_schema = "key string, value struct<post_id bigint, score bigint>"
    states_df = update_by_key(
        feed,
        extract_topic_mentions,
        key_value_schema,
        rule or smoothed_mood_rule(smoothing),
        "topics",
    )
    return states_df.withColumnRenamed("key", "topic")


def stream_sentiment_words(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    live: Live | None = None,
) -> DataFrame:
    """Maintain each sentiment word's occurrence count and first and last post IDs in the ``words`` table."""
    feed = Feed(spark, POSTS_INPUT, data, output, live)
    lexicon_df = materialize(read_lexicon(spark, data))
    updates_df = (
        extract_sentiment_words(feed.rows, lexicon_df)
        .groupBy("word", "sentiment")
        .agg(
            count("*").alias("occurrences"),
            F.min("post_id").alias("first_post_id"),
            F.max("post_id").alias("last_post_id"),
        )
    )
    words_table = UpsertTable(
        spark, f"{feed.folder}/words", updates_df.schema.toDDL(), ["word"]
    )
    feed.run(
        words=updates_df.writeStream.outputMode("update").foreachBatch(
            words_table.upsert
        )
    )
    return words_table.read()


def _get_or_train_model_path(spark: SparkSession, data: str, folder: str) -> str | None:
    """Return the path of the job's model, training it on the first run, or None if a class has no training examples."""
    try:
        return get_latest_run(spark, folder).path("nb")
    except FileNotFoundError:
        feature_words_df, class_counts = select_feature_words(spark, data)
    if not all(class_counts.values()):
        return None
    with job_run(spark, folder) as run:
        fit_bernoulli_naive_bayes(materialize(feature_words_df), class_counts).save(
            run.path("nb")
        )
        return run.path("nb")


def stream_post_classification(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    model: str | None = None,
    live: Live | None = None,
) -> DataFrame:
    """Classify the feed's unlabelled posts and append the results to ``predictions``.

    Loads the word model saved at ``model`` if given. Otherwise, trains a naive Bayes model once on the stored posts and
    reuses it across restarts.
    """
    feed = Feed(spark, POSTS_INPUT, data, output, live)
    predictions_table = AppendTable(
        spark, f"{feed.folder}/predictions", PREDICTIONS_SCHEMA
    )
    if model_path := model or _get_or_train_model_path(
        spark, data, f"{feed.folder}/model"
    ):
        classifier = WordModel.load(spark, model_path)

        def classify_batch(posts_df: DataFrame, batch_id: int) -> None:
            predicted_label = predict_label(col("log_odds"), TIE_MARGIN)
            predictions_table.append(
                classifier.score(posts_df).withColumn("predicted", predicted_label),
                batch_id,
            )

        unlabelled_df = feed.rows.filter(col("label").isNull() & has_tokens()).select(
            "post_id", tokens()
        )
        feed.run(predictions=unlabelled_df.writeStream.foreachBatch(classify_batch))
    return predictions_table.read()
