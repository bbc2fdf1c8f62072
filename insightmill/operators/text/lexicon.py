"""Lexicon-based sentiment analysis that counts matches against positive and negative word lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    pmod,
    posexplode_outer,
    split,
    timestamp_micros,
    unix_micros,
    when,
)

from insightmill.operators.ordering import with_running_totals

SENTIMENTS = ("positive", "negative")
WINDOW_SECONDS = 10


def build_lexicon(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """Return one row per ``word`` with its ``sentiment``; a word in both lists is positive."""
    labelled_words = positive.selectExpr("word", "true AS good").unionByName(
        negative.selectExpr("word", "false AS good")
    )
    return labelled_words.groupBy("word").agg(
        when(bool_or("good"), "positive").otherwise("negative").alias("sentiment")
    )


def extract_sentiment_words(
    posts: DataFrame, lexicon: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each space-separated token of ``body`` to the lexicon by exact match. Also supports streaming input."""
    tokens = posts.select(
        "post_id", "posted_at", explode_outer(split("body", " ")).alias("word")
    )
    return tokens.join(lexicon, "word", how)


def label_tokens(
    posts: DataFrame, lexicon: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return each token as ``word`` with its ``sentiment``, if any. ``opens`` flags the first row of each post."""
    tokens = posts.select(
        *passthrough_cols, posexplode_outer(split("body", " ")).alias("place", "word")
    )
    return tokens.join(lexicon, "word", "left").withColumn(
        "opens", expr("place = 0 OR place IS NULL")
    )


def add_neutral_stop_words(lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add stop words that are not already in the lexicon, with the sentiment ``neutral``."""
    return lexicon.join(stop_words, "word", "full").fillna("neutral", ["sentiment"])


def compute_topic_scores(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each post's ``score`` (positive minus negative tokens) and ``topics`` (tokens not in ``lexicon``)."""
    positive_count, negative_count = (
        count_if(col("sentiment") == sentiment) for sentiment in SENTIMENTS
    )
    topics = collect_set(
        when(col("sentiment").isNull() & (col("word") != ""), col("word"))
    )
    tokens = label_tokens(posts, lexicon, "post_id")
    return tokens.groupBy("post_id").agg(
        (positive_count - negative_count).alias("score"), topics.alias("topics")
    )


def count_sentiment_totals(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row with the ``post_count`` and the ``positive`` and ``negative`` word counts."""
    counts = (
        count_if(col("sentiment") == sentiment).alias(sentiment)
        for sentiment in SENTIMENTS
    )
    return label_tokens(posts, lexicon).agg(
        count_if("opens").alias("post_count"), *counts
    )


def _window_start(window_seconds: int) -> Column:
    micros = unix_micros("posted_at")
    return timestamp_micros(micros - pmod(micros, window_seconds * 1_000_000)).alias(
        "window_start"
    )


def count_sentiment_by_window(
    posts: DataFrame, lexicon: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count matched ``words`` and the posts containing them (``post_count``) per event-time window and sentiment.

    The counts are additive across posts, so a stream can be aggregated batch by batch.
    """
    matches = extract_sentiment_words(posts.filter("posted_at IS NOT NULL"), lexicon)
    counts_per_post = matches.groupBy(
        _window_start(window_seconds), "sentiment", "post_id"
    ).count()
    return counts_per_post.groupBy("window_start", "sentiment").agg(
        F.sum("count").alias("words"), count("*").alias("post_count")
    )


def build_cumulative_series(
    posts: DataFrame, lexicon: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the ``time_step``, word counts by sentiment and running totals for each window that contains a post."""
    tokens = extract_sentiment_words(
        posts.filter("posted_at IS NOT NULL"), lexicon, "left"
    )
    counts = [
        count_if(col("sentiment") == sentiment).alias(f"{sentiment}_words")
        for sentiment in SENTIMENTS
    ]
    window_counts = tokens.groupBy(_window_start(window_seconds)).agg(
        *counts, lit(1).alias("one")
    )
    total_cols = {
        f"{sentiment}_total": f"{sentiment}_words" for sentiment in SENTIMENTS
    }
    series = with_running_totals(
        window_counts, total_cols | {"windows": "one"}, ["window_start"]
    )
    return series.selectExpr(
        "window_start", "windows - 1 AS time_step", *total_cols.values(), *total_cols
    )
