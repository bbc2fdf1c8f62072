"""Tokenisation, stop word removal and word counts for posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lower,
    posexplode,
    transform,
)

from insightmill.functions.strings import has_word, words
from insightmill.operators.joins import join_aggregate
from insightmill.sources.text import DATASETS, LABELS

MIN_TOKEN_LENGTH = 3

# Stop word lists up to this size are inlined in the query plan; longer lists are joined.
MAX_INLINE_STOP_WORDS = 2000


def tokens() -> Column:
    """Split ``body`` into lowercase tokens of at least three code points, preserving their order."""
    return transform(words("body", MIN_TOKEN_LENGTH), lower).alias("tokens")


def has_tokens() -> Column:
    """Check whether ``body`` contains at least one token."""
    return has_word("body", MIN_TOKEN_LENGTH)


def is_labelled() -> Column:
    """Check whether a post has a recognised ``dataset`` and ``label``."""
    return col("dataset").isin(*DATASETS) & col("label").isin(*LABELS)


def build_documents(posts: DataFrame) -> DataFrame:
    """Return ``post_id``, ``dataset``, ``label`` and ``tokens`` for labelled posts with at least one token."""
    return posts.filter(is_labelled() & has_tokens()).select(
        "post_id", "dataset", "label", tokens()
    )


def with_content_tokens(
    documents: DataFrame,
    stop_words: DataFrame,
    inline_limit: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Add ``content_tokens``: each document's tokens, in order, excluding any ``word`` in ``stop_words``."""
    inline_stop_words = [row.word for row in stop_words.take(inline_limit + 1)]
    if len(inline_stop_words) <= inline_limit:
        return documents.withColumn(
            "content_tokens",
            F.filter("tokens", lambda token: ~token.isin(inline_stop_words)),
        )
    matched_stop_words = join_aggregate(
        documents.select("post_id", explode(array_distinct("tokens")).alias("word")),
        stop_words,
        "word",
    )
    joined = documents.join(
        matched_stop_words.groupBy("post_id").agg(collect_list("word").alias("stops")),
        "post_id",
        "left",
    )
    content_tokens = F.filter(
        "tokens", lambda token: ~array_contains(coalesce("stops", array()), token)
    )
    return joined.select(*documents.columns, content_tokens.alias("content_tokens"))


def count_words(posts: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``post_count`` per ``word``. Both are sums, partially aggregated before the shuffle."""
    token_arrays = posts.select(tokens()).select(
        posexplode(array("tokens", array_distinct("tokens")))
    )
    return (
        token_arrays.select("pos", explode("col").alias("word"))
        .groupBy("word")
        .agg(
            count_if(col("pos") == 0).alias("occurrences"),
            count_if(col("pos") == 1).alias("post_count"),
        )
    )
