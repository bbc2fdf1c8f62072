"""Streaming jobs that incrementally update the recommenders' input tables."""

from pyspark.sql import DataFrame, SparkSession

from insightmill.operators.movies.ratings import (
    PAIR,
    checked_ratings,
    latest_ratings,
    rejected,
)
from insightmill.operators.music.plays import listener_totals
from insightmill.sources.movies import RATINGS, read_ratings
from insightmill.sources.music import PLAYS, read_plays
from insightmill.streaming.feeds import Feed, InputSpec, Live
from insightmill.streaming.tables import UpsertTable

PLAYS_INPUT = InputSpec(PLAYS, read_plays)
RATINGS_INPUT = InputSpec(RATINGS, read_ratings)


def stream_listener_totals(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    live: Live | None = None,
) -> DataFrame:
    """Maintain each user's total and mean play counts in ``totals``, upserting only the users changed by each batch."""
    feed = Feed(spark, PLAYS_INPUT, data, output, live)
    updates_df = listener_totals(feed.rows)
    totals_table = UpsertTable(
        spark, f"{feed.folder}/totals", updates_df.schema.toDDL(), ["user_id"]
    )
    feed.run(
        totals=updates_df.writeStream.outputMode("update").foreachBatch(
            totals_table.upsert
        )
    )
    return totals_table.read()


def stream_rating_upsert(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    live: Live | None = None,
) -> DataFrame:
    """Upsert the latest training ratings into ``current_ratings``, regardless of arrival order.

    Invalid records are written to ``invalid_ratings``.
    """
    feed = Feed(spark, RATINGS_INPUT, data, output, live)
    checked_df = checked_ratings(feed.rows.filter("dataset = 'train'"))
    updates_df = latest_ratings(checked_df)
    ratings_table = UpsertTable(
        spark, f"{feed.folder}/current_ratings", updates_df.schema.toDDL(), PAIR
    )
    feed.run(
        current=updates_df.writeStream.outputMode("update").foreachBatch(
            ratings_table.upsert
        ),
        invalid=rejected(checked_df)
        .writeStream.format("parquet")
        .option("path", f"{feed.folder}/invalid_ratings"),
    )
    return ratings_table.read()
