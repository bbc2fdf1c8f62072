"""State update rules for tracking topic sentiment. Input values are a topic's posts, as ``post_id`` and ``score``."""

from collections.abc import Iterator

from pyspark.sql import Column, Row
from pyspark.sql.functions import aggregate, array, element_at, lit, size, struct

from insightmill.streaming.keyed_state import UpdateRule

SMOOTHING = 0.25


def smoothed_mood_rule(smoothing: float = SMOOTHING) -> UpdateRule:
    """Build a rule that tracks ``mood`` as an exponential moving average of post scores, seeded with the first score.

    Consecutive posts decay the previous mood exponentially and add a weighted sum that is independent of it. Each run
    is therefore pre-aggregated to one value, so a hot topic costs the stateful operator no more than a rare one.
    """
    if not 0 <= smoothing <= 1:
        raise ValueError("the smoothing must lie between 0 and 1")

    def aggregate_run(posts: Column) -> Column:
        weighted_sum = aggregate(
            posts["score"],
            lit(0.0),
            lambda acc, score: (1 - smoothing) * acc + smoothing * score,
        )
        first_score = posts[0]["score"].alias("first_score")
        last_post_id = element_at(posts, -1)["post_id"].alias("last_post_id")
        return array(
            struct(
                size(posts).alias("posts"),
                first_score,
                last_post_id,
                weighted_sum.alias("added"),
            )
        )

    def update_mood(runs: Iterator[dict], state: Row | None) -> tuple:
        post_count, last_post_id, mood = state or (0, None, None)
        for run in runs:
            decayed_mood = (mood if post_count else run["first_score"]) * (
                1 - smoothing
            ) ** run["posts"]
            post_count = post_count + run["posts"]
            last_post_id = run["last_post_id"]
            mood = decayed_mood + run["added"]
        return post_count, last_post_id, mood

    return UpdateRule(
        "post_count bigint, last_post_id bigint, mood double",
        update_mood,
        aggregate_run,
    )
