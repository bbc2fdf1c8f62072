"""Bucketed storage for a graph's arcs, so that repeated joins during a traversal do not reshuffle them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, pmod, xxhash64

from insightmill.session import compute_task_count
from insightmill.storage.scratch import (
    materialize_bucketed,
    materialize_with_metrics,
    release,
)

ARCS_PER_BUCKET = 2_000_000
ARCS_PER_SPLIT = 100_000


class ArcTable:
    """A table of arcs (``src``, ``dst``) bucketed by source vertex. ``size`` is the number of arcs.

    Spark cannot split a skewed bucket, so the arcs of high-degree vertices (hubs) are salted across buckets.
    """

    def __init__(self, arcs: DataFrame, arcs_per_split: int = ARCS_PER_SPLIT) -> None:
        degrees = (
            arcs.groupBy("src")
            .count()
            .withColumn("pieces", ceil(col("count") / arcs_per_split))
        )
        self._degrees, metrics = materialize_with_metrics(
            degrees, arcs=F.sum("count"), pieces=F.max("pieces")
        )
        self.size = metrics["arcs"] or 0
        self._has_hubs = (metrics["pieces"] or 0) > 1
        salted = (
            self._with_pieces(arcs)
            .withColumn("piece", pmod(xxhash64("dst"), "pieces"))
            .drop("pieces")
        )
        num_buckets = compute_task_count(arcs.sparkSession, self.size, ARCS_PER_BUCKET)
        self._stored = materialize_bucketed(salted, ["src", "piece"], num_buckets)

    @property
    def arcs(self) -> DataFrame:
        """The original arcs, without the salt column."""
        return self._stored.drop("piece")

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        if not self._has_hubs:
            return df.withColumn("pieces", lit(1).cast("long"))
        hubs = self._degrees.filter("pieces > 1").select("src", "pieces")
        return df.join(hubs, "src", "left").fillna(1, ["pieces"])

    def follow(self, frontier: DataFrame) -> DataFrame:
        """Join each ``frontier`` row to its outgoing arcs, renaming ``id`` to ``src`` and adding ``dst``."""
        sources = self._with_pieces(frontier.withColumnRenamed("id", "src"))
        replicated = sources.withColumn(
            "piece", expr("explode(sequence(0L, pieces - 1))")
        ).drop("pieces")
        return self._stored.join(replicated, ["src", "piece"]).drop("piece")

    def release(self) -> None:
        """Release the materialized tables."""
        release(self._stored, self._degrees)
