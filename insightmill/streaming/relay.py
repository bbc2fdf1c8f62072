"""Chain a batch computation to a stateful streaming query through a staging directory.

A streaming query cannot sort or aggregate an individual micro-batch upstream of a stateful operator. Such jobs are
split into two queries: the first processes each batch with the full DataFrame API and stages the output, and the second
reads that output as a stream and maintains the state.
"""

from pyspark.sql import DataFrame

from insightmill.storage import files
from insightmill.streaming.feeds import Feed


class StagingStream:
    """A job's staging directory with exactly-once writes, exposed as the streaming DataFrame ``rows``.

    Each result is committed by renaming its directory; like Spark checkpoints, this requires atomic renames. Set
    ``divisible`` if results may be split across batches, so that a backlog is read under the feed's batch size limit.
    """

    def __init__(
        self, feed: Feed, name: str, schema: str, divisible: bool = False
    ) -> None:
        self._spark = feed.spark
        self._folder = f"{feed.folder}/relays/{name}"
        files.make_folder(self._spark, self._ready(""))
        rate_limit_options = (
            {"maxBytesPerTrigger": feed.live.batch_bytes}
            if divisible and feed.live
            else {}
        )
        self.rows = feed.follow(self._ready(""), schema, **rate_limit_options)

    def _ready(self, commit_id: str) -> str:
        return f"{self._folder}/ready/{commit_id}"

    def has(self, commit_id: str) -> bool:
        """Return whether a result has been committed under ``commit_id``."""
        return files.exists(self._spark, self._ready(commit_id))

    def hand_over(self, df: DataFrame, commit_id: str) -> None:
        """Write and commit ``df``, unless a previous attempt already committed the same ``commit_id``."""
        if not self.has(commit_id):
            temp_path = files.next_numbered_path(
                self._spark, f"{self._folder}/drafts", commit_id
            )
            df.write.parquet(temp_path)
            files.move(self._spark, temp_path, self._ready(commit_id))
