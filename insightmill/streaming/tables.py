"""Parquet table sinks with exactly-once writes for streaming micro-batches.

Each batch is written to its own directory, which is committed once Spark marks it complete. A batch replayed after a
restart skips the write if it is already committed; partial output from failed attempts is never read.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from insightmill.storage import files

SNAPSHOT_INTERVAL = 32


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch."""

    spark: SparkSession
    folder: str
    schema: str

    def _finished(self, batch_ids: Sequence[int] | None = None) -> dict[int, str]:
        """Map committed batch IDs to their paths, in order, optionally restricted to ``batch_ids``."""
        patterns = (
            ["*"]
            if batch_ids is None
            else [f"{batch_id:012d}" for batch_id in batch_ids]
        )
        paths = (
            files.list_completed_folders(
                self.spark, self.folder, f"batch-{{{','.join(patterns)}}}-*"
            )
            if patterns
            else []
        )
        return {int(files.base_name(path).split("-")[1]): path for path in paths}

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(files.literal, paths))

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        path = self._finished([batch_id]).get(batch_id)
        if path is None:
            path = files.next_numbered_path(
                self.spark, self.folder, f"batch-{batch_id:012d}"
            )
            batch_df.write.parquet(path)
        else:
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        return self._read([path])

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(list(self._finished().values()))

    def last_batch(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, or the one immediately preceding batch ID ``before``."""
        return self._read(
            list(self._finished(None if before is None else [before - 1]).values())[-1:]
        )


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, updated by upserts.

    Each batch writes only its changed rows, so write cost does not grow with the table. A full snapshot is written
    every ``snapshot_every`` batches to bound the number of directories a reader has to merge.
    """

    keys: Sequence[str]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        columns = [name for name in versioned_df.columns if name != "version"]
        return (
            versioned_df.groupBy(*self.keys)
            .agg(max_by(struct(*columns), "version").alias("row"))
            .select("row.*")
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batches preceding ``before`` and keys in ``only``."""
        batch_paths = self._finished(
            None if before is None else range(before)[-self.snapshot_every :]
        )
        snapshot_id = max(
            (
                batch_id
                for batch_id in batch_paths
                if batch_id % self.snapshot_every == 0
            ),
            default=0,
        )
        paths = [
            path for batch_id, path in batch_paths.items() if batch_id >= snapshot_id
        ]
        df = self._read(paths)
        versioned_df = df.withColumn("version", col("_metadata.file_path"))
        filtered_df = (
            versioned_df
            if only is None
            else versioned_df.join(only, list(self.keys), "left_semi")
        )
        return (filtered_df if len(paths) < 2 else self._newest(filtered_df)).select(
            *df.columns
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert a batch's rows, replacing existing rows with the same key."""
        if batch_id and batch_id % self.snapshot_every == 0:
            existing_df = self.read(before=batch_id).withColumn("version", lit(0))
            batch_df = self._newest(
                batch_df.withColumn("version", lit(1)).unionByName(existing_df)
            )
        self.append(batch_df, batch_id)
