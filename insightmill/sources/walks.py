"""On-disk random walk corpus with resumable writes.

Each walk is a line of space-separated vertices in gzipped text files under ``corpus-FINGERPRINT/walk-N/attempt-M``. The
fingerprint is a hash of the graph and the walk settings, so files generated from different inputs are never mixed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    count,
    lit,
    regexp_extract,
    size,
    split,
    xxhash64,
)

from insightmill.operators.graph.walks import WalkSampler
from insightmill.session import run_concurrently
from insightmill.sources.lines import read_lines
from insightmill.storage import files
from insightmill.storage.scratch import scratch_scope, shuffles_freed

MAX_CONCURRENT_WALK_NUMBERS = 3

_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_walks(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the walks in the given attempt folders as ``walk_no`` and ``path``."""
    walk_no = regexp_extract("_metadata.file_path", r".*/walk-(\d+)/", 1).cast("int")
    return read_lines(spark, *folders).select(
        walk_no.alias("walk_no"), split("value", r"\s+").alias("path")
    )


def _fingerprint(sampler: WalkSampler) -> str:
    settings = lit(f"{sampler.length} {sampler.restart} {sampler.seed}")
    return sampler.graph.pairs.agg(
        F.hex(xxhash64(settings, bit_xor(xxhash64("src", "dst"))))
    ).first()[0]


def _find_complete_attempts(
    sampler: WalkSampler, walk_folders: list[str]
) -> dict[int, str]:
    """Return each walk number's latest successful attempt, if it still has the expected walk and visit counts."""
    spark = sampler.vertices.sparkSession
    attempts = (
        files.list_completed_folders(spark, walk_folder, "attempt-*")
        for walk_folder in walk_folders
    )
    latest_attempts = {
        walk_no: folders[-1] for walk_no, folders in enumerate(attempts) if folders
    }
    if not latest_attempts:
        return {}
    walk_stats = (
        read_walks(spark, list(latest_attempts.values()))
        .groupBy("walk_no")
        .agg(count("*"), F.sum(size("path")))
    )
    expected = [sampler.walks_per_number, sampler.visits_per_number]
    return {
        walk_no: latest_attempts[walk_no]
        for walk_no, *counts in walk_stats.collect()
        if counts == expected
    }


def write_walks(
    sampler: WalkSampler, num_walks: int, folder: str, rebuild: bool = False
) -> list[str]:
    """Write missing or incomplete walk numbers (all of them if ``rebuild``) and return the corpus's attempt folders."""
    spark = sampler.vertices.sparkSession
    corpus_folder = f"{folder}/corpus-{_fingerprint(sampler)}"
    walk_folders = [f"{corpus_folder}/walk-{walk_no}" for walk_no in range(num_walks)]
    attempt_folders = {} if rebuild else _find_complete_attempts(sampler, walk_folders)

    def write_attempts(walk_numbers: list[int]) -> None:
        for walk_no in walk_numbers:
            attempt_folders[walk_no] = files.next_numbered_path(
                spark, walk_folders[walk_no], "attempt"
            )
            with shuffles_freed(spark), scratch_scope():
                sampler.walks([walk_no], as_text=True).select("path").write.options(
                    **_COMPRESSION
                ).text(attempt_folders[walk_no])

    missing = [
        walk_no for walk_no in range(num_walks) if walk_no not in attempt_folders
    ]
    # The joins for one walk number already saturate all cores; running several at once would only multiply disk usage.
    concurrency = 1 if sampler.by_joins else MAX_CONCURRENT_WALK_NUMBERS
    run_concurrently(
        spark,
        *(partial(write_attempts, missing[i::concurrency]) for i in range(concurrency)),
    )
    return [attempt_folders[walk_no] for walk_no in range(num_walks)]
