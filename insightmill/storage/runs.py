"""Versioned job outputs: one folder per run, published atomically.

A job writes its tables to ``OUTPUT/run-N``, then commits by writing its metrics to ``report.json`` in that folder. The
latest run with a report is the current one, so a rerun replaces all of a job's tables atomically, a failed run replaces
nothing, and no job ever deletes a file that may still have readers.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from insightmill.storage import files
from insightmill.storage.scratch import new_scratch_path, write_with_metrics

REPORT_FILE_NAME = "report.json"

log = logging.getLogger(__name__)


@dataclass
class Run:
    """The output folder and reported metrics of a single job run."""

    spark: SparkSession
    folder: str
    figures: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    def note(self, **metrics: Any) -> None:
        """Add metrics to the report."""
        self.figures.update(metrics)

    def write_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: tuple[str, ...] = (),
        /,
        **metric_exprs: Column,
    ) -> DataFrame:
        """Write an optionally partitioned Parquet table, report the named aggregates as metrics and return the table."""
        table, metrics = write_with_metrics(
            rows, self.path(name), metric_exprs, partition_by
        )
        self.note(**metrics)
        return table

    def set_aside(self, name: str, rows: DataFrame) -> DataFrame:
        """Quarantine rejected rows for inspection and report their count under ``name``."""
        return self.write_table(name, rows, **{name: count("*")})

    def write_csv(
        self, name: str, rows: DataFrame, separator: str = ",", header: bool = True
    ) -> None:
        """Write delimited files. Sort order is preserved when the files are read in name order."""
        no_trim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        rows.write.csv(
            self.path(name), sep=separator, header=header, escape='"', **no_trim_options
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a Parquet table from this run."""
        return self.spark.read.parquet(files.literal(self.path(name)))


@contextmanager
def job_run(spark: SparkSession, output: str | None) -> Iterator[Run]:
    """Start a new run under ``output`` (a scratch folder if None) and publish it if the block succeeds."""
    run = Run(
        spark,
        (
            files.next_numbered_path(spark, output, "run")
            if output
            else new_scratch_path(spark)
        ),
    )
    yield run
    report = json.dumps(run.figures, indent=2, default=str)
    files.write_text(spark, run.path(REPORT_FILE_NAME), report)
    log.info("published %s\n%s", run.folder, report)


def get_latest_run(spark: SparkSession, output: str) -> Run:
    """Return the latest published run under ``output``."""
    published = files.list_completed_folders(spark, output, "run-*", REPORT_FILE_NAME)
    if not published:
        raise FileNotFoundError(f"no finished run in {output}")
    return Run(
        spark,
        published[-1],
        json.loads(files.read_text(spark, f"{published[-1]}/{REPORT_FILE_NAME}")),
    )
