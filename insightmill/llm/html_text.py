"""Main text extraction from web pages, using per-host wrapper induction.

Each host's pages are hash-partitioned into bounded-size buckets (cohorts), so even a very large host is distributed
across the cluster. A host with a single cohort induces its wrapper within that cohort. For a larger host, partial
wrappers are induced map-side and combined by tree aggregation, and the merged wrapper is applied to all of the host's
cohorts. Each page is shuffled only once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from insightmill.llm.page_trees import Node, parse_page
from insightmill.llm.rows import sanitize_text
from insightmill.llm.spans import run_starts
from insightmill.llm.wrappers import Wrapper
from insightmill.operators.joins import realias_columns
from insightmill.storage.scratch import materialize, materialize_with_metrics

COHORT_PAGES = 64
COHORT_BYTES = 16 << 20
FAN_IN = 64

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_SUMMARY_SCHEMA = "host string, cohort bigint, summary string"


def _parse_cohort(cohort: pa.Table) -> tuple[pa.Table, list[Node]]:
    cohort = cohort.sort_by([("page_id", "ascending"), ("html", "ascending")])
    return cohort, [parse_page(html.as_py()) for html in cohort["html"]]


def _build_summary_row(rows: pa.Table, wrapper: Wrapper) -> pa.Table:
    return (
        rows.select(["host", "cohort"])
        .slice(0, 1)
        .append_column("summary", [[wrapper.summary()]])
    )


def _induce_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a wrapper summary for each bounded-size chunk of consecutive pages from the same host."""
    for batch in batches:
        hosts = batch["host"].dictionary_encode().indices.to_numpy()
        sizes = pc.binary_length(batch["html"]).to_numpy()
        starts = run_starts(
            hosts,
            np.arange(len(batch)) // COHORT_PAGES,
            np.cumsum(sizes) // COHORT_BYTES,
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            chunk = pa.Table.from_batches([batch[start:stop]])
            yield from _build_summary_row(
                chunk, Wrapper(_parse_cohort(chunk)[1])
            ).to_batches()


def _merge_summaries(summaries: pa.Table) -> pa.Table:
    return _build_summary_row(
        summaries, Wrapper(summaries=sorted(summaries["summary"].to_pylist()))
    )


def _build_host_wrappers(pages: DataFrame, max_cohorts: int, fan_in: int) -> DataFrame:
    """Return a materialized DataFrame with one wrapper ``summary`` per ``host``."""
    summaries = pages.sortWithinPartitions("host", "page_id", "url").mapInArrow(
        _induce_wrappers, _SUMMARY_SCHEMA
    )
    while max_cohorts > 1:
        rebucketed = summaries.withColumn("cohort", expr(f"cohort div {fan_in}"))
        max_cohorts = -(-max_cohorts // fan_in)
        summaries = rebucketed.groupBy("host", "cohort").applyInArrow(
            _merge_summaries, _SUMMARY_SCHEMA
        )
    return materialize(summaries.drop("cohort"))


def _extract_cohort(cohort: pa.Table, merged: pa.Table) -> pa.Table:
    cohort, pages = _parse_cohort(cohort)
    if len(merged):
        texts = map(Wrapper(summaries=merged["summary"].to_pylist()).main_text, pages)
    elif cohort["host"][0].as_py():
        texts = map(Wrapper(pages).main_text, pages)
    else:
        texts = (Wrapper([page]).main_text(page) for page in pages)
    return cohort.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def extract_main_text(
    pages: DataFrame, cohort_pages: int = COHORT_PAGES, fan_in: int = FAN_IN
) -> DataFrame:
    """Extract the article from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Boilerplate (menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments) is
    removed if it is marked up as such, is constant across the host's pages, or lies outside the template slots that
    hold the article. Text blocks, which also end at ``<br>``, are joined with newlines, with character references
    decoded and whitespace collapsed.

    Null or empty HTML yields an empty text. A page with no host, or the only page of its host, is extracted using only
    its own markup. Duplicate rows each produce an output row, and duplicate pages do not cause their article to be
    treated as part of the template.
    """
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    host_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").alias("html"),
        host.alias("host"),
    )
    num_cohorts = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / COHORT_BYTES
    )
    large_hosts = (
        host_pages.groupBy("host")
        .agg(ceil(num_cohorts).alias("cohorts"))
        .filter("cohorts > 1")
    )
    large_hosts, metrics = materialize_with_metrics(
        large_hosts, cohorts=F.max("cohorts")
    )
    cohort = pmod(xxhash64("page_id", "url", "html"), coalesce("cohorts", lit(1)))
    bucketed = host_pages.join(large_hosts, "host", "left").withColumn("cohort", cohort)
    wrappers = _build_host_wrappers(
        bucketed.filter("cohorts > 1 AND host != ''"), metrics["cohorts"] or 1, fan_in
    )
    replicas = wrappers.join(large_hosts, "host").selectExpr(
        "host", "explode(sequence(0L, cohorts - 1)) AS cohort", "summary"
    )
    cogrouped = (
        realias_columns(bucketed)
        .groupBy("host", "cohort")
        .cogroup(realias_columns(replicas).groupBy("host", "cohort"))
    )
    texts = cogrouped.applyInArrow(
        _extract_cohort, "page_id bigint, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))
