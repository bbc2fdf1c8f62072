"""Corpus jobs. Each applies one operator with production settings to the tables in a data directory."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    size,
    transform,
)

from insightmill.llm import (
    collocations,
    conversations,
    decontamination,
    jaccard,
    language,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    substring_dedup,
    token_files,
)
from insightmill.llm.fingerprints import (
    SKETCH_SIZE,
    estimate_distinct_count,
    build_sketch,
    to_hex,
)
from insightmill.llm.html_text import extract_main_text
from insightmill.llm.secret_samples import generate_labelled_samples
from insightmill.llm.tables import (
    read_benchmark,
    read_conversations,
    read_documents,
    read_labels,
    read_pages,
)
from insightmill.storage.runs import job_run
from insightmill.storage.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
WEIGHT_CYCLE = (1.0, 2.0, 3.0)


def held_out() -> Column:
    """Return whether a document is in the held-out test split (25% of ids), which is never used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def corpus_page_texts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_pages(spark, data))


def corpus_quality(
    spark: SparkSession, data: str, *, sample_rows: int = quality.SAMPLE_ROWS
) -> DataFrame:
    """Score every document's quality with a neural network trained on the labelled documents that are not held out."""
    docs = read_documents(spark, data)
    model = quality.train_quality_model(
        docs, read_labels(spark, data).filter(~held_out()), sample_rows
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def corpus_secrets(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's credentials and random-looking tokens as ``kind:start:end`` spans, never as raw text.

    The counts and checksum cover only pattern matches, so they are stable across model changes.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_documents(spark, data)
    kinds = [rule.kind for rule in secret_scan.PATTERN_RULES]
    return secret_scan.scan_secrets(
        docs, secret_scan.train_randomness_model(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def corpus_fingerprints(
    spark: SparkSession, data: str, *, k: int = SKETCH_SIZE
) -> DataFrame:
    """Compute each document's bottom-``k`` fingerprint for later comparison and estimate its distinct shingle count."""
    sketches = read_documents(spark, data).select(
        "doc_id", build_sketch(col("text"), k).alias("hashes")
    )
    hashes = col("hashes")
    return sketches.select(
        "doc_id",
        to_hex(hashes).alias("fingerprint"),
        estimate_distinct_count(hashes, k).alias("shingles"),
    )


def corpus_distinct_lines(spark: SparkSession, data: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return line_dedup.drop_repeated_lines(read_documents(spark, data)).select(
        "doc_id", "text", "removed_lines"
    )


def corpus_distinct_passages(
    spark: SparkSession, data: str, *, window: int = substring_dedup.WINDOW_BYTES
) -> DataFrame:
    """Remove substrings of at least ``window`` bytes that occur earlier in the corpus.

    If a removal splits a multi-byte character, the remaining bytes become a Unicode replacement character.
    """
    deduplicated = substring_dedup.drop_repeated_substrings(
        read_documents(spark, data), window
    )
    return deduplicated.select(
        "doc_id",
        make_valid_utf8(col("kept").cast("string")).alias("text"),
        "removed_spans",
    )


def corpus_repeated_bytes(
    spark: SparkSession, data: str, *, window: int = substring_dedup.WINDOW_BYTES
) -> DataFrame:
    """Report how many bytes ``corpus_distinct_passages`` removes per document, with a checksum of those retained."""
    return substring_dedup.drop_repeated_substrings(
        read_documents(spark, data), window
    ).selectExpr(
        "doc_id",
        "length(kept) + aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def corpus_collocations(
    spark: SparkSession,
    data: str,
    *,
    top: int = collocations.TOP_PHRASES,
    longest: int = collocations.MAX_PHRASE_WORDS,
    min_count: int = collocations.MIN_COUNT,
) -> DataFrame:
    """Find the top collocations per language: frequent phrases whose parts are most strongly associated."""
    return collocations.find_collocations(
        read_documents(spark, data), top, longest, min_count
    )


def corpus_conversations(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Repair every conversation at minimum cost so that user and assistant turns alternate, and report the repairs.

    Writes the repaired ``turns`` table.
    """
    repairs = materialize(
        conversations.repair_conversations(read_conversations(spark, data))
    )
    with job_run(spark, output) as run:
        run.write_table(
            "turns", conversations.get_repaired_turns(repairs), turns=count("*")
        )
    return conversations.build_repair_report(repairs)


def corpus_languages(spark: SparkSession, data: str) -> DataFrame:
    """Predict every document's language with a model trained on the documents that are not held out."""
    docs = read_documents(spark, data)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def corpus_near_duplicates(
    spark: SparkSession,
    data: str,
    *,
    words: int = jaccard.SHINGLE_WORDS,
    percent: int = jaccard.THRESHOLD_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

    ``count_links`` adds each document's link count, which takes quadratic time in the size of a near-duplicate cluster.
    """
    return jaccard.jaccard_join(
        read_documents(spark, data), words, percent, count_links
    )


def corpus_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents that contain an exact or edited copy of a benchmark item."""
    docs = read_documents(spark, data)
    matches = decontamination.find_benchmark_matches(docs, read_benchmark(spark, data))
    return decontamination.flag_contaminated(docs, matches).select(
        "doc_id", "contaminated", "score", "item_ids"
    )


def plan_cyclic_mixture(
    docs: DataFrame, weights: Sequence[float] = WEIGHT_CYCLE, seed: int = 0
) -> DataFrame:
    """Plan a data mixture the same size as the corpus, assigning ``weights`` to the sources round-robin."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.plan_mixture(
        sizes, mixing.assign_cyclic_weights(sizes, weights), seed=seed
    )


def corpus_mixture(
    spark: SparkSession,
    data: str,
    *,
    weights: Sequence[float] = WEIGHT_CYCLE,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample so that every source meets its target word count."""
    plan = plan_cyclic_mixture(read_documents(spark, data), weights, seed)
    return plan.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer: str | None = None
) -> DataFrame:
    """Write token files for ``docs``, read them back and return each document's offset, token count and checksum."""
    tokenizer_json = Path(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")
    with job_run(docs.sparkSession, output) as run:
        token_files.write_token_files(
            docs, run.path("tokens"), tokenizer_json, EOS_TOKEN_ID
        )
    stored_tokens = token_files.read_token_files(docs.sparkSession, run.path("tokens"))
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def corpus_token_files(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize the corpus into random-access binary files and return a per-document summary of their contents.

    Writes ``tokens``. ``tokenizer`` is the path to a JSON file for the tokenizers library, and defaults to
    ``TOKENIZER_FILE`` in $TOKENIZER_DIR.
    """
    return export_tokens(read_documents(spark, data), output, tokenizer)
