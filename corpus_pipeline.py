"""Turn raw documents into token files: filter by language, deduplicate, decontaminate, mix sources and tokenise.

Every stage takes the session, the previous stage's output, and the data directory. All but the last preserve every
input column, regardless of its name, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from insightmill.llm import decontamination, jaccard, jobs, language, mixing
from insightmill.llm.tables import read_benchmark, read_documents
from insightmill.storage.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match one of the corpus's labelled languages.

    Null and empty texts are dropped, and duplicate rows are kept or dropped together. If no row has a ``lang``, every
    document that contains a letter is kept.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, a text without words matches no other text, and rows with the same id and text are deduplicated.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    matches = decontamination.find_benchmark_matches(
        docs, read_benchmark(spark, sf_dir)
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, so that every source meets its target.

    A null source is treated as a separate source, a null text has no words, and duplicate rows are sampled equally often.
    """
    return mixing.apply_mixture(docs, jobs.plan_cyclic_mixture(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files and return each document's id, position, length and checksum.

    Every row is written, including duplicates. A document without text is just the end token, and null ids sort last.
    """
    return jobs.export_tokens(docs, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each result, and write token files to ``output``."""
    docs = read_documents(spark, sf_dir)
    *transform_stages, (_, export_stage) = STAGES
    for _, stage in transform_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return export_stage(spark, docs, sf_dir, output)
