"""Text jobs: tokenisation, vocabulary, feature selection, document vectors and the sentiment time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from insightmill.operators.embedding import indexed_vocabulary
from insightmill.operators.text import features
from insightmill.operators.text.documents import (
    build_documents,
    with_content_tokens,
    count_words,
)
from insightmill.operators.text.lexicon import (
    WINDOW_SECONDS,
    build_lexicon,
    build_cumulative_series,
)
from insightmill.sources.text import read_posts, read_word_list, read_word_vectors
from insightmill.storage.files import literal
from insightmill.storage.runs import Run, job_run

CORPUS_PARTITION_COLUMNS = ("dataset", "label")
EMBEDDING_SIZE = 100
CONTEXT_WINDOW = 10
TRAINING_EPOCHS = 5


def read_documents(spark: SparkSession, data: str) -> DataFrame:
    """Read the labelled documents from a data directory."""
    return build_documents(read_posts(spark, data))


def read_lexicon(spark: SparkSession, data: str) -> DataFrame:
    """Read the sentiment lexicon from a data directory."""
    return build_lexicon(
        read_word_list(spark, data, "positive"), read_word_list(spark, data, "negative")
    )


def select_feature_words(
    spark: SparkSession, data: str
) -> tuple[DataFrame, dict[str, int]]:
    """Return the training set's discriminative words and its document count per label."""
    train = features.get_training_documents(read_documents(spark, data))
    label_counts = features.count_documents_by_label(train)
    return (
        features.select_discriminative_words(
            train, read_word_list(spark, data, "stop"), label_counts
        ),
        label_counts,
    )


def save_pretrained_vectors(
    spark: SparkSession, data: str, run: Run, size: int
) -> DataFrame:
    """Embed the documents with pretrained word vectors and save them as ``document_vectors``.

    Records the number of valid and malformed word vectors.
    """
    raw_vectors = read_word_vectors(spark, data)
    is_valid = features.has_valid_vector(size)
    valid_count, malformed_count = raw_vectors.agg(
        count_distinct(when(is_valid, col("word"))), count_if(~is_valid)
    ).first()
    run.note(word_vectors=valid_count, malformed_vectors=malformed_count)
    embeddings = features.compute_mean_embeddings(
        read_documents(spark, data),
        features.clean_pretrained_vectors(raw_vectors, size),
        size,
    )
    return run.write_table("document_vectors", embeddings, CORPUS_PARTITION_COLUMNS)


def save_learned_vectors(
    spark: SparkSession,
    data: str,
    run: Run,
    size: int = EMBEDDING_SIZE,
    window: int = CONTEXT_WINDOW,
    passes: int = TRAINING_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Train unsupervised document embeddings on the corpus and save them as ``document_vectors``."""
    embeddings = features.train_document_embeddings(
        read_documents(spark, data), size, window, passes, seed
    )
    float_embeddings = embeddings.selectExpr(
        *features.DOCUMENT_COLUMNS,
        "token_count",
        "cast(embedding AS array<float>) AS embedding",
    )
    return run.write_table(
        "document_vectors", float_embeddings, CORPUS_PARTITION_COLUMNS
    )


def text_tokens(spark: SparkSession, data: str, output: str | None = None) -> DataFrame:
    """Tokenise labelled posts, with and without stop words, and write ``corpora`` partitioned by dataset and label."""
    documents = with_content_tokens(
        read_documents(spark, data), read_word_list(spark, data, "stop")
    )
    with job_run(spark, output) as run:
        return run.write_table(
            "corpora", documents, CORPUS_PARTITION_COLUMNS, documents=count("*")
        )


def text_vocabulary(
    spark: SparkSession, data: str, *, min_count: int = 1, counts: str | None = None
) -> DataFrame:
    """Count the words in all posts and index them by descending frequency.

    ``counts`` is an optional path to a Parquet table of precomputed counts to index instead, with columns ``word`` and
    ``occurrences`` (and optionally ``post_count``).
    """
    if counts:
        precomputed = spark.read.schema(
            "word string, occurrences bigint, post_count bigint"
        ).parquet(literal(counts))
        word_counts = precomputed.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "post_count"))
        )
    else:
        word_counts = count_words(read_posts(spark, data))
    return indexed_vocabulary(word_counts, "word", "occurrences", min_count)


def text_feature_words(spark: SparkSession, data: str) -> DataFrame:
    """Select the words that are frequent in one class of the training set and much rarer in the other."""
    return select_feature_words(spark, data)[0]


def text_binary_vectors(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Encode each document as a binary vector over the discriminative words, and save ``vectors`` and ``words``."""
    words = features.index_vocabulary(select_feature_words(spark, data)[0]).select(
        "word", "feature"
    )
    with job_run(spark, output) as run:
        words = run.write_table("words", words, vector_size=count("*"))
        vectors = features.build_binary_vectors(read_documents(spark, data), words)
        vectors_with_size = vectors.select(
            *features.DOCUMENT_COLUMNS,
            lit(run.figures["vector_size"]).alias("vector_size"),
            "ones",
        )
        return run.write_table("vectors", vectors_with_size)


def text_pretrained_vectors(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    size: int = features.PRETRAINED_VECTOR_SIZE,
) -> DataFrame:
    """Embed each document as the mean of its pretrained word vectors, and count its in-vocabulary tokens."""
    with job_run(spark, output) as run:
        return save_pretrained_vectors(spark, data, run, size).drop(
            *CORPUS_PARTITION_COLUMNS
        )


def text_learned_vectors(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    size: int = EMBEDDING_SIZE,
    window: int = CONTEXT_WINDOW,
    passes: int = TRAINING_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Embed each document with word vectors trained on the corpus, without using labels."""
    with job_run(spark, output) as run:
        return save_learned_vectors(spark, data, run, size, window, passes, seed)


def sentiment_running_series(
    spark: SparkSession, data: str, *, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Backfill positive and negative word counts per time window from stored posts, with running totals."""
    return build_cumulative_series(
        read_posts(spark, data), read_lexicon(spark, data), seconds
    )
