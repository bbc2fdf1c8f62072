"""Document features: binary bag-of-words vectors over discriminative words, and mean word embeddings."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from insightmill.functions.matrices import to_list_array
from insightmill.functions.numbers import is_finite
from insightmill.operators.embedding import learn_word_vectors
from insightmill.operators.matching import map_tiles
from insightmill.operators.ordering import with_row_number
from insightmill.session import compute_task_count
from insightmill.sources.text import LABELS
from insightmill.storage.scratch import materialize, materialize_with_metrics

DOCUMENT_COLUMNS = ["post_id", "dataset", "label"]
PRETRAINED_VECTOR_SIZE = 50
TOKENS_PER_BLOCK = 5_000_000

# A discriminative word must appear in this percentage of one label's documents, with this ratio between label counts.
MIN_DOC_PERCENT = 1
MIN_LABEL_RATIO = 2

_EMBEDDING_COLUMN_TYPES = {
    "token_count": "int",
    "known_tokens": "int",
    "embedding": "array<double>",
}


def get_training_documents(documents: DataFrame) -> DataFrame:
    """Return the documents in the training set."""
    return documents.filter(col("dataset") == "train")


def count_documents_by_label(train: DataFrame) -> dict[str, int]:
    """Count the documents for each label."""
    return (
        train.agg(*(count_if(col("label") == label).alias(label) for label in LABELS))
        .first()
        .asDict()
    )


def select_discriminative_words(
    train: DataFrame, stop_words: DataFrame, label_counts: dict[str, int]
) -> DataFrame:
    """Select words that distinguish the labels, with ``pos_docs``, ``neg_docs`` and majority label (``leaning``)."""
    doc_counts = (
        train.select("label", explode(array_distinct("tokens")).alias("word"))
        .groupBy("word")
        .agg(
            *(
                count_if(col("label") == label).alias(f"{label}_docs")
                for label in LABELS
            )
        )
    )
    pos, neg = col("pos_docs"), col("neg_docs")
    is_frequent = (pos * 100 >= max(label_counts["pos"] * MIN_DOC_PERCENT, 1)) | (
        neg * 100 >= max(label_counts["neg"] * MIN_DOC_PERCENT, 1)
    )
    discriminative_words = doc_counts.filter(
        is_frequent & (greatest(pos, neg) >= MIN_LABEL_RATIO * least(pos, neg))
    )
    return discriminative_words.join(stop_words, "word", "left_anti").withColumn(
        "leaning", when(pos > neg, "pos").otherwise("neg")
    )


def index_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Assign each word a zero-based integer ``feature`` index, in code point order."""
    return with_row_number(vocabulary, "feature", ["word"]).withColumn(
        "feature", col("feature").cast("int")
    )


def build_binary_vectors(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each document with ``ones``: the sorted feature indices (see ``index_vocabulary``) of its words."""
    document_words = documents.select(
        *DOCUMENT_COLUMNS, explode(array_distinct("tokens")).alias("word")
    )
    return (
        document_words.join(vocabulary, "word", "left")
        .groupBy(*DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list("feature")).alias("ones"))
    )


def to_sparse_vector(indices_col: str, size: int) -> Column:
    """Convert an index array to a binary ML sparse vector. Parsing JSON is the only way to avoid a Python UDF."""
    vector_struct = f"named_struct('type', 0, 'size', {size}, 'indices', {indices_col}, 'values', array_repeat(1D, size({indices_col})))"
    return from_json(
        expr(f"to_json(named_struct('v', {vector_struct}))"),
        StructType([StructField("v", VectorUDT())]),
    )["v"]


def has_valid_vector(size: int) -> Column:
    """Check whether a pretrained entry has a non-null word and a vector of the expected length."""
    return col("word").isNotNull() & array_size("vector").eqNullSafe(size)


def clean_pretrained_vectors(
    raw_vectors: DataFrame, size: int = PRETRAINED_VECTOR_SIZE
) -> DataFrame:
    """Drop invalid pretrained entries, deduplicate by word and replace non-finite vector values with zero."""
    cleaned_vector = transform(
        "vector", lambda x: when(is_finite(x), x).otherwise(lit(0).cast("float"))
    )
    return (
        raw_vectors.filter(has_valid_vector(size))
        .dropDuplicates(["word"])
        .withColumn("vector", cleaned_vector)
    )


def compute_mean_embeddings(
    documents: DataFrame, vectors: DataFrame, size: int
) -> DataFrame:
    """Compute each document's ``token_count``, ``known_tokens`` and mean ``embedding`` (zeros if no token is known).

    Documents are processed in blocks, and each block is joined to a word's vector once rather than once per
    occurrence. Frequent words therefore cause no skew, and the vectors need not be small enough to broadcast. Each task
    keeps only its block's vectors in memory and streams the documents.
    """

    def average_word_vectors(batch: pa.Table, block_vectors: pa.Table) -> pa.Table:
        tokens = batch["tokens"].combine_chunks()
        word_indices = pc.index_in(tokens.flatten(), block_vectors["word"].drop_null())
        doc_indices, word_indices = np.asarray(
            tokens.value_parent_indices().filter(word_indices.is_valid())
        ), np.asarray(word_indices.drop_null())
        matrices = [
            np.asarray(chunk.flatten()).reshape(-1, size)
            for chunk in block_vectors["vector"].chunks
        ]
        columns = (
            np.concatenate([matrix[:, dim] for matrix in matrices], dtype=float)
            for dim in range(size)
        )
        sums = np.column_stack(
            [
                np.bincount(doc_indices, column.take(word_indices), len(batch))
                for column in columns
            ]
        )
        counts = np.bincount(doc_indices, minlength=len(batch)).astype(np.int32)
        embedding_cols = [
            tokens.value_lengths(),
            counts,
            to_list_array(sums / np.maximum(counts, 1)[:, None]),
        ]
        return pa.table(
            [*batch.select(DOCUMENT_COLUMNS).columns, *embedding_cols],
            [*DOCUMENT_COLUMNS, *_EMBEDDING_COLUMN_TYPES],
        )

    documents, metrics = materialize_with_metrics(
        documents, tokens=F.sum(F.size("tokens") + size // 10)
    )
    block_count = compute_task_count(
        documents.sparkSession, metrics["tokens"] or 0, TOKENS_PER_BLOCK
    )
    block_documents = documents.withColumn(
        "block", pmod(F.hash("post_id"), block_count)
    )
    block_words = block_documents.select(
        "block", explode("tokens").alias("word")
    ).distinct()
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [
            *documents.select(DOCUMENT_COLUMNS).dtypes,
            *_EMBEDDING_COLUMN_TYPES.items(),
        ]
    )
    # A null-word placeholder ensures that a block gets a tile even if all of its words are out of vocabulary.
    placeholders = documents.sparkSession.range(block_count).selectExpr(
        "int(id) AS block"
    )
    block_vectors = block_words.join(
        vectors.select("word", "vector"), "word"
    ).unionByName(placeholders, allowMissingColumns=True)
    return map_tiles(
        block_documents.withColumn("id", col("post_id")),
        block_vectors,
        block_count,
        average_word_vectors,
        schema,
    )


def train_document_embeddings(
    documents: DataFrame, size: int, window: int, epochs: int, seed: int
) -> DataFrame:
    """Train word vectors on only these documents' tokens, then apply ``compute_mean_embeddings``."""
    documents = materialize(documents)
    sentences = documents.select(array_join("tokens", " ").alias("text"))
    vectors = learn_word_vectors(sentences, size, window, epochs, seed)
    return compute_mean_embeddings(documents, vectors, size)
