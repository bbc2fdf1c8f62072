"""Train a byte-level convolutional quality classifier on labelled documents and use it to score a corpus."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from insightmill.functions.numbers import seeded_hash
from insightmill.llm.byte_network import (
    BATCH_SIZE,
    CHUNK_BYTES,
    DRAWS,
    ByteNetwork,
    Chunks,
    fit,
)
from insightmill.llm.rows import sanitize_text
from insightmill.llm.spans import chunk_texts
from insightmill.storage.scratch import materialize_with_count

SAMPLE_ROWS = 8000
TRAINING_STEPS = 300
THRESHOLD = 0.7


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> ByteNetwork:
    """Fit the network to ``labels`` (``doc_id``, and ``quality`` 0 or 1), using the text as the only feature.

    Training uses a random sample of at most ``sample_rows`` labelled documents. Each time a document is used in a step,
    it contributes a fresh sample of chunks from its full text. Executors sample all chunks up front, so the data
    collected to the driver scales with the number of steps rather than text length. Rows with a null id or label are
    ignored, and multiple labels for one document are averaged. With no labels, every score is 0.5.
    """
    mean_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    matched = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "luck", seeded_hash(seed, "doc_id")
    )
    sampled_labels, num_docs = materialize_with_count(
        matched.orderBy("luck", "doc_id").limit(sample_rows)
    )
    views_per_doc = math.ceil(steps * BATCH_SIZE / max(num_docs, 1))

    @arrow_udf("binary")
    def sample_views(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        views = []
        for batch in chunk_texts(texts):
            chunks, rngs = Chunks(texts[batch]), map(
                np.random.default_rng, seeds[batch].to_numpy().view(np.uint64)
            )
            views += [
                chunks.draw(text_index, views_per_doc, rng).tobytes()
                for text_index, rng in enumerate(rngs)
            ]
        return pa.array(views, pa.binary())

    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality", "luck")
        .agg(F.min(sanitize_text()).alias("text"))
        .select("doc_id", "quality", sample_views("text", "luck").alias("views"))
        .toArrow()
        .sort_by("doc_id")
    )
    views = np.frombuffer(b"".join(sample["views"].to_pylist()), np.uint8).reshape(
        -1, DRAWS, CHUNK_BYTES
    )
    return fit(
        views, np.repeat(sample["quality"].to_numpy(), views_per_doc), steps, seed
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 when ``score >= threshold``.

    The score depends only on the text. A null or empty text is scored as a single chunk of padding.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [network.probabilities(texts[batch]) for batch in chunk_texts(texts)]
            )
        )

    scored = docs.withColumn("score", predict_proba(sanitize_text()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
