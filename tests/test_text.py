"""Test learned embeddings and sentiment models against NumPy references."""

from collections import Counter

import numpy as np
import pytest

from insightmill.functions.matrices import normalize_rows
from insightmill.plans import sentiment, text, text_sql
from insightmill.sources.text import read_word_list
from tests.brute_force import fit_logistic_regression
from tests.support import query, read_input_rows, collect_tuples


def load_corpus_labels(data_dir):
    return {row[0]: row[2:4] for row in read_input_rows(data_dir, "posts")}


def load_binary_features(data_dir):
    return {
        row[0]: np.isin(np.arange(row[3]), row[4])
        for row in collect_tuples(query(data_dir, text_sql.BINARY_VECTORS))
    }


def fit_reference_weights(features, corpus_labels):
    train_ids = [
        post_id for post_id in features if corpus_labels[post_id][0] == "train"
    ]
    return fit_logistic_regression(
        np.array([features[post_id] for post_id in train_ids]),
        [corpus_labels[post_id][1] == "pos" for post_id in train_ids],
    )


def expected_confusion_matrices(data_dir, features, bayes_sql):
    weights = fit_reference_weights(features, load_corpus_labels(data_dir))
    counts = Counter()
    predictions = collect_tuples(query(data_dir, bayes_sql))
    for post_id, actual, nb_prediction, _ in predictions:
        lr_prediction = (
            "pos" if weights[0] + weights[1:] @ features[post_id] > 0 else "neg"
        )
        counts.update(
            [actual, ("nb", actual, nb_prediction), ("lr", actual, lr_prediction)]
        )
    labels, models = ("pos", "neg"), ("nb", "lr")
    accuracies = [
        sum(counts[model, label, label] for label in labels) / len(predictions)
        for model in models
    ]
    return [
        (
            label,
            counts[label],
            *(
                counts[model, label, predicted]
                for model in models
                for predicted in labels
            ),
            *accuracies,
        )
        for label in labels
    ]


def expected_pretrained_confusion_matrices(data_dir):
    features = {
        row[0]: np.array(row[3])
        for row in collect_tuples(query(data_dir, text_sql.PRETRAINED_VECTORS))
    }
    return expected_confusion_matrices(
        data_dir, features, text_sql.GAUSSIAN_PREDICTIONS
    )


def test_learned_embeddings_cluster_documents_by_label(spark, sample):
    rows = collect_tuples(text.text_learned_vectors(spark, sample))
    tokens_by_post = {
        row[0]: row[3] for row in collect_tuples(query(sample, text_sql.TOKENS))
    }
    assert {row[0]: row[3] for row in rows} == {
        post_id: len(tokens) for post_id, tokens in tokens_by_post.items()
    }
    vectors = normalize_rows(np.array([row[4] for row in rows], np.float32))
    labels = np.array([row[2] == "pos" for row in rows])
    assert vectors.shape[1] == 100 and np.isfinite(vectors).all()
    doc_hashes = np.array([hash(tuple(tokens_by_post[row[0]])) for row in rows])
    nearest_indices = [
        np.where(doc_hashes == doc_hash, -2, vectors @ vector).argmax()
        for vector, doc_hash in zip(vectors, doc_hashes)
    ]
    assert (
        np.mean(labels[nearest_indices] == labels)
        > labels.mean() ** 2 + (1 - labels.mean()) ** 2 + 0.05
    )


def test_models_on_learned_embeddings_beat_majority_class_baseline(spark, sample):
    neg, pos = sorted(
        collect_tuples(sentiment.sentiment_doc_vector_models(spark, sample))
    )
    total = neg[1] + pos[1]
    assert all(row[1] == row[2] + row[3] == row[4] + row[5] for row in (neg, pos))
    assert pos[6:] == neg[6:] == ((pos[2] + neg[3]) / total, (pos[4] + neg[5]) / total)
    assert min(pos[6:]) > max(neg[1], pos[1]) / total
