"""Sentiment classification jobs: naive Bayes (``nb``) and logistic regression (``lr``) in three feature modes.

Models are fitted on the training set only. A job returns an empty result unless that set contains both labels.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from insightmill.operators.evaluation import (
    binary_outcomes,
    compare_classifiers,
    comparison_schema,
)
from insightmill.operators.text import features, models
from insightmill.operators.text.documents import has_tokens, is_labelled
from insightmill.operators.text.models import (
    TIE_MARGIN,
    VectorModel,
    WordModel,
    predict_label,
)
from insightmill.plans.text import (
    CORPUS_PARTITION_COLUMNS,
    read_documents,
    save_learned_vectors,
    save_pretrained_vectors,
    select_feature_words,
)
from insightmill.session import run_concurrently, create_local_dataframe
from insightmill.sources.text import LABELS, read_posts, read_word_vectors
from insightmill.storage.runs import Run, get_latest_run, job_run
from insightmill.storage.scratch import materialize, new_scratch_path

MODELS = ("nb", "lr")
# Maps each feature mode to the abbreviation used in reports.
FEATURE_MODES = {"words": "nlp", "learned": "d2v", "pretrained": "w2v"}
PREDICTIONS_SCHEMA = "post_id bigint, actual string, predicted string, log_odds double"


def _select_test_documents(documents: DataFrame, *columns: str) -> DataFrame:
    return documents.filter("dataset = 'test'").selectExpr(
        "post_id", "label AS actual", *columns
    )


def _train_on_words(spark: SparkSession, data: str, run: Run) -> bool:
    words, label_counts = select_feature_words(spark, data)
    if not all(label_counts.values()):
        return False
    words = run.write_table(
        "words", features.index_vocabulary(words), features=count("*")
    )

    def fit_logistic() -> None:
        vectors = features.build_binary_vectors(read_documents(spark, data), words)
        train = features.get_training_documents(
            run.write_table("document_vectors", vectors, CORPUS_PARTITION_COLUMNS)
        )
        models.fit_word_logistic(
            train, words, run.figures["features"], sum(label_counts.values())
        ).save(run.path("lr"))

    run_concurrently(
        spark,
        lambda: models.fit_bernoulli_naive_bayes(words, label_counts).save(
            run.path("nb")
        ),
        fit_logistic,
    )
    return True


def _train_on_vectors(vectors: DataFrame, run: Run) -> bool:
    train = features.get_training_documents(vectors)
    label_counts = features.count_documents_by_label(train)
    if not all(label_counts.values()):
        return False
    nb_model, lr_model = run_concurrently(
        run.spark,
        lambda: models.fit_gaussian_naive_bayes(train),
        lambda: models.fit_vector_logistic(train, sum(label_counts.values())),
    )
    (nb_model or models.build_prior_model(label_counts, len(lr_model.slopes))).save(
        run.spark, run.path("nb.json")
    )
    lr_model.save(run.spark, run.path("lr.json"))
    return True


def _load_indexed_word_model(run: Run, name: str) -> WordModel:
    """Load a word model and key its weights by feature index instead of word, to match the saved vectors."""
    model = WordModel.load(run.spark, run.path(name))
    weights = model.weights.select("word", "weight").join(
        run.read_table("words"), "word"
    )
    return WordModel(weights.selectExpr("feature AS word", "weight"), model.intercept)


def _evaluate(run: Run) -> DataFrame:
    """Compute both models' confusion matrices on the test set, using only the run's saved artifacts."""
    spark = run.spark
    if not run.figures["trained"]:
        return create_local_dataframe(spark, [], comparison_schema(MODELS, LABELS))
    if run.figures["mode"] == "words":
        test = _select_test_documents(
            run.read_table("document_vectors"), "ones AS tokens"
        )
        nb_scores, lr_scores = (
            _load_indexed_word_model(run, name).score(test, name) for name in MODELS
        )
        predictions = nb_scores.join(lr_scores.drop("actual"), "post_id")
        predictions = predictions.withColumns(
            {name: predict_label(col(name), TIE_MARGIN) for name in MODELS}
        )
    else:
        loaded_models = {
            name: VectorModel.load(spark, run.path(f"{name}.json")) for name in MODELS
        }
        test = _select_test_documents(run.read_table("document_vectors"), "embedding")
        predictions = test.withColumns(
            {
                name: predict_label(model.log_odds())
                for name, model in loaded_models.items()
            }
        )
    return compare_classifiers(predictions, MODELS, LABELS)


def sentiment_models(
    spark: SparkSession, data: str, output: str | None = None, *, mode: str = "words"
) -> DataFrame:
    """Train both models in one feature mode (words, learned or pretrained) and compare them on the test set.

    Saves the models, writes ``document_vectors`` partitioned by dataset and label, and quarantines ``empty_documents``.
    """
    if mode not in FEATURE_MODES:
        raise ValueError(
            f"unknown feature mode {mode!r}; choose from {', '.join(FEATURE_MODES)}"
        )
    with job_run(spark, output) as run:
        run.set_aside(
            "empty_documents",
            read_posts(spark, data).filter(is_labelled() & ~has_tokens()),
        )
        if mode == "words":
            trained = _train_on_words(spark, data, run)
        elif mode == "learned":
            trained = _train_on_vectors(save_learned_vectors(spark, data, run), run)
        else:
            trained = _train_on_vectors(
                save_pretrained_vectors(
                    spark, data, run, features.PRETRAINED_VECTOR_SIZE
                ),
                run,
            )
        run.note(mode=mode, trained=trained)
        confusion_matrices = _evaluate(run)
        run.note(
            confusion_matrices=[row.asDict() for row in confusion_matrices.collect()]
        )
        return confusion_matrices


def sentiment_word_models(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compare Bernoulli naive Bayes and logistic regression on the presence of discriminative words."""
    return sentiment_models(spark, data, output, mode="words")


def sentiment_doc_vector_models(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compare Gaussian naive Bayes and logistic regression on document vectors learned from the corpus."""
    return sentiment_models(spark, data, output, mode="learned")


def sentiment_pretrained_models(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compare Gaussian naive Bayes and logistic regression on the mean of pretrained word vectors."""
    return sentiment_models(spark, data, output, mode="pretrained")


def sentiment_evaluation(
    spark: SparkSession, data: str, *, mode: str = "words"
) -> DataFrame:
    """Evaluate one mode's saved models on its saved test vectors, without reading the source text or retraining.

    ``data`` is the output directory of ``sentiment_saved_models``.
    """
    run = get_latest_run(spark, f"{data}/{mode}")
    outcomes = binary_outcomes(_evaluate(run), MODELS, "pos", "neg").filter(
        lit(run.figures["trained"])
    )
    return outcomes.select(lit(FEATURE_MODES[mode]).alias("mode"), "*")


def sentiment_saved_models(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Save each feature mode's vectors and models in a subdirectory named after it, then reload and evaluate them."""
    output_dir = output or new_scratch_path(spark)

    def save_and_evaluate(mode: str) -> DataFrame:
        sentiment_models(spark, data, f"{output_dir}/{mode}", mode=mode)
        return sentiment_evaluation(spark, output_dir, mode=mode)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(save_and_evaluate, mode) for mode in FEATURE_MODES)
        ),
    )


def text_bernoulli_predictions(spark: SparkSession, data: str) -> DataFrame:
    """Predict each test document's label and ``pos`` log-odds with naive Bayes on the discriminative words."""
    words, label_counts = select_feature_words(spark, data)
    if not all(label_counts.values()):
        return create_local_dataframe(spark, [], PREDICTIONS_SCHEMA)
    scores = models.fit_bernoulli_naive_bayes(materialize(words), label_counts).score(
        _select_test_documents(read_documents(spark, data), "tokens")
    )
    return scores.select(
        "post_id",
        "actual",
        predict_label(col("log_odds"), TIE_MARGIN).alias("predicted"),
        "log_odds",
    )


def text_gaussian_predictions(
    spark: SparkSession, data: str, *, size: int = features.PRETRAINED_VECTOR_SIZE
) -> DataFrame:
    """Predict each test document's label and ``pos`` log-odds with naive Bayes on its mean pretrained vector."""
    word_vectors = features.clean_pretrained_vectors(
        read_word_vectors(spark, data), size
    )
    vectors = materialize(
        features.compute_mean_embeddings(
            read_documents(spark, data), word_vectors, size
        )
    )
    train = features.get_training_documents(vectors)
    model = (
        models.fit_gaussian_naive_bayes(train)
        if all(features.count_documents_by_label(train).values())
        else None
    )
    if model is None:
        return create_local_dataframe(spark, [], PREDICTIONS_SCHEMA)
    scores = _select_test_documents(vectors, "embedding").withColumn(
        "log_odds", model.log_odds()
    )
    return scores.select(
        "post_id",
        "actual",
        predict_label(col("log_odds")).alias("predicted"),
        "log_odds",
    )


def text_logistic_weights(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Fit logistic regression, save the ``model`` and return each discriminative word's coefficient for ``pos``."""
    words, label_counts = select_feature_words(spark, data)
    if not all(label_counts.values()):
        return create_local_dataframe(
            spark, [], "word string, documents bigint, weight double, intercept double"
        )
    words = features.index_vocabulary(words)
    train = materialize(
        features.build_binary_vectors(
            features.get_training_documents(read_documents(spark, data)), words
        )
    )
    model = models.fit_word_logistic(
        train, words, words.count(), sum(label_counts.values())
    )
    with job_run(spark, output) as run:
        model.save(run.path("model"))
        weights = model.weights.selectExpr(
            "word", "pos_docs + neg_docs AS documents", "weight"
        )
        return weights.withColumn("intercept", lit(model.intercept))
