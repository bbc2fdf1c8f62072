"""Binary sentiment classifiers. Each can be saved and loaded, and computes the ``log_odds`` of ``pos`` vs. ``neg``."""

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode_outer,
    from_json,
    lit,
    log,
    posexplode,
    transform,
    var_pop,
    when,
)

from insightmill.operators.text.features import to_sparse_vector
from insightmill.sources.text import LABELS
from insightmill.storage import files

# Log-odds within this floating-point tolerance of zero count as a tie. Ties are classified as negative.
TIE_MARGIN = 1e-9

# Fraction of the largest variance added to every variance, so constant features do not cause division by zero.
VARIANCE_SMOOTHING = 1e-9

# Fitting runs dozens of short iterations, so task overhead dominates unless each task has this many examples.
EXAMPLES_PER_TASK = 100_000
MIN_FIT_TASKS = 4


def predict_label(log_odds: Column, margin: float = 0.0) -> Column:
    """Return ``pos`` if the log-odds exceed ``margin``, otherwise ``neg``."""
    return when(log_odds > margin, "pos").otherwise("neg")


def _double_array_literal(values: list[float]) -> Column:
    return from_json(lit(json.dumps(values)), "array<double>")


@dataclass(frozen=True)
class WordModel:
    """Linear model whose log-odds are the ``intercept`` plus the ``weight`` of each distinct ``word`` in a document."""

    weights: DataFrame
    intercept: float

    def score(self, documents: DataFrame, output_col: str = "log_odds") -> DataFrame:
        """Replace ``tokens`` with each document's log-odds. The other columns must uniquely identify a document."""
        key_cols = [column for column in documents.columns if column != "tokens"]
        document_words = documents.select(
            *key_cols, explode_outer(array_distinct("tokens")).alias("word")
        )
        log_odds = coalesce(F.sum("weight"), lit(0.0)) + self.intercept
        return (
            document_words.join(self.weights.select("word", "weight"), "word", "left")
            .groupBy(*key_cols)
            .agg(log_odds.alias(output_col))
        )

    def save(self, path: str) -> None:
        """Write the word weights as Parquet and the intercept as JSON."""
        self.weights.write.parquet(f"{path}/weights")
        files.write_text(
            self.weights.sparkSession,
            f"{path}/intercept.json",
            json.dumps(self.intercept),
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "WordModel":
        """Read a saved model."""
        intercept = json.loads(files.read_text(spark, f"{path}/intercept.json"))
        return WordModel(
            spark.read.parquet(files.literal(f"{path}/weights")), intercept
        )


@dataclass(frozen=True)
class VectorModel:
    """Quadratic log-odds model: ``intercept + sum(slope * d + curvature * d * d)``, where ``d = x - centre``."""

    intercept: float
    centres: list[float]
    slopes: list[float]
    curvatures: list[float]

    def log_odds(self, vector_col: str = "embedding") -> Column:
        """Compute the log-odds for an array column."""
        centres, slopes, curvatures = map(
            _double_array_literal, (self.centres, self.slopes, self.curvatures)
        )
        terms = transform(
            vector_col,
            lambda x, i: (x - centres[i])
            * (slopes[i] + curvatures[i] * (x - centres[i])),
        )
        return aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "VectorModel":
        """Read a saved model."""
        return VectorModel(**json.loads(files.read_text(spark, path)))


def fit_bernoulli_naive_bayes(
    vocabulary: DataFrame, label_counts: dict[str, int]
) -> WordModel:
    """Fit Bernoulli naive Bayes to ``select_discriminative_words`` counts, with add-one smoothing and unsmoothed priors.

    The intercept is the score of a document with no vocabulary words, so scoring needs only the words that are present.
    """
    log_prob_present, log_prob_absent = (
        {
            label: log(
                smoothed_count(col(f"{label}_docs"), label_counts[label])
                / (label_counts[label] + 2)
            )
            for label in LABELS
        }
        for smoothed_count in (
            lambda doc_count, total: doc_count + 1,
            lambda doc_count, total: total - doc_count + 1,
        )
    )
    absent_log_ratio = log_prob_absent["pos"] - log_prob_absent["neg"]
    intercept = math.log(label_counts["pos"] / label_counts["neg"]) + (
        vocabulary.agg(F.sum(absent_log_ratio)).first()[0] or 0.0
    )
    return WordModel(
        vocabulary.select(
            "word",
            (
                log_prob_present["pos"] - log_prob_present["neg"] - absent_log_ratio
            ).alias("weight"),
        ),
        intercept,
    )


def fit_gaussian_naive_bayes(train: DataFrame) -> VectorModel | None:
    """Fit Gaussian naive Bayes on ``embedding``, or return None if all vectors are equal."""
    feature_values = train.select(
        "label", posexplode("embedding").alias("position", "x")
    )
    moments = feature_values.groupBy("label", "position").agg(
        count("*").alias("n"), avg("x").alias("mean"), var_pop("x").alias("var")
    )
    moments_pdf = moments.toPandas().sort_values(
        ["label", "position"], ascending=[False, True]
    )
    counts, means, variances = (
        moments_pdf[name].to_numpy().reshape(len(LABELS), -1)
        for name in ("n", "mean", "var")
    )
    centres = np.average(means, axis=0, weights=counts)
    offsets = means - centres
    max_variance = np.average(variances + offsets**2, axis=0, weights=counts).max()
    if math.sqrt(max_variance) <= 1e-12 * np.abs(centres).max():
        return None
    variances = variances + VARIANCE_SMOOTHING * max_variance
    constants = (
        np.log(counts[:, 0])
        - (np.log(variances) + offsets**2 / variances).sum(axis=1) / 2
    )
    intercept, slopes, curvatures = (
        pos - neg for pos, neg in (constants, offsets / variances, -0.5 / variances)
    )
    return VectorModel(
        float(intercept), centres.tolist(), slopes.tolist(), curvatures.tolist()
    )


def _fit_logistic(
    train: DataFrame, features: Column, row_count: int
) -> tuple[float, list[float]]:
    """Minimise the summed log-loss plus half the squared L2 norm. Spark averages the loss, so ``regParam`` is 1 / n."""
    examples = train.select(
        features.alias("features"),
        (col("label") == "pos").cast("double").alias("label"),
    )
    estimator = LogisticRegression(
        family="binomial",
        regParam=1 / row_count,
        standardization=False,
        maxIter=500,
        tol=1e-9,
    )
    model = estimator.fit(
        examples.coalesce(max(MIN_FIT_TASKS, math.ceil(row_count / EXAMPLES_PER_TASK)))
    )
    return model.intercept, model.coefficients.toArray().tolist()


def fit_word_logistic(
    train: DataFrame, vocabulary: DataFrame, vocabulary_size: int, row_count: int
) -> WordModel:
    """Fit logistic regression on ``build_binary_vectors`` output, using a vocabulary from ``index_vocabulary``.

    Every word appears in at least 1% of one label's documents, so the number of weights is at most 200 times the
    average document length, regardless of corpus size.
    """
    intercept, weights = _fit_logistic(
        train, to_sparse_vector("ones", max(vocabulary_size, 1)), row_count
    )
    return WordModel(
        vocabulary.withColumn("weight", _double_array_literal(weights)[col("feature")]),
        intercept,
    )


def fit_vector_logistic(train: DataFrame, row_count: int) -> VectorModel:
    """Fit logistic regression on ``embedding``."""
    intercept, weights = _fit_logistic(
        train, array_to_vector(col("embedding")), row_count
    )
    return VectorModel(intercept, [0.0] * len(weights), weights, [0.0] * len(weights))


def build_prior_model(label_counts: dict[str, int], width: int) -> VectorModel:
    """Build an intercept-only model from the class priors, as a fallback for uninformative vectors."""
    return VectorModel(
        math.log(label_counts["pos"] / label_counts["neg"]), *[[0.0] * width] * 3
    )
