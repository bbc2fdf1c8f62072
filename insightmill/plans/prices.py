"""Price jobs: estimate a window's next price change from similar historical windows, and blend three window lengths.

``train1`` holds the historical reference windows, ``train2`` is used to fit the blend and ``test`` to evaluate it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from insightmill.operators.prices import kernel
from insightmill.operators.prices.blend import (
    ESTIMATE_COLUMNS,
    BlendModel,
    fit_blend,
    has_all_estimates,
    build_samples,
)
from insightmill.operators.prices.windows import (
    normalize_windows,
    verdict,
    validate_windows,
)
from insightmill.session import run_concurrently
from insightmill.sources.prices import read_windows
from insightmill.storage.runs import job_run
from insightmill.storage.scratch import materialize

SCORED_DATASETS = ("train2", "test")


def _split_windows_and_history(
    windows: DataFrame, datasets: tuple[str, ...] = SCORED_DATASETS
) -> tuple[DataFrame, DataFrame]:
    with kernel.limit_arrow_batch_size(windows.sparkSession):
        normalized = materialize(
            normalize_windows(windows.filter(col("dataset").isin(*datasets, "train1")))
        )
    return normalized.filter(col("dataset").isin(*datasets)), normalized.filter(
        "dataset = 'train1'"
    )


def _get_invalid_windows(windows: DataFrame) -> DataFrame:
    return windows.withColumn("verdict", verdict()).filter("verdict != 'ok'")


def _score_samples_and_fit_blend(
    windows: DataFrame, sharpness: float
) -> tuple[DataFrame, BlendModel]:
    scored_samples = materialize(
        build_samples(
            kernel.compute_kernel_estimates(
                *_split_windows_and_history(windows), sharpness
            )
        )
    )
    return scored_samples, fit_blend(scored_samples.filter("dataset = 'train2'"))


def price_window_checks(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Validate windows, compute the mean and standard deviation of valid ones, and quarantine ``rejected_windows``."""
    windows = read_windows(spark, data)
    with job_run(spark, output) as run:
        run.set_aside("rejected_windows", _get_invalid_windows(windows))
        return validate_windows(windows)


def price_kernel_estimates(
    spark: SparkSession, data: str, *, sharpness: float = kernel.SHARPNESS
) -> DataFrame:
    """Estimate each window's next price change as a similarity-weighted mean over all historical windows."""
    estimates = kernel.compute_kernel_estimates(
        *_split_windows_and_history(read_windows(spark, data)), sharpness
    )
    return estimates.selectExpr(
        *kernel.WINDOW_KEY, "past_windows AS reference_windows", "estimate"
    )


def price_kernel_estimates_approx(
    spark: SparkSession,
    data: str,
    *,
    sharpness: float = kernel.SHARPNESS,
    prototypes: int = kernel.PROTOTYPES
) -> DataFrame:
    """Approximate the kernel estimates from a fixed-size summary of the history, for histories of any length."""
    return kernel.compute_approximate_estimates(
        *_split_windows_and_history(read_windows(spark, data)), sharpness, prototypes
    )


def price_nearest_windows(
    spark: SparkSession, data: str, output: str | None = None, *, k: int = 5
) -> DataFrame:
    """Return the ``k`` most similar historical windows for each test window, with their next price changes.

    Reports the fraction of window pairs pruned by the search.
    """
    matches, search_stats = kernel.find_nearest_windows(
        *_split_windows_and_history(read_windows(spark, data), ("test",)), k
    )
    with job_run(spark, output) as run:
        run.note(**search_stats.figures())
    return matches


def price_blend_weights(
    spark: SparkSession, data: str, *, sharpness: float = kernel.SHARPNESS
) -> DataFrame:
    """Fit the blend model on the estimates for the three window lengths and return its weights and test error."""
    scored_samples, model = _score_samples_and_fit_blend(
        read_windows(spark, data), sharpness
    )
    return model.evaluation(scored_samples.filter("dataset = 'test'"))


def price_change_forecast(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    sharpness: float = kernel.SHARPNESS
) -> DataFrame:
    """Forecast the next price change for every test sample that has all three estimates.

    Writes ``forecast``, quarantines ``unusable_windows`` and ``incomplete_samples``, and reports weights and error.
    """
    windows = read_windows(spark, data)
    scored_samples, model = _score_samples_and_fit_blend(windows, sharpness)
    complete_samples = scored_samples.filter(has_all_estimates())
    test_samples = complete_samples.filter("dataset = 'test'")
    all_samples = (
        windows.filter(col("dataset").isin(*SCORED_DATASETS))
        .select("dataset", "sample_id")
        .distinct()
    )
    predictions = test_samples.select(
        "sample_id", *ESTIMATE_COLUMNS, "actual", model.prediction().alias("predicted")
    )
    with job_run(spark, output) as run:
        forecast, *_ = run_concurrently(
            spark,
            lambda: run.write_table("forecast", predictions),
            lambda: run.set_aside("unusable_windows", _get_invalid_windows(windows)),
            lambda: run.set_aside(
                "incomplete_samples",
                all_samples.join(complete_samples, all_samples.columns, "left_anti"),
            ),
            lambda: run.note(**model.evaluation(test_samples).first().asDict()),
        )
        return forecast
