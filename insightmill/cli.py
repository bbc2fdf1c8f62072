"""Command-line interface: ``insightmill JOB DATA OUTPUT [options]``.

Options and help text are generated from each job's keyword-only parameters and docstring, so they stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from insightmill.plans import (
    ads,
    graphs,
    movies,
    music,
    prices,
    quiz,
    segments,
    sentiment,
    text,
)
from insightmill.session import build_session
from insightmill.storage.runs import job_run
from insightmill.storage.scratch import release_all
from insightmill.streaming import ads as ad_streams
from insightmill.streaming import prices as price_streams
from insightmill.streaming import recommenders as recommender_streams
from insightmill.streaming import sentiment as sentiment_streams
from insightmill.streaming.feeds import Live

# Maps each job module to the name prefixes that identify its job functions.
_JOB_PREFIXES = {
    ads: "ad_",
    graphs: ("graph_", "random_graph_"),
    movies: "movie_",
    music: "music_",
    prices: "price_",
    quiz: "quiz_",
    segments: ("friendship_", "market_", "member_", "segment_"),
    sentiment: ("sentiment_", "text_"),
    text: ("sentiment_", "text_"),
    ad_streams: "stream_",
    price_streams: "stream_",
    recommender_streams: "stream_",
    sentiment_streams: "stream_",
}

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType, prefixes: str | tuple[str, ...]) -> Jobs:
    """Return the functions defined in ``module`` whose names start with one of the prefixes."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if name.startswith(prefixes) and job.__module__ == module.__name__
    }


JOBS = {
    name: job
    for module, prefixes in _JOB_PREFIXES.items()
    for name, job in discover_jobs(module, prefixes).items()
}


def _add_option(
    parser: argparse.ArgumentParser, param: inspect.Parameter, required: bool
) -> None:
    param_type, kwargs = param.annotation, {}
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is Live:
        for field in inspect.signature(Live).parameters.values():
            _add_option(parser, field, required=False)
        return
    if param_type is bool:
        kwargs["action"] = "store_true"
    elif get_origin(param_type) is Sequence:
        kwargs.update(type=get_args(param_type)[0], nargs="+")
    else:
        kwargs["type"] = param_type
    if param.default not in (param.empty, None, ()):
        kwargs["help"] = f"default: {param.default}"
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        required=required,
        **kwargs,
    )


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "insightmill", description="Business-intelligence jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("data", help="folder with the input tables or raw files")
        subparser.add_argument("output", help="folder for the job's outputs")
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param, required=param.default is param.empty)
    return parser


def run_job(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    jobs: Jobs = JOBS,
    **options: object,
) -> DataFrame:
    """Run a job by name and publish its result as the ``rows`` table under ``output/result``."""
    parameters = inspect.signature(jobs[job]).parameters
    if "output" in parameters:
        options["output"] = output
    if "live" in parameters:
        live_args = {
            name: options.pop(name)
            for name in inspect.signature(Live).parameters
            if name in options
        }
        if live_args and "source" not in live_args:
            raise ValueError("--interval and --run-time need a --source")
        options["live"] = Live(**live_args) if live_args else None
    result_df = jobs[job](spark, data, **options)
    with job_run(spark, f"{output}/result") as run:
        return run.write_table("rows", result_df, rows=count("*"))


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job given on the command line, show its first rows and release its scratch storage."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("insightmill").setLevel(logging.INFO)
    spark = build_session(options["job"])
    try:
        run_job(spark, jobs=jobs, **options).show()
    finally:
        release_all(spark)
        spark.stop()
