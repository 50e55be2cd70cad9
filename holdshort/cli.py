"""Run any job from the command line, or through `spark-submit holdshort/cli.py`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdshort.plans.cleaning import queries as cleaning
from holdshort.plans.datasets import queries as datasets
from holdshort.plans.diagnostics import queries as diagnostics
from holdshort.plans.evaluation import queries as evaluation
from holdshort.plans.events import queries as events
from holdshort.plans.features import queries as features
from holdshort.plans.maintenance import queries as maintenance
from holdshort.plans.training import queries as training
from holdshort.plans.training.job import train_delay_model
from holdshort.session import apply_defaults
from holdshort.sources.outputs import OutputFolder
from holdshort.streaming import queries as streaming

_QUERY_MODULES = (
    cleaning,
    features,
    datasets,
    diagnostics,
    evaluation,
    training,
    maintenance,
    events,
    streaming,
)
# CLI options forwarded to the job as keyword arguments of the same name.
_JOB_OPTIONS = (
    "features",
    "interval",
    "model_path",
    "strict",
    "legacy",
    "extra_columns",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = train_delay_model if args.command == "train" else get_all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name, None))
    }
    unsupported = [name for name in kwargs if name not in job_params]
    if args.round_limit and "settings" in job_params:
        kwargs["settings"] = replace(
            job_params["settings"].default, round_limit=args.round_limit
        )
    elif args.round_limit:
        unsupported.append("round_limit")
    if unsupported:
        parser.error(
            f"{job.__name__} does not take --{unsupported[0].replace('_', '-')}"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdshort").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"holdshort {job.__name__}").getOrCreate()
    apply_defaults(spark)
    if "output" in job_params:
        result = job(spark, args.source, output=args.output, **kwargs)
    else:
        result = job(spark, args.source, **kwargs)
        result = OutputFolder(spark, args.output).publish_table(job.__name__, result)
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdshort", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    run = subparsers.add_parser("run", help="run one job on a data folder")
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument(
        "source", metavar="data_dir", help="folder of tables, or catalog:<database>"
    )
    run.add_argument("--features", nargs="+", help="the features that a report covers")
    run.add_argument(
        "--interval", help='keep a stream running, with a batch every e.g. "1 minute"'
    )
    run.add_argument(
        "--model-path", help="score with this saved model instead of training one"
    )

    train = subparsers.add_parser(
        "train", help="from raw flights to a tuned model and its reports"
    )
    train.add_argument(
        "source", help="catalog table or Parquet path with the raw flights"
    )
    train.add_argument(
        "--legacy", action="store_true", help="use old clock times and size flags"
    )
    train.add_argument(
        "--extra-columns", action="store_true", help="use all other numeric columns"
    )

    for subparser in (run, train):
        subparser.add_argument("output", help="folder for the job's tables")
        subparser.add_argument(
            "--round-limit", type=int, help="the most trees that a fit may grow"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on unreadable dates"
        )
    return parser


if __name__ == "__main__":
    main()
