"""Command-line interface: ``python -m priceband forecast | run | list``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from priceband import plans, streaming
from priceband.operators.clustering.segments import SegmentSettings
from priceband.operators.forecaster import ForecastSettings
from priceband.plans.forecast import HISTORY_FILE, SCORING_FILE, forecast_from_csv
from priceband.session import build_session


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs by name, discovered from each module's ``__all__``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: getattr(module, name) for name in getattr(module, "__all__", [])
            }
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        args.command == "run"
        and args.out
        and "out_dir" not in inspect.signature(get_jobs()[args.job]).parameters
    ):
        parser.error(
            f"{args.job} stores nothing of its own; use --save to keep its result"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("priceband").setLevel(logging.INFO)
    spark = build_session(dict(args.conf))
    if args.command == "forecast":
        forecast_from_csv(
            spark, args.input_dir, args.results_dir, _build_forecast_settings(args)
        )
        return 0
    result = get_jobs()[args.job](
        spark, args.data_dir, **({"out_dir": args.out} if args.out else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
    return 0


def _build_forecast_settings(args: argparse.Namespace) -> ForecastSettings:
    return ForecastSettings(
        rounds=args.rounds,
        seed=args.seed,
        exact_neighbours=not args.estimate,
        segments=SegmentSettings(exact_silhouette=not args.estimate, seed=args.seed),
    )


def _spark_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    defaults = ForecastSettings()
    parser = argparse.ArgumentParser(
        prog="priceband", description="Forecast price intervals on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    forecast_parser = subparsers.add_parser(
        "forecast", help="run the whole forecast from CSV files to a submission file"
    )
    forecast_parser.add_argument(
        "input_dir", help=f"folder with {HISTORY_FILE} and {SCORING_FILE}"
    )
    forecast_parser.add_argument(
        "results_dir", help="folder for the submission file, the report and the models"
    )
    forecast_parser.add_argument(
        "--rounds", type=int, default=defaults.rounds, help="trees per model"
    )
    forecast_parser.add_argument("--seed", type=int, default=defaults.seed)
    forecast_parser.add_argument(
        "--estimate",
        action="store_true",
        help="estimate outlier factors and close silhouettes",
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=list(get_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--out", help="folder for the tables, files and progress that the job stores"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )

    for subparser in (forecast_parser, run_parser):
        subparser.add_argument(
            "--conf",
            type=_spark_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser
