"""Run a forecast, a report or a streaming job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokecast.plans import rentals
from spokecast.plans.catalog import REPORTS
from spokecast.plans.exploration import run_exploration
from spokecast.plans.forecasts import run_all_forecasts, run_forecast
from spokecast.plans.history import merge_deliveries
from spokecast.plans.methods import METHODS
from spokecast.session import create_cluster_session, create_local_session
from spokecast.sources.tables import read_table, write_table
from spokecast.streaming.ingest import UploadIngest
from spokecast.streaming.job import StreamingJob, read_parquet_stream
from spokecast.streaming.monitors import (
    CandidateLeaderboard,
    ColumnProfile,
    ErrorMonitor,
)
from spokecast.streaming.refit import LeastSquaresRefit
from spokecast.streaming.scoring import ForecastScoring, LatestForecast

# Maps each streaming job name to its class and source table.
STREAMS: dict[str, tuple[type[StreamingJob], str]] = {
    "upload_ingest": (UploadIngest, "uploads"),
    "forecast_scoring": (ForecastScoring, "rentals_test"),
    "latest_forecast": (LatestForecast, "rentals_test"),
    "refit_least_squares": (LeastSquaresRefit, "rentals_train"),
    "error_monitor": (ErrorMonitor, "rentals_train"),
    "column_profile": (ColumnProfile, "rentals_train"),
    "candidate_metrics": (CandidateLeaderboard, "heldout_log"),
}


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast the rows of a scoring CSV from a training CSV, using one method or all methods."""
    paths = args.train_csv, args.test_csv, args.output_dir
    if args.method == "all":
        return run_all_forecasts(spark, *paths)
    return run_forecast(spark, args.method, *paths)


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the exploratory analysis tables for a training CSV."""
    return run_exploration(spark, args.train_csv, args.output_dir)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert new deliveries into the stored history."""
    return merge_deliveries(spark, args.deliveries_dir, args.output_dir)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report on a directory of Parquet tables and write the result under the report name."""
    report = REPORTS[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(report).parameters
    result = report(
        spark, args.data_dir, *([args.output_dir] if accepts_output_dir else [])
    )
    return write_table(result, f"{args.output_dir}/{args.name}")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process new Parquet files in a directory, resuming from the last checkpoint."""
    job_cls, table = STREAMS[args.name]
    job = job_cls.from_history(
        rentals.read_observed(spark, args.data_dir), args.output_dir
    )
    schema = read_table(spark, args.data_dir, table).schema
    stream_df = read_parquet_stream(
        spark, args.arrivals_dir, schema, args.files_per_batch
    )
    job.start(stream_df, args.every).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the subcommand as ``run(spark, args)``."""
    parser = argparse.ArgumentParser(prog="spokecast", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        command: str, handler: Callable, *paths: str, **choices: Sequence[str]
    ):
        subparser = subparsers.add_parser(
            command, help=handler.__doc__, description=handler.__doc__
        )
        for argument, allowed in choices.items():
            subparser.add_argument(
                argument, choices=allowed, metavar=argument, help=", ".join(allowed)
            )
        for path in (*paths, "output_dir"):
            subparser.add_argument(path)
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "forecast", _run_forecast, "train_csv", "test_csv", method=[*METHODS, "all"]
    )
    add_command("explore", _run_explore, "train_csv")
    add_command("merge", _run_merge, "deliveries_dir")
    add_command("report", _run_report, "data_dir", name=sorted(REPORTS))
    stream_parser = add_command(
        "stream", _run_stream, "data_dir", "arrivals_dir", name=list(STREAMS)
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = create_local_session(args.local) if args.local else create_cluster_session()
    args.run(spark, args).show()
