"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schema
from txnrisk.learning.classifier import Settings
from txnrisk.learning.forest import ServedModels
from txnrisk.learning.gate import MIN_AUC
from txnrisk.plans import daily
from txnrisk.plans.incremental import CurrentTables, SilverTable
from txnrisk.plans.training import Run, train_and_evaluate
from txnrisk.queries import (
    audits,
    evaluation,
    features,
    investigation,
    layers,
    serving,
    streams,
    training,
)
from txnrisk.session import build_session
from txnrisk.sources.commits import VersionedTable, committed_names, is_versioned
from txnrisk.sources.export import export_parquet
from txnrisk.sources.inputs import read_delivery
from txnrisk.streaming import monitors, scoring, tables

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        layers,
        audits,
        features,
        investigation,
        training,
        evaluation,
        serving,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "bronze": tables.BronzeStream,
    "silver": tables.SilverStream,
    "velocity": tables.VelocityStream,
    "merchants": tables.MerchantProfileStream,
    "quality": monitors.HourlyQualityStream,
    "endpoint": monitors.EndpointStream,
    "scores": scoring.FeedScoreStream,
    "alerts": scoring.ArrivalAlertStream,
}


def _build_run(options: argparse.Namespace) -> Run:
    return Run(
        options.run_id, options.tenant, options.model_name, tags=dict(options.tag)
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{setting.name: getattr(options, setting.name) for setting in fields(Settings)}
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = daily.run_pipeline(
        spark,
        options.source,
        options.root,
        _build_run(options),
        _build_settings(options),
        min_auc=options.min_auc,
        export_files=options.export_files or None,
        retry=daily.Retry(delay=options.retry_delay),
        schema_prefix=options.schema_prefix,
    )
    result_df.show(vertical=True)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    CurrentTables(spark, options.root).apply(
        *read_delivery(spark, options.source), options.delivery_id
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_parquet(
        CurrentTables(spark, options.root).gold.read(),
        f"{options.root}/export",
        files=None,
    )


def _read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table written by the daily job or the merge command, or a plain Parquet copy of either."""
    if is_versioned(spark, path):
        return VersionedTable(spark, path).read()
    if committed_names(spark, path):
        return SilverTable(spark, path).read()
    return spark.read.schema(schema.SILVER).parquet(path)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    train_and_evaluate(
        spark,
        options.export,
        options.root,
        _build_run(options),
        _build_settings(options),
    ).show(vertical=True)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_class = STREAMS[options.job]
    readers = {"silver": _read_silver, "models": ServedModels}
    paths = {
        name: getattr(options, name)
        for name in readers
        if name in inspect.signature(job_class).parameters
    }
    if None in paths.values():
        raise SystemExit(
            f"The {options.job} stream needs "
            + " and ".join(f"--{name}" for name in paths)
        )
    job = job_class(
        spark,
        options.root,
        **{name: readers[name](spark, path) for name, path in paths.items()},
    )
    job.start(options.landing, options.every, options.max_files).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _add_training_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("--root", required=True, help="folder for all outputs")
    subparser.add_argument(
        "--run-id", default=Run().run_id, help="names the run; give it again to resume"
    )
    subparser.add_argument("--tenant", default=Run.tenant)
    subparser.add_argument("--model-name", default=Run.model_name)
    subparser.add_argument(
        "--tag", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    for setting in fields(Settings):
        subparser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=setting.type,
            default=setting.default,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `action` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Card-payment risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_subcommand(
        name: str, action: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        return subparser

    subparser = add_subcommand(
        "daily",
        _daily,
        "refresh the layers, train, gate, and score if the model passes",
    )
    subparser.add_argument("source", help="Parquet delivery with the twelve raw fields")
    _add_training_options(subparser)
    subparser.add_argument("--min-auc", type=float, default=MIN_AUC)
    subparser.add_argument(
        "--export-files",
        type=int,
        help="the most training files to write; by default no limit",
    )
    subparser.add_argument(
        "--retry-delay", type=float, default=daily.Retry.delay, help="in seconds"
    )
    subparser.add_argument(
        "--schema-prefix", default="", help="put before the names of the layer schemas"
    )

    subparser = add_subcommand(
        "merge",
        _merge,
        "take one delivery into bronze, silver, the profiles and gold without a rebuild",
    )
    subparser.add_argument("source", help="Parquet delivery with the twelve raw fields")
    subparser.add_argument(
        "--root", required=True, help="folder of the tables; not that of the daily job"
    )
    subparser.add_argument(
        "--delivery-id", required=True, help="a delivery is taken once under this name"
    )

    subparser = add_subcommand(
        "export",
        _export,
        "export the merged gold table to the folder 'export' under its root",
    )
    subparser.add_argument(
        "--root",
        required=True,
        help="folder of the tables that the merge command keeps",
    )

    subparser = add_subcommand(
        "train",
        _train,
        "train on exported features and store model, settings and metrics",
    )
    subparser.add_argument("export", help="folder of exported gold rows")
    _add_training_options(subparser)

    subparser = add_subcommand(
        "stream",
        _stream,
        "keep a table current from a folder of arriving Parquet files",
    )
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument("landing")
    subparser.add_argument(
        "--root", required=True, help="folder for the job's tables and progress"
    )
    subparser.add_argument(
        "--silver", help="the clean history, for the scores and alerts streams"
    )
    subparser.add_argument(
        "--models", help="a tree table, for the endpoint, scores and alerts streams"
    )
    subparser.add_argument(
        "--every",
        help="such as '1 minute'; by default the stream stops once it has caught up",
    )
    subparser.add_argument("--max-files", type=int, help="most files per batch")

    subparser = add_subcommand(
        "query", _query, "run one query on a folder of input tables"
    )
    subparser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    subparser.add_argument("data")
    subparser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    options.action(build_session(), options)
