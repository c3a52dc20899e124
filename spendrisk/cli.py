"""Command-line interface for the three stages, the full pipeline, client lookups and reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from spendrisk.config import DEFAULT_SETTINGS, DEFAULT_THRESHOLD, Settings
from spendrisk.jobs.build_features import build_feature_sets
from spendrisk.jobs.end_to_end import run_assessment
from spendrisk.jobs.lookup import (
    SCORE_SUMMARY,
    lookup_clients,
    lookup_feature_importance,
)
from spendrisk.jobs.prepare import prepare_transactions, prepare_users
from spendrisk.jobs.score import publish_assessment, score_features
from spendrisk.jobs.side_models import apply_side_models
from spendrisk.jobs.train import train_model
from spendrisk.operators.risk import format_profile_cards
from spendrisk.plans.catalog import discover_reports
from spendrisk.session import create_session
from spendrisk.sources.raw_files import DEFAULT_NAMES, RawFiles
from spendrisk.sources.versions import publish, resolve_path

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Invalid input is logged without a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendrisk").setLevel(logging.INFO)
    try:
        args.run(spark or create_session(args.master), args)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_prepare(spark: SparkSession, args: Arguments) -> None:
    """Load raw files into typed transaction and user tables."""
    files = _raw_files_from_args(args)
    path = f"{args.output}/prepared_transactions"
    transactions = prepare_transactions(spark, files, path, args.strict)
    prepare_users(spark, files, transactions, f"{args.output}/prepared_users")


def _run_features(spark: SparkSession, args: Arguments) -> None:
    """Build train and test features, hold-out ids and centroids from raw files."""
    files = _raw_files_from_args(args)
    build_feature_sets(
        spark, files, args.output, _settings_from_args(args), args.format, args.strict
    )


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Fit the scaler and the isolation forest on a saved feature table."""
    features_path = resolve_path(spark, args.features)
    train_model(
        spark,
        features_path,
        args.output,
        _settings_from_args(args),
        args.centroids,
        args.format,
    )


def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Give a saved feature table anomaly scores; with USERS, publish explained loan decisions."""
    features_path = resolve_path(spark, args.features)
    options = (args.model_name, args.format)
    if args.users is None:
        score_features(spark, features_path, args.model, args.output, *options)
    else:
        input_paths = (features_path, args.model, args.users)
        publish_assessment(spark, *input_paths, args.output, args.threshold, *options)


def _run_predict(spark: SparkSession, args: Arguments) -> None:
    """Apply the saved personas, mixture and boosted trees to a saved Parquet feature table."""
    features_path = resolve_path(spark, args.features)
    apply_side_models(
        spark, features_path, args.side_models, args.model, args.output, args.model_name
    )


def _run_assess(spark: SparkSession, args: Arguments) -> None:
    """Run all stages from raw files to explained decisions, resuming after a stop."""
    files = _raw_files_from_args(args)
    run_assessment(
        spark,
        files,
        args.output,
        _settings_from_args(args),
        args.threshold,
        args.strict,
    )


def _run_show(spark: SparkSession, args: Arguments) -> None:
    """Print the given clients' decisions and explanations, or else the most important features."""
    if not args.clients:
        lookup_feature_importance(spark, args.assessment).orderBy("position").show(
            truncate=False
        )
        return
    found_df, missing_df = lookup_clients(
        spark, args.assessment, args.clients, args.threshold
    )
    clients_df = found_df.filter("position = 1")
    waterfall_cols = (
        "position",
        "feature",
        "feature_value",
        "shap_value",
        "running_total",
    )
    for df in (
        clients_df.select("client_id", *SCORE_SUMMARY),
        format_profile_cards(clients_df),
        found_df.select("client_id", *waterfall_cols),
    ):
        df.orderBy(df.columns[:2]).show(8 * len(args.clients), truncate=False)
    for row in missing_df.collect():
        log.warning("client %d is not in the assessment", row.client_id)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Run a report over a folder of input tables and publish it as OUTPUT/reports/NAME."""
    report = discover_reports()[args.name]
    report_params = inspect.signature(report).parameters
    cli_options = {
        "threshold": args.threshold,
        "baseline": args.baseline,
        "dates": args.dates,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := sorted(options.keys() - report_params.keys()):
        raise ValueError(f"{args.name} takes no {' or '.join(unsupported)}")
    if "output" in report_params:
        options["output"] = args.output
    publish(report(spark, args.tables, **options), f"{args.output}/reports/{args.name}")


def _raw_files_from_args(args: Arguments) -> RawFiles:
    paths = (
        f"{args.input}/{name}"
        for name in (args.transactions, args.users, args.categories)
    )
    return RawFiles(
        *paths, line_breaks=not args.no_line_breaks, iso_dates=args.iso_dates
    )


def _settings_from_args(args: Arguments) -> Settings:
    return Settings(
        **{f.name: getattr(args, f.name) for f in fields(Settings) if f.name in args}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spendrisk", description="Lending risk from card spending."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *settings: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for setting in settings:
            default = getattr(DEFAULT_SETTINGS, setting)
            flag = f"--{setting.replace('_', '-')}"
            sub.add_argument(
                flag, type=type(default), default=default, help=f"default {default}"
            )
        return sub

    prepare = add_command("prepare", _run_prepare)
    features = add_command(
        "features", _run_features, "seed", "test_fraction", "geo_clusters"
    )
    train = add_command("train", _run_train, "seed", "n_trees", "sample_size")
    score = add_command("score", _run_score)
    predict = add_command("predict", _run_predict)
    assess = add_command(
        "assess", _run_assess, *(field.name for field in fields(Settings))
    )
    show = add_command("show", _run_show)
    report = add_command("report", _run_report)

    for sub in (prepare, features, assess):
        sub.add_argument("--input", required=True, help="folder of raw files")
        for kind, name in DEFAULT_NAMES.items():
            sub.add_argument(
                f"--{kind}", default=name, help=f"name within INPUT, default {name}"
            )
        line_breaks_help = "no CSV value spans lines, so tasks may share a file"
        sub.add_argument("--no-line-breaks", action="store_true", help=line_breaks_help)
        sub.add_argument(
            "--iso-dates", action="store_true", help="read any ISO 8601 date or time"
        )
        sub.add_argument(
            "--strict", action="store_true", help="stop on a bad date or lookup key"
        )
    for sub in (train, score, predict):
        sub.add_argument(
            "--features", required=True, help="feature table, such as FEATURES/train"
        )
    for sub in (features, train, score):
        sub.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    for sub in (prepare, features, train, score, predict, assess, report):
        sub.add_argument("--output", required=True, help="folder to publish to")
    for sub in (score, assess, show, report):
        default = DEFAULT_THRESHOLD if sub in (score, assess) else None
        sub.add_argument(
            "--threshold", type=int, default=default, help="reject from this score on"
        )
    for sub in (score, predict):
        sub.add_argument(
            "--model", required=True, help="trained model or table of models"
        )
        sub.add_argument("--model-name", help="which model, if the table holds several")

    train.add_argument("--centroids", help="centroids to save with the model")
    score.add_argument("--users", help="user CSV, whose profiles go with the decisions")
    predict.add_argument(
        "--side-models", required=True, help="OUTPUT of the reports that fit them"
    )
    show.add_argument(
        "--assessment", required=True, help="what assess or score has published"
    )
    show.add_argument("clients", type=int, nargs="*", metavar="CLIENT_ID")
    report.add_argument(
        "name", choices=list(discover_reports()), metavar="NAME", help="%(choices)s"
    )
    report.add_argument("--tables", required=True, help="folder of input tables")
    report.add_argument(
        "--baseline", type=date.fromisoformat, help="snapshot to compare with"
    )
    report.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="snapshots to rebuild"
    )
    return parser
