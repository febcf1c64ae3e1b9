"""Command-line interface: ``python -m clickloom <job> ...`` runs a job and prints its output."""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import get_args

from pyspark.sql import SparkSession

from clickloom.operators.training import DEFAULT_L2
from clickloom.plans import configurations, experiment, prepare, preprocess, serve
from clickloom.plans.logs_to_predictions import predict_from_logs
from clickloom.plans.report_to_model import report_to_model
from clickloom.session import build_session
from clickloom.sources.click_logs import read_log_files, read_log_folders
from clickloom.sources.encoded_sets import ExampleFormat
from clickloom.sources.exports import load_metrics
from clickloom.sources.shard_reader import audit_shards, find_shards
from clickloom.sources.tables import build_default_catalog, read_configs
from clickloom.sources.versions import publish_version
from clickloom.spec import DEFAULT_SPEC, FeatureSpec

_MODEL_SIZES = ("boundary_count", "id_space", "cross_buckets")


def _numbers(text: str) -> list[int]:
    """Parse comma-separated integers and inclusive ranges, such as ``0,1,14-16``."""
    numbers: list[int] = []
    for part in filter(None, text.split(",")):
        first, _, last = part.partition("-")
        numbers += range(int(first), int(last or first) + 1)
    return numbers


def _build_feature_spec(args: argparse.Namespace) -> FeatureSpec:
    return FeatureSpec.from_ranges(args.integers, args.categoricals)


def _get_model_size_overrides(args: argparse.Namespace) -> dict[str, int]:
    return {
        name: size for name in _MODEL_SIZES if (size := getattr(args, name)) is not None
    }


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> str:
    """Turn raw ad reports into train and eval logs."""
    return prepare.prepare_click_logs(spark, args.reports, args.output)


def _run_rewrite(spark: SparkSession, args: argparse.Namespace) -> str:
    """Copy logs as text, optionally keeping only some fields."""
    return prepare.rewrite_logs(spark, args.logs, args.output, args.positions)


def _run_resolve(spark: SparkSession, args: argparse.Namespace) -> str:
    """Resolve stored configurations into the positions of their factors."""
    configs_df = read_configs(spark, args.configs, args.jdbc_url)
    catalog_df = (
        spark.read.parquet(args.catalog)
        if args.catalog
        else build_default_catalog(spark)
    )
    positions_df = configurations.resolve_feature_positions(
        configs_df, catalog_df, args.ids
    )
    with publish_version(spark, args.output) as version_dir:
        positions_df.write.parquet(f"{version_dir}/positions")
    return version_dir


def _run_preprocess(spark: SparkSession, args: argparse.Namespace) -> str:
    """Learn vocabularies and encode train and eval logs into shuffled record shards."""
    return preprocess.preprocess_click_logs(
        spark,
        args.logs,
        args.output,
        args.frequency_threshold,
        _build_feature_spec(args),
        args.format,
        config_id=args.config_id,
        with_test=args.with_test,
    )


def _run_requests(spark: SparkSession, args: argparse.Namespace) -> str:
    """Turn unlabelled logs into record shards and scoring requests."""
    return preprocess.export_prediction_requests(
        spark, args.logs, args.output, _build_feature_spec(args)
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> str:
    """Check record shards for corruption."""
    with publish_version(spark, args.output) as version_dir:
        audit_shards(find_shards(spark, args.shards)).write.parquet(
            f"{version_dir}/audit"
        )
    return version_dir


def _run_train(spark: SparkSession, args: argparse.Namespace) -> str:
    """Train, evaluate and export a model from record shards."""
    result = experiment.run_experiment(
        spark,
        args.shards,
        args.model,
        args.config_id,
        crosses=args.cross,
        l2=args.l2,
        max_passes=args.max_passes,
        **_get_model_size_overrides(args),
    )
    metrics = load_metrics(spark, args.model) if result.model else {}
    return json.dumps({"status": result.status, **metrics})


def _run_score(spark: SparkSession, args: argparse.Namespace) -> str:
    """Score serialized requests with an exported model."""
    return serve.score_prediction_requests(
        spark, args.requests, args.model, args.output, args.export_id, args.config_id
    )


def _run_chain(spark: SparkSession, args: argparse.Namespace) -> str:
    """Prepare, preprocess and train from a typed ad report, resuming at the last finished stage."""
    scores_df = report_to_model(
        spark.read.parquet(args.report), args.output, l2=args.l2
    )
    with publish_version(spark, f"{args.output}/scores") as version_dir:
        scores_df.write.parquet(f"{version_dir}/rows")
    return version_dir


def _predict(spark: SparkSession, args: argparse.Namespace) -> str:
    """Preprocess each configuration's logs, train its model and score its test log."""
    if args.eval:
        lines_df = read_log_files(
            spark, args.config_id or "default", args.logs, args.eval, args.test
        )
    else:
        lines_df = read_log_folders(spark, args.logs)
        if args.config_id is not None:
            lines_df = lines_df.where(lines_df["config_id"] == args.config_id)
    spec = replace(
        _build_feature_spec(args),
        crosses=args.cross or (),
        **_get_model_size_overrides(args),
    )
    return predict_from_logs(lines_df, args.output, spec, args.l2)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> str:
    """Run a query, such as evaluation.compare_exports, on a warehouse folder."""
    query = pkgutil.resolve_name(f"clickloom.queries.{args.name}")
    with publish_version(spark, args.output) as version_dir:
        query(spark, args.tables).write.parquet(f"{version_dir}/rows")
    return version_dir


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. The selected handler is stored in ``run``."""
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Click-through-rate jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for arg_name in arg_names:
            command.add_argument(arg_name)
        return command

    add_job("prepare", _run_prepare, "reports", "output")
    rewrite = add_job("rewrite", _run_rewrite, "logs", "output")
    resolve = add_job("resolve", _run_resolve, "configs", "output")
    encode = add_job("preprocess", _run_preprocess, "logs", "output")
    requests = add_job("requests", _run_requests, "logs", "output")
    add_job("audit", _run_audit, "shards", "output")
    train = add_job("train", _run_train, "shards", "model")
    score = add_job("score", _run_score, "requests", "model", "output")
    chain = add_job("report-to-model", _run_chain, "report", "output")
    predict = add_job("logs-to-predictions", _predict, "logs", "output")
    add_job("query", _run_query, "name", "tables", "output")

    rewrite.add_argument(
        "--positions", type=_numbers, help="fields to keep, like 0,1,14,15"
    )
    resolve.add_argument("--ids", nargs="+", help="only these configurations")
    resolve.add_argument(
        "--jdbc-url", help="read the configurations from this database's table"
    )
    resolve.add_argument(
        "--catalog", help="a table of factor kinds other than the report's"
    )
    for command in (encode, requests, predict):
        command.add_argument(
            "--integers", type=_numbers, default="1", help="fields, like 1-13"
        )
        command.add_argument(
            "--categoricals", type=_numbers, default="2-3", help="like 14-39"
        )
    encode.add_argument(
        "--frequency-threshold", type=int, default=DEFAULT_SPEC.frequency_threshold
    )
    encode.add_argument("--format", choices=get_args(ExampleFormat), default="tfrecord")
    for command in (train, chain, predict):
        command.add_argument("--l2", type=float, default=DEFAULT_L2)
    for command in (encode, train, score, predict):
        command.add_argument("--config-id", help="which one, if there are several")
    encode.add_argument(
        "--with-test", action="store_true", help="also write test.tsv as requests"
    )
    predict.add_argument(
        "--eval", help="an eval log; logs is then the train log itself"
    )
    predict.add_argument("--test", help="the test log that goes with --eval")
    for command in (train, predict):
        command.add_argument(
            "--cross", type=_numbers, action="append", help="positions, like 2,3"
        )
        for name in _MODEL_SIZES:
            command.add_argument(f"--{name.replace('_', '-')}", type=int)
    train.add_argument("--max-passes", type=int, help="pause after so many")
    score.add_argument("--export-id", type=int, help="instead of the newest export")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    print(args.run(SparkSession.getActiveSession() or build_session(), args))
