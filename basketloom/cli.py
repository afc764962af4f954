"""Command-line interface: run a job from a settings file, or a built-in query on a data directory."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs.export import export_workspace
from basketloom.jobs.generate import generate_shop
from basketloom.jobs.intake import check_source
from basketloom.jobs.prepare import prepare_orders
from basketloom.jobs.publish import publish
from basketloom.jobs.retrain import retrain_and_publish
from basketloom.jobs.settings import Settings, Workspace
from basketloom.jobs.train import train_factor_model, train_rule_model
from basketloom.plans import (
    catalog,
    evaluation,
    factors,
    features,
    orders,
    rules,
    serving,
    streams,
    training,
)
from basketloom.session import create_session_builder
from basketloom.sources.stores import open_workspace

JOBS = {
    "retrain": retrain_and_publish,
    "check": check_source,
    "generate": generate_shop,
    "prepare": prepare_orders,
    "train-rules": train_rule_model,
    "train-factors": train_factor_model,
    "publish": publish,
    "export": export_workspace,
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``basketloom.plans``, keyed by name."""
    return {
        name: function
        for module in (
            orders,
            catalog,
            features,
            rules,
            factors,
            evaluation,
            serving,
            training,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parsed = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("basketloom").setLevel(logging.INFO)
    parsed.run(parsed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketloom", description="Basket analytics and product recommendations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(name, help=_get_docstring_summary(job))
        job_parser.add_argument("settings", help="a TOML file of settings")
        job_parser.set_defaults(run=_run_job, afresh=False)
    subparsers.choices["retrain"].add_argument(
        "--afresh", action="store_true", help="do not resume a stopped run"
    )
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="a folder of the shop's tables")
    query_parser.add_argument(
        "--to",
        help="a folder or namespace to store the result in, under the query's name",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _run_job(parsed: argparse.Namespace) -> None:
    settings = Settings.from_file(parsed.settings)
    options = {"resume": False} if parsed.afresh else {}
    report = JOBS[parsed.command](
        Workspace(create_session_builder().getOrCreate(), settings), **options
    )
    print(json.dumps(report, indent=2))


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_builtin_queries().items():
        print(f"{name:<29}{_get_docstring_summary(query)}")


def _run_query(parsed: argparse.Namespace) -> None:
    spark = create_session_builder().getOrCreate()
    result_df = get_builtin_queries()[parsed.name](spark, parsed.data_dir)
    if parsed.to:
        open_workspace(spark, parsed.to).replace(parsed.name, result_df)
    else:
        result_df.show(truncate=60)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
