"""Run the scheduled jobs, the assistant, or any query over an archive."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopsignal import schemas
from shopsignal.assistant.context import Depths, ShopperTables, get_context_for_customer
from shopsignal.assistant.recommend import RESPONSES_TABLE, recommend
from shopsignal.plans.erasure import erase_customers
from shopsignal.plans.refresh import refresh_interest
from shopsignal.plans.scheduled import run_scheduled_job
from shopsignal.plans.search_setup import set_up_search
from shopsignal.search.embedders import TokenCountEmbedder
from shopsignal.search.index import open_index, switch_embedder
from shopsignal.session import build_session
from shopsignal.sources.warehouse import Warehouse

_QUERY_PACKAGES = "plans sources streaming interest browsing catalog search assistant customers merchandising learning"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"shopsignal.{package}.queries")
        for package in _QUERY_PACKAGES.split()
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.namespace)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return refresh_interest(
        _warehouse(spark, args), args.landing, args.full, args.multiline
    )


def _search_setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return set_up_search(
        _warehouse(spark, args), args.landing, args.embedder, multiline=args.multiline
    )


def _scheduled(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_scheduled_job(
        _warehouse(spark, args), args.landing, args.full, args.embedder, args.multiline
    )


def _switch_embedder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return switch_embedder(_warehouse(spark, args), args.embedder).rows


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    limits = Depths(args.top_n, args.hours, args.num_results)
    requests = (
        spark.read.schema(schemas.CHAT_REQUEST).format(args.format).load(args.requests)
    )
    sources = ShopperTables.stored_in(warehouse, args.as_of)
    index = open_index(warehouse, args.embedder)
    responses = warehouse.replace(
        RESPONSES_TABLE, recommend(requests, sources, index, args.model, limits)
    )
    return responses.select(
        "request_id", "customer_id", "recommended", "origin", "reply"
    )


def _customer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = ShopperTables.stored_in(_warehouse(spark, args), args.as_of)
    return get_context_for_customer(
        args.customer_id, sources, Depths(args.top_n, args.hours)
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return erase_customers(_warehouse(spark, args), spark.read.parquet(args.customers))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_queries()[args.name](spark, args.archive)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shopsignal", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries that run over an archive")

    def add_command(
        name: str, handler: Callable[..., DataFrame], summary: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of showing some rows",
        )
        sub.set_defaults(run=handler)
        return sub

    refresh_cmd = add_command(
        "refresh", _refresh, "take new event files through to ranked interest"
    )
    setup_cmd = add_command(
        "search-setup",
        _search_setup,
        "load profiles, then publish and index the stored products",
    )
    scheduled_cmd = add_command(
        "scheduled", _scheduled, "run refresh, then search-setup"
    )
    recommend_cmd = add_command(
        "recommend", _recommend, "answer chat requests from the scheduled job's tables"
    )
    switch_cmd = add_command(
        "switch-embedder",
        _switch_embedder,
        "embed the stored index anew with another model",
    )
    customer_cmd = add_command(
        "customer",
        _customer,
        "read one customer's profile, top categories and recent activity",
    )
    erase_cmd = add_command(
        "erase",
        _erase,
        "erase customers from the stored tables, and list the old files to delete",
    )
    query_cmd = add_command("query", _query, "run one query over an archive")

    for sub in (
        refresh_cmd,
        setup_cmd,
        scheduled_cmd,
        recommend_cmd,
        switch_cmd,
        customer_cmd,
        erase_cmd,
    ):
        sub.add_argument(
            "--target", required=True, help="root folder of the stored tables"
        )
        sub.add_argument(
            "--namespace",
            help="schema under which to enter the tables in Spark's catalog",
        )
    for sub in (refresh_cmd, setup_cmd, scheduled_cmd):
        sub.add_argument(
            "--landing", required=True, help="folder in which the CSV files arrive"
        )
        sub.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
    for sub in (refresh_cmd, scheduled_cmd):
        sub.add_argument(
            "--full", action="store_true", help="rebuild from all files as they are now"
        )
    import_options = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}
    for sub in (setup_cmd, scheduled_cmd, recommend_cmd, switch_cmd):
        sub.add_argument(
            "--embedder",
            default=TokenCountEmbedder(),
            help="an Embedder; default: token counts",
            **import_options,
        )
    for sub in (recommend_cmd, customer_cmd):
        sub.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="UTC time to look back from; default: now",
        )
        sub.add_argument(
            "--top-n",
            type=int,
            default=Depths.top_n,
            help="top categories to read per customer",
        )
        sub.add_argument(
            "--hours", type=int, default=Depths.hours, help="hours of activity to read"
        )
    customer_cmd.add_argument("customer_id")
    erase_cmd.add_argument(
        "--customers",
        required=True,
        help="Parquet file or folder with a customer_id column",
    )
    recommend_cmd.add_argument(
        "--model", help="a ChatModel; default: the offline wording", **import_options
    )
    recommend_cmd.add_argument(
        "--num-results",
        type=int,
        default=Depths.num_results,
        help="products to retrieve per request",
    )
    recommend_cmd.add_argument(
        "--requests",
        required=True,
        help="file or folder of (request_id, messages) rows",
    )
    recommend_cmd.add_argument(
        "--format", choices=["parquet", "json"], default="parquet"
    )
    query_cmd.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    query_cmd.add_argument(
        "--archive", required=True, help="folder with one Parquet table per raw source"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or from Spark's own configuration."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in discover_queries().items()
        }
        print("\n".join(f"{name:32}{summary}" for name, summary in summaries.items()))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopsignal").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
