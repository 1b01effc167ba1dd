"""The command line: run the daily batch, run a query by name, or ask gold a question."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import (
    baskets,
    campaigns,
    customers,
    estimates,
    inventory,
    product_network,
    products,
    sales,
    support,
)
from tillbook.bronze import queries as bronze_queries
from tillbook.gold import queries as gold_queries
from tillbook.models import demand, recommendations, return_risk, segments
from tillbook.plans import (
    batch,
    incremental,
    layers,
    ledger,
    reliability,
    restart_drill,
)
from tillbook.quality import audits, causes, reconciliation
from tillbook.quality import queries as quality_queries
from tillbook.quality.checks import QualityError
from tillbook.questions import queries as question_queries
from tillbook.questions.guard import DEFAULT_ROW_LIMIT
from tillbook.questions.service import RefusedStatement
from tillbook.session import build_session
from tillbook.silver import queries as silver_queries
from tillbook.sources.folders import read_delivery_folders
from tillbook.streaming import captures, funnel, ingest, states, visits, web_events
from tillbook.warehouse import Warehouse

_QUERY_MODULES = (
    *(batch, layers, incremental, ledger, reliability, restart_drill),
    *(
        bronze_queries,
        silver_queries,
        gold_queries,
        quality_queries,
        reconciliation,
        audits,
        causes,
        question_queries,
    ),
    *(
        sales,
        customers,
        support,
        products,
        inventory,
        campaigns,
        baskets,
        product_network,
        estimates,
    ),
    *(return_risk, demand, segments, recommendations),
    *(ingest, web_events, states, funnel, visits, captures),
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that require only ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for module in _QUERY_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                param.name
                for param in signature.parameters.values()
                if param.default is param.empty
            ]
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if (
                is_public
                and required == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
            ):
                queries[name] = function
    return queries


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and what each returns")

    run_parser = subparsers.add_parser(
        "run", help="load delivery folders and rebuild silver and gold"
    )
    run_parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per delivery"
    )
    run_parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored layers"
    )
    run_parser.add_argument(
        "--trigger", required=True, help="the scheduler's name for this run"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip the stages this run has completed"
    )

    query_parser = subparsers.add_parser("query", help="run a query by name")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    ask_parser = subparsers.add_parser("ask", help="answer a question from gold")
    ask_parser.add_argument("question")
    sql_parser = subparsers.add_parser(
        "sql", help="run a guarded statement against gold"
    )
    sql_parser.add_argument("statement")
    for subparser in (query_parser, ask_parser, sql_parser):
        subparser.add_argument(
            "--data", required=True, help="a warehouse, or a folder of input tables"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=DEFAULT_ROW_LIMIT,
            help="rows to show or to answer with",
        )
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
    for subparser in (ask_parser, sql_parser):
        subparser.add_argument(
            "--seconds", type=float, help="cancel the statement after this long"
        )
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "run":
        files = read_delivery_folders(spark, args.landing)
        batch_run = batch.BatchRun(
            Warehouse(spark, args.warehouse), args.trigger, files
        )
        batch_run.run(resume=args.resume)
        print(f"Run {batch_run.run_id} succeeded")
        return
    if args.command == "query":
        result = discover_queries()[args.name](spark, args.data)
    elif args.command == "ask":
        result = question_queries.ask(
            spark, args.data, args.question, args.rows, args.seconds
        )
    else:
        result = question_queries.bounded_answer(
            spark, args.data, args.statement, args.rows, args.seconds
        )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a quality gate fails or the read-only guard rejects the statement."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    try:
        _execute(build_session(), args)
    except (QualityError, RefusedStatement) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
