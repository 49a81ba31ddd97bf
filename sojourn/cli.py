"""Command-line interface: run a job, stream from a landing folder, run a query or show a table."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from sojourn.catalog import JOBS, QUERIES, STREAMS
from sojourn.plans.run import execute
from sojourn.rules import DEFAULTS, Settings, TierRule
from sojourn.session import build_session
from sojourn.sources.inputs import Inputs
from sojourn.streaming.feed import ParquetStreamSource
from sojourn.streaming.upserts import compute_current_scopes


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and run the command in `argv`, defaulting to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sojourn").setLevel(logging.INFO)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    for command, registry in (("run", JOBS), ("stream", STREAMS), ("query", QUERIES)):
        for name, function in registry.items():
            print(f"{command:6} {name:27} {inspect.getdoc(function).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    inputs = _inputs(options)
    execute(
        JOBS[options.name], inputs, inputs.seed(inputs.warehouse), _settings(options)
    )


def _stream(options: argparse.Namespace) -> None:
    inputs = _inputs(options)
    settings = _settings(options)
    start_stream = STREAMS[options.name]
    warehouse = inputs.seed(inputs.warehouse)
    checkpoint = (
        options.checkpoint or (warehouse.root / "checkpoints" / options.name).path
    )
    kwargs = _filter_kwargs(
        start_stream,
        rule=lambda: settings.tiers,
        scopes=lambda: compute_current_scopes(inputs, warehouse, settings),
    )
    source = ParquetStreamSource(
        inputs.spark, options.landing, checkpoint, options.interval
    )
    start_stream(source, warehouse, **kwargs).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    kwargs = _filter_kwargs(query, settings=lambda: _settings(options))
    _output_result(
        query(build_session(options.master), options.inputs, **kwargs), options
    )


def _show(options: argparse.Namespace) -> None:
    _output_result(_inputs(options).warehouse.read(options.name), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _filter_kwargs(
    function: Callable, **factories: Callable[[], object]
) -> dict[str, object]:
    """Build keyword arguments for `function`, calling only factories that match its parameters."""
    parameters = inspect.signature(function).parameters
    return {
        name: factory() for name, factory in factories.items() if name in parameters
    }


def _inputs(options: argparse.Namespace) -> Inputs:
    spark = build_session(options.master)
    return Inputs(spark, options.inputs, options.warehouse, options.parsed_extract)


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        as_of_year=options.as_of_year,
        first_year=options.first_year,
        fact_window=options.fact_window,
        population_window=options.population_window,
        tiers=TierRule(threshold=options.tier_threshold),
    )


def _build_parser() -> argparse.ArgumentParser:
    inputs, settings, warehouse, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    inputs.add_argument("--inputs", required=True, help="the folder of input tables")
    inputs.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for flag, default, help_text in (
        ("--as-of-year", date.today().year, "the last year to load"),
        (
            "--first-year",
            DEFAULTS.first_year,
            "the first year of a rebuild or backfill",
        ),
        (
            "--fact-window",
            DEFAULTS.fact_window,
            "how many years of facts a refresh reloads",
        ),
        (
            "--population-window",
            DEFAULTS.population_window,
            "the same for the population",
        ),
        (
            "--tier-threshold",
            DEFAULTS.tiers.threshold,
            "the yearly total of the upper tier",
        ),
    ):
        settings.add_argument(
            flag, type=int, default=default, help=f"{help_text} ({default})"
        )
    warehouse.add_argument(
        "--warehouse", help="where tables are kept (INPUTS/warehouse)"
    )
    output.add_argument("--output", help="a new folder for all rows, as Parquet")
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="sojourn", description=__doc__)
    parser.set_defaults(parsed_extract=False)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every name").set_defaults(
        command=_list
    )

    run = subparsers.add_parser(
        "run", parents=[inputs, settings, warehouse], help="run or resume a job"
    )
    run.add_argument("name", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--parsed-extract",
        action="store_true",
        help="take the flat extract that extract_observations wrote, not the landed one",
    )
    run.set_defaults(command=_run)

    stream = subparsers.add_parser(
        "stream", parents=[inputs, settings, warehouse], help="follow a landing folder"
    )
    stream.add_argument("name", choices=STREAMS, metavar="STREAM")
    stream.add_argument(
        "--landing", required=True, help="the folder in which Parquet files land"
    )
    stream.add_argument(
        "--checkpoint", help="where progress is kept (WAREHOUSE/checkpoints/STREAM)"
    )
    stream.add_argument(
        "--interval", help='such as "10 minutes"; without it, catch up and stop'
    )
    stream.set_defaults(command=_stream)

    query = subparsers.add_parser(
        "query", parents=[inputs, settings, output], help="answer a query"
    )
    query.add_argument("name", choices=QUERIES, metavar="QUERY")
    query.set_defaults(command=_query)

    show = subparsers.add_parser(
        "show", parents=[inputs, warehouse, output], help="read a table"
    )
    show.add_argument(
        "name", metavar="TABLE", help="such as facts or quarantine/observations"
    )
    show.set_defaults(command=_show)
    return parser
