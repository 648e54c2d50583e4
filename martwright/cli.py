"""Command-line interface. See ``python -m martwright --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.audits import queries as audits
from martwright.plans.boms import queries as boms
from martwright.plans.equipment import queries as equipment
from martwright.plans.hospitals import forecast
from martwright.plans.hospitals import queries as hospitals
from martwright.plans.mart import queries as mart
from martwright.plans.mart.publish import build_mart_inventory, publish_mart
from martwright.plans.materials import queries as materials
from martwright.plans.models import queries as models
from martwright.plans.reports.refresh import NO_MATCH, refresh_reports
from martwright.plans.rules import DEFAULT_RULES, MartRules
from martwright.session import build_session
from martwright.sources.landing import Landing, register_landing
from martwright.sources.tables import create_namespace, replace_table
from martwright.streaming.boms import (
    emit_priced_lines,
    maintain_latest_lines,
    maintain_line_counts,
)
from martwright.streaming.feeds import read_landing_stream
from martwright.streaming.hospitals import maintain_trends
from martwright.streaming.matching import emit_status_matches
from martwright.streaming.reports import maintain_daily_loads

# Maps each streaming job name to its start function and source landing tables.
_STREAMS = {
    "latest-lines": (maintain_latest_lines, ["bom_lines"]),
    "line-counts": (maintain_line_counts, ["bom_status"]),
    "priced-lines": (emit_priced_lines, ["bom_lines"]),
    "status-matches": (emit_status_matches, ["bom_lines", "bom_status"]),
    "hospital-trends": (maintain_trends, ["hospital_years"]),
    "daily-loads": (maintain_daily_loads, ["bom_lines"]),
}


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all batch jobs that run on a directory of landing tables, keyed by name."""
    return {
        name: job
        for module in (hospitals, equipment, boms, materials, mart, audits, models)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _parser().parse_args(argv)
    return args.action(args) or 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable[[argparse.Namespace], int | None],
        *positional_args: str,
    ):
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=available_jobs(), metavar="job")
    run_parser.add_argument("landing_folder")
    run_parser.add_argument(
        "--table",
        help="store the result as namespace.table instead of showing its first rows",
    )

    add_command("register-landing", _register_landing, "landing_folder", "landing")
    forecast_parser = add_command("forecast", _store_forecast, "landing", "staging")
    forecast_parser.add_argument(
        "--first-year", type=int, default=forecast.FIRST_FORECAST_YEAR
    )
    forecast_parser.add_argument("--horizon", type=int, default=forecast.HORIZON_YEARS)
    cap_parser = add_command("cap-forecast", _cap_forecast, "staging")
    cap_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="yyyy-mm-dd, by default today"
    )
    publish_parser = add_command(
        "publish-mart", _publish_mart, "landing", "analytics", "access"
    )
    publish_parser.add_argument(
        "--rules",
        type=_read_rules,
        default=DEFAULT_RULES,
        help="JSON file of MartRules to change",
    )
    add_command("refresh-reports", _refresh_reports, "namespace", "prefix")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    for arg_name in ("inbox", "namespace", "checkpoint"):
        stream_parser.add_argument(arg_name)
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes' or the like"
    )
    stream_parser.add_argument(
        "--landing",
        default="landing",
        help="namespace with the texts and prices for priced-lines",
    )
    return parser


def _read_rules(path: str) -> MartRules:
    overrides = json.loads(Path(path).read_text(encoding="utf-8"))
    return MartRules(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to 'run'."""
    for name, job in available_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a job on a folder of landing tables."""
    spark = build_session(args.job)
    result = available_jobs()[args.job](spark, args.landing_folder)
    if args.table is None:
        result.show()
    else:
        replace_table(result, args.table)


def _register_landing(args: argparse.Namespace) -> None:
    """Register a folder of landing tables in a namespace."""
    spark = build_session()
    create_namespace(spark, args.landing)
    register_landing(spark, args.landing_folder, args.landing)


def _store_forecast(args: argparse.Namespace) -> None:
    """Overwrite the hospital forecast in the staging namespace."""
    forecast.write_forecast(
        build_session(), args.landing, args.staging, args.first_year, args.horizon
    )


def _cap_forecast(args: argparse.Namespace) -> None:
    """Cap the stored forecast and write the list of ambiguous countries left uncapped."""
    capped = forecast.cap_stored_forecast(build_session(), args.staging, args.as_of)
    count = forecast.write_ambiguous_countries(capped, args.staging).count()
    print(
        f"{count} ambiguous countries were left uncapped; {args.staging}.{forecast.AMBIGUOUS_COUNTRIES_TABLE} lists them."
    )


def _publish_mart(args: argparse.Namespace) -> None:
    """Deploy the spare-parts mart, given its three namespaces."""
    spark = build_session()
    publish_mart(spark, args.landing, args.analytics, args.access, args.rules)
    build_mart_inventory(spark, args.analytics, args.access).show()


def _refresh_reports(args: argparse.Namespace) -> int:
    """Refresh the reports for all views matching vw_<prefix>*. Exits with 1 if any fails."""
    result = refresh_reports(build_session(), args.namespace, args.prefix)
    for view in result.views:
        print(f"{view.view}: {view.status}")
    if result.status == NO_MATCH:
        print("No view matches.")
    if result.error:
        print(result.error, file=sys.stderr)
    return 1 if result.error else 0


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on new files in <inbox>/<table>/, resuming from the checkpoint."""
    spark = build_session(args.job)
    start_query, tables = _STREAMS[args.job]
    inputs = [
        read_landing_stream(spark, f"{args.inbox}/{table}", table) for table in tables
    ]
    if start_query is emit_priced_lines:
        inputs.append(Landing.in_namespace(spark, args.landing))
    create_namespace(spark, args.namespace)
    start_query(
        *inputs, args.namespace, args.checkpoint, args.interval
    ).awaitTermination()
