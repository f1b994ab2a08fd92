"""Command-line interface: one subcommand per job, with flags generated from its keyword-only parameters."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from plumbline.catalog import JOBS
from plumbline.listings.mappers import Mapper, sql_mapper
from plumbline.listings.mirror import ExtraRule
from plumbline.run import Options, Run, read_verdict
from plumbline.session import build_session
from plumbline.sources.schemas import SCHEMAS

# A crash exits with 1 and a usage error with 2, so a scheduler can tell a data-quality failure from a job failure.
EXIT_CHECK_FAILED = 3

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``10m``, ``24h`` or ``30d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 10m, 24h or 30d"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def table_path(text: str) -> tuple[str, str]:
    """Parse a table name and path, such as ``contacts=/other/contacts``."""
    name, _, path = text.partition("=")
    if name not in SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with a name among {', '.join(SCHEMAS)}"
        )
    return name, path


def extra_rule(text: str) -> ExtraRule:
    """Parse an extra eligibility rule, such as ``oak:subtype:house|row house``."""
    provider, kind, values = text.split(":", 2)
    return ExtraRule(provider, kind, values.split("|"))


def mapper(text: str) -> Mapper:
    """Parse a mapper that sets one field to a Spark SQL expression, such as ``oak:zip_code=left(zip_code, 5)``."""
    provider, assignment = text.split(":", 1)
    field, expression = assignment.split("=", 1)
    return sql_mapper(provider, **{field: expression})


_ARG_PARSERS = {
    timedelta: duration,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    ExtraRule: extra_rule,
    Mapper: mapper,
}


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_flag(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    kwargs: dict[str, Any]
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        [element_type] = get_args(param_type)
        kwargs = {"type": _ARG_PARSERS.get(element_type, element_type), "nargs": "+"}
    else:
        kwargs = {"type": _ARG_PARSERS.get(param_type, param_type)}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    common_parser.add_argument(
        "--output", required=True, help="the job writes under <output>/<job>/"
    )
    common_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO time, UTC; default: now"
    )
    common_parser.add_argument(
        "--providers", nargs="+", default=(), help="provider codes; default: all"
    )
    common_parser.add_argument(
        "--record-store", help="default: <output>/landing_incremental_load"
    )
    common_parser.add_argument(
        "--clock-skew",
        type=duration,
        help="how far a record's time may lie ahead of its landing",
    )
    common_parser.add_argument(
        "--tables",
        type=table_path,
        nargs="+",
        default=(),
        help="NAME=PATH, if not under --data",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="result rows to print"
    )
    common_parser.add_argument(
        "--no-result", action="store_true", help="write only the job's own tables"
    )
    common_parser.add_argument(
        "--master", help="Spark master; default: that of spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="plumbline",
        description="Reconciliation and data-quality jobs for a listings pipeline.",
        epilog=f"A job whose check fails exits with status {EXIT_CHECK_FAILED}.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = re.sub(r":\w+:(?=`)|`", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_flag(subparser, parameter)
    return parser


def _find_unknown_providers(run: Run) -> list[str]:
    """Return the requested provider codes that are not in the catalogue.

    A mistyped code would select no rows, so checks would silently pass.
    """
    if not run.options.providers:
        return []
    known_providers = {
        row["provider"] for row in run.roster().take(len(run.options.providers))
    }
    return sorted(set(run.options.providers) - known_providers)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, write its output to the ``result`` table, and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)

    job = JOBS[args.job]
    options = Options(
        as_of=args.as_of or datetime.now(UTC).replace(microsecond=0),
        providers=args.providers,
        output_dir=args.output,
        record_store=args.record_store,
        clock_skew=args.clock_skew,
        tables=dict(args.tables),
    )
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }

    spark = build_session(args.master)
    run = Run(spark, args.data, options, args.job)
    if unknown_providers := _find_unknown_providers(run):
        parser.error(f"not in the catalogue: {', '.join(unknown_providers)}")

    result_df = job(spark, args.data, options, **job_kwargs)
    if not args.no_result:
        result_df = run.write("result", result_df)
    if args.show > 0:
        result_df.show(args.show, truncate=40)

    verdict = read_verdict(spark, args.output, args.job)
    if verdict is None:
        return 0
    print(json.dumps(verdict))
    return 0 if verdict["passed"] else EXIT_CHECK_FAILED
