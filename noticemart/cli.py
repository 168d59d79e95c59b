"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, time, timedelta

from pyspark.sql import DataFrame

from noticemart.periods import Period
from noticemart.plans.compliance import jobs as compliance
from noticemart.plans.dashboard import jobs as dashboard
from noticemart.plans.insights import jobs as insights
from noticemart.plans.league import jobs as league
from noticemart.plans.listings import jobs as listings
from noticemart.plans.loads import jobs as loads
from noticemart.plans.notices import jobs as notices
from noticemart.plans.operations import jobs as operations
from noticemart.plans.quality import jobs as quality
from noticemart.session import build_session
from noticemart.settings import DEFAULT_SETTINGS, Settings
from noticemart.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: func
    for module in (
        loads,
        dashboard,
        league,
        compliance,
        notices,
        listings,
        operations,
        quality,
        insights,
        streaming,
    )
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
}

RELATIVE_PERIODS = {
    "yesterday": Period.yesterday,
    "last-week": Period.last_week,
    "last-month": Period.last_month,
    "month-to-date": Period.month_to_date,
    "year-to-date": Period.year_to_date,
    "trailing-year": Period.trailing_year,
}

_SETTING_NAMES = (
    "as_of",
    "time_of_day",
    "history_start",
    "tenants",
    "hour_offset",
    "compliance_hour_offset",
)


class _StorePairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "date": {"type": date.fromisoformat},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, str]": {"nargs": "+", "action": _StorePairs, "metavar": "NAME=VALUE"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="noticemart", description="Reports on online copyright enforcement."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the source tables"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def build_job_kwargs(options: argparse.Namespace) -> dict:
    """Build the keyword arguments for the selected job."""
    parameters = list(inspect.signature(JOBS[options.job]).parameters)[1:]
    return {
        name: _build_settings(options) if name == "settings" else getattr(options, name)
        for name in parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("noticemart").setLevel(logging.INFO)
    JOBS[options.job](build_session(), **build_job_kwargs(options)).show(
        options.show, truncate=40
    )


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "settings":
        _add_settings_options(subparser)
    elif parameter.name == "output_dir":
        subparser.add_argument(
            "--output-dir",
            required=True,
            help="folder of the stored tables, exports and logs",
        )
    else:
        type_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
            parameter.annotation.removesuffix(" | None")
        ]
        default = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **type_kwargs, **default
        )


def _add_settings_options(subparser: argparse.ArgumentParser) -> None:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    subparser.add_argument(
        "--as-of", **date_kwargs, help=f"run date (default {DEFAULT_SETTINGS.as_of})"
    )
    subparser.add_argument(
        "--time-of-day",
        type=time.fromisoformat,
        metavar="HH:MM",
        help="UTC time of the run",
    )
    subparser.add_argument(
        "--history-start",
        **date_kwargs,
        help=f"first day of data (default {DEFAULT_SETTINGS.history_start})",
    )
    subparser.add_argument(
        "--tenants", type=int, nargs="+", metavar="COMPANY_ID", help="default: all"
    )
    subparser.add_argument(
        "--hour-offset", type=int, help="hours from UTC to the business day"
    )
    subparser.add_argument(
        "--compliance-hour-offset", type=int, help="the same for the compliance reports"
    )
    period_group = subparser.add_mutually_exclusive_group()
    period_group.add_argument(
        "--days",
        **date_kwargs,
        nargs="+",
        help="one day, or the first and last of a range",
    )
    period_group.add_argument(
        "--months",
        type=Period.months,
        nargs="+",
        metavar="YYYY-MM",
        help="likewise for months",
    )
    period_group.add_argument(
        "--period", choices=RELATIVE_PERIODS, help="relative to the run date"
    )


def _build_settings(options: argparse.Namespace) -> Settings:
    overrides = {
        name: getattr(options, name)
        for name in _SETTING_NAMES
        if getattr(options, name) is not None
    }
    if options.tenants:
        overrides["tenants"] = tuple(sorted(set(options.tenants)))
    settings = replace(DEFAULT_SETTINGS, **overrides)
    if options.days:
        return settings.during(
            Period(min(options.days), max(options.days) + timedelta(days=1))
        )
    if options.months:
        start = min(month.start for month in options.months)
        end = max(month.end for month in options.months)
        return settings.during(Period(start, end))
    if options.period:
        return settings.during(RELATIVE_PERIODS[options.period](settings.as_of))
    return settings
