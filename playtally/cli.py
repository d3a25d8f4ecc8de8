"""Command-line interface: one subcommand per job or query, one option per keyword argument."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from playtally.commands import COMMANDS
from playtally.session import build_session
from playtally.storage.files import Location

log = logging.getLogger(__name__)

_MAX_PREVIEW_ROWS = 40


def run_time(text: str) -> datetime:
    """A time on the warehouse's clock, such as '2024-05-01 09:00'."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise argparse.ArgumentTypeError("warehouse times have no time zone")
    return timestamp


def table_names(text: str) -> dict[str, str]:
    """Parse table name overrides, such as 'payments=billing.payments,blocklist=risk.devices'."""
    return dict(pair.split("=") for pair in text.split(","))


def _make_option(
    parse: Callable[[str], Any], help_text: str, required: bool = False
) -> dict[str, Any]:
    return {"type": parse, "help": help_text, "required": required}


# Scheduled runs must specify their dates and target explicitly, so those options have no default.
_OPTIONS = {
    "source": _make_option(
        str, "folder to read from, or several separated by commas", required=True
    ),
    "target": _make_option(str, "folder that the job publishes to", required=True),
    "run_time": _make_option(
        run_time, "time of the run, such as '2024-05-01 09:00'", required=True
    ),
    "first_run": _make_option(
        date.fromisoformat, "day of the first missed run", required=True
    ),
    "last_run": _make_option(
        date.fromisoformat, "day of the last missed run", required=True
    ),
    "first_day": _make_option(
        date.fromisoformat, "first day to compute", required=True
    ),
    "last_day": _make_option(date.fromisoformat, "last day to compute", required=True),
    "holdout_start": _make_option(
        date.fromisoformat, "first install day to score", required=True
    ),
    "schema": _make_option(str, "schema of the sources in the catalog", required=True),
    "table": _make_option(str, "name of the KPI table in the catalog", required=True),
    "names": _make_option(
        table_names, "sources with other names, such as 'payments=billing.paid'"
    ),
    "first_seen": _make_option(
        str, "folder in which first logins are kept between runs"
    ),
    "loaded_by": _make_option(
        run_time, "leave rows that arrived after this time for a later load"
    ),
    "cutoff": _make_option(
        run_time, "arrival time that divides the two loads", required=True
    ),
    "since": _make_option(date.fromisoformat, "first day of history to use"),
    "count": _make_option(int, "rows per group"),
    "version": _make_option(int, "number of the commit to read"),
    "files_per_batch": _make_option(int, "most files of a feed in one micro-batch"),
    "every": _make_option(str, "keep running at this interval, such as '5 minutes'"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the `command` to call, its arguments and `output`."""
    parser = argparse.ArgumentParser(
        prog="playtally", description="Daily app KPIs on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _session, *param_names = inspect.signature(command).parameters
        for name in param_names:
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[name])
        subparser.add_argument(
            "--output", help="new folder for the result, in place of a preview"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 on failure and 2 on a usage error."""
    args = vars(build_parser().parse_args(argv))
    command: Callable[..., DataFrame] = args.pop("command")
    output = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        spark = build_session(f"playtally {command.__name__}")
        if output is not None and Location(spark, output).exists():
            raise FileExistsError(f"the output folder {output} is already there")
        result_df = command(spark, **args)
        if output is None:
            result_df.show(_MAX_PREVIEW_ROWS)
        else:
            result_df.write.parquet(output)
    except Exception:
        log.exception("%s failed", command.__name__)
        return 1
    return 0
