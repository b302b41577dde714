"""Command-line interface: ``python -m stockwright JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, time
from pathlib import Path

from stockwright.plans.registry import JOBS
from stockwright.session import build_session
from stockwright.settings import Settings
from stockwright.sources.reports import Reports

# Job-specific options, added only to jobs that have a parameter with the same name.
_JOB_OPTIONS = {
    "redo": {"action": "store_true", "help": "also replace what is already published"},
    "first": {"type": date.fromisoformat, "help": "first report date"},
    "last": {"type": date.fromisoformat, "help": "last report date"},
    "checks": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "times to check at",
    },
    "model": {"help": "folder of a stored model to apply, instead of training one"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    overrides = json.loads(args.rules.read_text("utf-8")) if args.rules else {}
    settings = Settings.from_json(
        {**overrides, "as_of": args.as_of, "output_dir": args.output}
    )

    spark = build_session(args.master)
    job_kwargs = {name: getattr(args, name) for name in _JOB_OPTIONS if name in args}
    result_df = JOBS[args.job](spark, args.input, settings, **job_kwargs)
    if args.save_result:
        result_df = Reports.of(spark, settings).publish(
            f"results/{args.job}", result_df
        )
    result_df.show()


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder that holds the input")
    common.add_argument(
        "--output", required=True, help="folder for reports and stored tables"
    )
    common.add_argument(
        "--as-of",
        type=_parse_as_of,
        default=str(date.today()),
        help="time of the run; a date alone means its noon (default: today)",
    )
    common.add_argument("--rules", type=Path, help="JSON file of settings to change")
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--save-result",
        action="store_true",
        help="also write the result as a CSV under results/",
    )

    parser = argparse.ArgumentParser(prog="stockwright", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for option, option_kwargs in _JOB_OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(f"--{option}", **option_kwargs)
    return parser


def _parse_as_of(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to noon when no time is given.

    Promotions end at midnight, so a run at exactly midnight would count an extra day for them.
    """
    try:
        return datetime.combine(date.fromisoformat(text), time(12))
    except ValueError:
        return datetime.fromisoformat(text)
