"""Run any job from the command line. Its options are the keyword arguments of its function."""

import argparse
import inspect
import json
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from feedgauge.plans.experiments.units import Experiment
from feedgauge.registry import Job, discover_jobs
from feedgauge.session import build_session
from feedgauge.timeline import Period


def pair(text: str) -> tuple[int, int]:
    """Parse `CONTROL:TARGET` into a pair of group ids."""
    control, target = text.split(":")
    return int(control), int(target)


def experiment(text: str) -> Experiment:
    """Parse `CONTROL:TARGET@FIRST..LAST` into an `Experiment`."""
    groups, period = text.split("@")
    return Experiment(Period.parse(period), *pair(groups))


# Maps each option type to its parser and the metavar shown in the help text.
READERS: dict[type, tuple[Callable[[str], object], str]] = {
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "TEXT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    Period: (Period.parse, "FIRST..LAST"),
    tuple: (pair, "CONTROL:TARGET"),
    Experiment: (experiment, "CONTROL:TARGET@FIRST..LAST"),
    Mapping: (json.loads, "JSON"),
    Sequence: (json.loads, "JSON"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    `--today` and `--now` default to the current UTC date and time.
    """
    now = datetime.now(UTC).replace(microsecond=0)
    parser = argparse.ArgumentParser(prog="feedgauge", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument(
            "data_dir", help="the input tables: a folder, or catalog:NAMESPACE"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        _add_options(subparser, job, {"now": now, "today": now.date()})
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv`, and save or print its result."""
    options = vars(build_parser().parse_args(argv))
    job, output_path, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    result_df = job(build_session(job.__name__), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def _add_options(
    parser: argparse.ArgumentParser, job: Job, defaults: Mapping[str, date]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        option_type = parameter.annotation
        if option_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        is_sequence = typing.get_origin(option_type) is Sequence
        if is_sequence or isinstance(option_type, types.UnionType):
            option_type = typing.get_args(option_type)[0]
        converter, metavar = READERS[typing.get_origin(option_type) or option_type]
        parser.add_argument(
            flag,
            type=converter,
            nargs="+" if is_sequence else None,
            metavar=metavar,
            default=defaults.get(name, parameter.default),
            help="default: %(default)s",
        )
