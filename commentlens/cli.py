"""Command-line interface: ``commentlens JOB DATA_DIR``, with one option per keyword-only job parameter."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args, get_origin

import commentlens
from commentlens.jobs import JOBS
from commentlens.session import build_session

# Option parsers for types that can't be constructed from a string. Callables are given as MODULE:NAME.
CONVERTERS = {datetime: datetime.fromisoformat, Callable: pkgutil.resolve_name}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, then show the first rows of its result or write the full result to Parquet."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(commentlens.__name__).setLevel(logging.INFO)

    job = jobs[args.job]
    spark = build_session(args.master, dict(args.conf))
    result_df = job(
        spark,
        args.data_dir,
        **{param.name: getattr(args, param.name) for param in _get_job_parameters(job)},
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.show, truncate=60)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="the folder that holds the input tables")
    common.add_argument(
        "--result",
        metavar="PATH",
        help="store the result as Parquet at this new location",
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many rows to print otherwise",
    )
    common.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_setting,
        action="append",
        default=[],
        help="Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog=commentlens.__name__, description=commentlens.__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        for param in _get_job_parameters(job):
            flag = f"--{param.name.replace('_', '-')}"
            kwargs = _get_argument_kwargs(param.annotation)
            subparser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_argument_kwargs(annotation: type) -> dict:
    base_type = get_origin(annotation) or annotation
    if base_type is UnionType:
        return _get_argument_kwargs(get_args(annotation)[0])
    if base_type is Sequence:
        return {"nargs": "+"} | _get_argument_kwargs(get_args(annotation)[0])
    return (
        {"action": "store_true"}
        if base_type is bool
        else {"type": CONVERTERS.get(base_type, base_type)}
    )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
