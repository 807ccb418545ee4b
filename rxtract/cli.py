"""Run a job from the command line: ``python -m rxtract JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from rxtract.plans import jobs
from rxtract.session import build_session
from rxtract.sources.workspace import Workspace


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the named job, and write its result to ``--output`` or show its first rows."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data_dir")
    output_path = options.pop("output")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rxtract").setLevel(logging.INFO)

    spark = build_session(f"rxtract {job.__name__}")
    if location := options.pop("location", None):
        options["namespace"] = Workspace(
            spark, options["namespace"], location
        ).namespace
    result_df = job(spark, data_dir, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="rxtract")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((offered or jobs()).items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=20, help="rows to show without --output"
    )
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, default=parameter.default, **_infer_option_kwargs(parameter)
            )
    if "namespace" in parameters:
        parser.add_argument("--location", help="where a new namespace keeps its tables")


def _infer_option_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    """Infer ``add_argument`` kwargs from a parameter's default, falling back to its annotation."""
    default = parameter.default
    if default is parameter.empty:
        return {"type": parameter.annotation, "required": True}
    optional_type = get_args(parameter.annotation)[0] if default is None else None
    if callable(default) or get_origin(optional_type) is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    if optional_type:
        return {"type": optional_type}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+", "help": "default: %(default)s"}
    return {"type": type(default), "help": "default: %(default)s"}
