"""CLI entry point: ``python -m gradewright JOB ARGUMENTS``. Arguments are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from gradewright.catalogue import FILE_JOBS, QUERIES
from gradewright.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gradewright", description="Profile, clean, explore and model student records."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in (*FILE_JOBS, *QUERIES):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(job.__name__, help=summary, description=description),
            job,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            arg_type = str if parameter.default is None else type(parameter.default)
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=arg_type,
                default=parameter.default,
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new folder"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print unless saving",
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_setting,
        action="append",
        help="a Spark setting",
    )
    parser.set_defaults(job=job)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, output_path, n_rows, spark_configs = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gradewright").setLevel(logging.INFO)
    result_df = job(build_session(dict(spark_configs or ())), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows)
