"""Command-line interface: `python -m shoptrail JOB --data-dir FOLDER [options]`.

Each job's keyword-only parameters are exposed as options of its subcommand.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from shoptrail.jobs import JOBS
from shoptrail.runtime import build_session


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_key_value,
            help="a Spark setting, as KEY=VALUE",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the returned rows to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print without --save",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    save_path = options.pop("save")
    show_limit = options.pop("show")
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    result = job(spark, options.pop("data_dir"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_limit, truncate=60)


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = "--" + name.replace("_", "-")
        if name == "task_id":
            subparser.add_argument(
                name,
                nargs="?",
                help="the task to run; without a runnable one, nothing is done",
            )
        elif name == "day":
            subparser.add_argument(flag, help="yyyy-MM-dd (default: the current day)")
        elif name == "output_dir":
            subparser.add_argument(
                flag, required=True, help="folder of the stored tables"
            )
        elif name == "every":
            subparser.add_argument(
                flag,
                help="keep running and start a batch this often, e.g. '30 seconds'",
            )
        elif isinstance(default, bool):
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
