"""CLI for listing and running jobs, running the rollup stream and collecting event logs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from callgauge.plans import Job, get_all_jobs
from callgauge.session import build_session
from callgauge.sources.log_files import ingest_log_lines
from callgauge.sources.tables import table_path, write_table
from callgauge.streaming.service import ServiceConfig, run_service


class UsageError(Exception):
    """Raised for invalid arguments or settings, before Spark is started."""


def list_jobs(arguments: argparse.Namespace) -> None:
    """Print each job's name and summary."""
    for name, job in sorted(arguments.jobs.items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def describe_job(arguments: argparse.Namespace) -> None:
    """Print a job's description and its settings with their defaults."""
    job = arguments.jobs[arguments.job]
    print(inspect.getdoc(job))
    for name, setting in _get_job_settings(job).items():
        defaults = (
            setting.default if isinstance(setting.default, tuple) else [setting.default]
        )
        print(f"  --set '{name}={','.join(map(str, defaults))}'")


def run_job(arguments: argparse.Namespace) -> None:
    """Run a job on a directory of tables, and save or show its result."""
    job = arguments.jobs[arguments.job]
    options = dict(_parse_setting(job, assignment) for assignment in arguments.set)
    if arguments.output_dir:
        if "output_dir" not in inspect.signature(job).parameters:
            raise UsageError(
                f"{arguments.job} stores nothing; use --save to keep its result"
            )
        options["output_dir"] = arguments.output_dir
    result = job(build_session(arguments.job), arguments.data_dir, **options)
    if arguments.save:
        write_table(result, arguments.save)
    else:
        result.show(truncate=40)


def run_stream(arguments: argparse.Namespace) -> None:
    """Run the rollup stream from a config file, restarting it on failure."""
    try:
        config = ServiceConfig.from_file(arguments.settings)
    except (OSError, ValueError) as error:
        raise UsageError(error) from error
    run_service(build_session(config.app_name, config.spark), config)


def collect_logs(arguments: argparse.Namespace) -> None:
    """Append new, completed Spark event logs from a directory to the event_log_lines table."""
    output_path = table_path(arguments.data_dir, "event_log_lines")
    ingest_log_lines(build_session("collect-logs"), arguments.log_dir, output_path)


def _get_job_settings(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    reserved = ("spark", "data_dir", "output_dir")
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in reserved
    }


def _parse_setting(job: Job, assignment: str) -> tuple[str, Any]:
    name, _, raw_value = assignment.partition("=")
    settings = _get_job_settings(job)
    if name not in settings:
        raise UsageError(
            f"{job.__name__} has no setting {name}; it has {list(settings)}"
        )
    try:
        return name, _parse_value(raw_value, settings[name].annotation)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from error


def _parse_value(text: str, target_type: Any) -> Any:
    """Parse ``text`` as ``target_type``. Lists are comma-separated; naive datetimes are UTC."""
    if get_origin(target_type) is UnionType:
        return None if text == "None" else _parse_value(text, get_args(target_type)[0])
    if get_origin(target_type) is Sequence:
        return [_parse_value(part, *get_args(target_type)) for part in text.split(",")]
    if target_type is datetime:
        dt = datetime.fromisoformat(text)
        return dt.replace(tzinfo=dt.tzinfo or UTC)
    if target_type is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError("give true or false")
        return text.lower() == "true"
    return date.fromisoformat(text) if target_type is date else target_type(text)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callgauge")
    parser.set_defaults(jobs=jobs)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    job_names = sorted(jobs)
    add_command("list", list_jobs)
    add_command("describe", describe_job).add_argument(
        "job", choices=job_names, metavar="job"
    )

    run_parser = add_command("run", run_job)
    run_parser.add_argument("job", choices=job_names, metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables and checkpoints"
    )
    run_parser.add_argument(
        "--save", help="a new folder for the result, which is otherwise shown"
    )
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="see describe"
    )

    add_command("stream", run_stream).add_argument(
        "settings", help="a file like conf/rollups.toml"
    )

    collect_parser = add_command("collect-logs", collect_logs)
    collect_parser.add_argument(
        "log_dir", help="the folder that spark.eventLog.dir names"
    )
    collect_parser.add_argument("data_dir", help="the folder of tables to add it to")
    collect_parser.add_argument(
        "--append", action="store_true", help="implied: new files are added"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callgauge").setLevel(logging.INFO)
    parser = _build_parser(jobs or get_all_jobs())
    arguments = parser.parse_args(argv)
    try:
        arguments.action(arguments)
    except UsageError as error:
        parser.error(str(error))
