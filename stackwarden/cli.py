"""Command-line interface with one subcommand per job and its keyword arguments as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Mapping, Sequence
from datetime import datetime
from enum import Enum
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from stackwarden import plans
from stackwarden.plans.common import JOBS, Job
from stackwarden.session import build_session

_PREVIEW_ROWS = 20

# Help text for shared options. Job-specific options are documented in each job's description.
_SHARED_HELP = {
    "as_of": "the moment that counts as now",
    "events_dir": "events stored by lifecycle_events, to use instead of the logs",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
    "layout": "the catalog's table layout",
    "log_files": "raw log files, globs or folders to search instead of the log_line table",
    "log_names": "how the names of each kind of log begin",
    "out": "the folder for the job's files and tables",
    "strict": "fail on a lookup with several rows instead of taking the least",
    "url_prefix": "what turns a handle into an address",
}


def get_all_jobs() -> dict[str, Job]:
    """Import all plan modules and return the registered jobs, keyed by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="stackwarden", description="Analytics for digital repositories on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job.run)
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and either save its result as Parquet or print a preview."""
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stackwarden").setLevel(logging.INFO)

    result = jobs[name].run(build_session(f"stackwarden {name}"), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(_PREVIEW_ROWS, truncate=80)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, source, *options = inspect.signature(job.run).parameters.values()
    now = datetime.now().replace(microsecond=0)
    parser.add_argument(source.name, **_get_argparse_kwargs(source.annotation))
    for option in options:
        required = option.name in job.required
        default = now if option.name == "as_of" else option.default
        help_text = _SHARED_HELP.get(option.name, "")
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=default,
            required=required,
            help=(
                help_text
                if required
                else f"{help_text} {_format_default_help(default)}"
            ),
            **_get_argparse_kwargs(option.annotation),
        )
    parser.add_argument(
        "--save", help="write the job's rows to this new folder as Parquet"
    )


def _format_default_help(default: Any) -> str:
    if default in (None, ()):
        return ""
    return f"(default: {default.name.lower() if isinstance(default, Enum) else '%(default)s'})"


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argparse_kwargs(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Sequence:
        return {"nargs": "+", "type": type_args[0]}
    if origin is Mapping:
        return {"type": _name_value_pairs, "metavar": "NAME=VALUE,..."}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is datetime:
        return {"type": datetime.fromisoformat}
    if issubclass(annotation, Enum):
        members = {member.name.lower(): member for member in annotation}
        return {
            "type": lambda text: members.get(text, text),
            "choices": list(annotation),
            "metavar": "|".join(members),
        }
    return {"type": annotation}


def _name_value_pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))
