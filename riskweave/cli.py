"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from riskweave import plans, streaming
from riskweave.session import build_session
from riskweave.sources.csv_files import write_csv

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions in ``plans`` and ``streaming`` that take ``spark, input_dir`` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "input_dir",
                ]
                if (
                    has_job_signature
                    and func.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = func
    return jobs


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse overrides like ``policy.thresholds.high=7`` into job kwargs. Other options keep their defaults."""
    overrides: dict[str, Any] = {}
    for assignment in assignments:
        path, _, raw_value = assignment.partition("=")
        *parents, leaf = path.split(".")
        node = overrides
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = raw_value
    return _apply_overrides(job.__kwdefaults__ or {}, get_type_hints(job), overrides)


def _apply_overrides(
    defaults: dict[str, Any], type_hints: dict[str, Any], overrides: dict[str, Any]
) -> dict[str, Any]:
    values = {}
    for name, override in overrides.items():
        if name not in defaults or isinstance(
            override, dict
        ) != dataclasses.is_dataclass(defaults[name]):
            raise ValueError(
                f"Can't set '{name}' like that; the options here are {defaults or 'none'}"
            )
        if isinstance(override, dict):
            config = defaults[name]
            values[name] = dataclasses.replace(
                config,
                **_apply_overrides(
                    vars(config), get_type_hints(type(config)), override
                ),
            )
        else:
            values[name] = _parse_value(override, type_hints[name])
    return values


def _parse_value(text: str, target_type: Any) -> Any:
    if get_origin(target_type) is tuple:
        return tuple(
            _parse_value(item, get_args(target_type)[0])
            for item in text.strip("[]").split(",")
        )
    if get_origin(target_type) is UnionType:
        return _parse_value(text, get_args(target_type)[0])
    if target_type is bool:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"'{text}' is neither true nor false")
        return text.lower() == "true"
    return (
        datetime.fromisoformat(text) if target_type is datetime else target_type(text)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and show or export its result."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="riskweave", description="Run a transaction-risk job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument("input_dir", help="folder of the raw tables")
        subparser.add_argument(
            "output_dir", nargs="?", help="folder in which jobs save their tables"
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a job option",
        )
        subparser.add_argument(
            "--csv",
            metavar="FOLDER",
            help="export the result to FOLDER/JOB instead of showing it",
        )
    args = parser.parse_args(argv)
    try:
        options = parse_job_options(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    result_df = jobs[args.job](
        build_session(f"riskweave {args.job}"),
        args.input_dir,
        args.output_dir,
        **options,
    )
    if args.csv:
        write_csv(result_df, f"{args.csv}/{args.job}")
    else:
        result_df.show()
