"""Run a built-in job from the command line: ``python -m tabweave JOB INPUT [--output FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tabweave.plans import (
    csv_input,
    datasets,
    feature_graphs,
    instance_graphs,
    models,
    preparation,
    statistics,
    stored_graph,
    streams,
)
from tabweave.session import build_session
from tabweave.settings import RunSettings
from tabweave.sources.output import OutputFolder

_JOB_MODULES = (
    csv_input,
    preparation,
    statistics,
    feature_graphs,
    instance_graphs,
    stored_graph,
    datasets,
    streams,
    models,
)

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    program: str = "tabweave",
) -> None:
    """Run the job, write its result to the ``<job>/result`` table in the output folder, and show the first rows."""
    parser = _build_parser(jobs, program)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown_options := [name for name in options if name not in job_params]:
        parser.error(
            f"{args.job} does not take {unknown_options}; it takes {job_params}"
        )
    settings = RunSettings.from_file(args.settings) if args.settings else RunSettings()
    if "settings" not in job_params and settings != RunSettings(
        settings.input, settings.output
    ):
        parser.error(
            f"{args.job} takes only its input and output from a settings file; it takes {job_params}"
        )
    if not (input_path := args.input or settings.input):
        parser.error("name the input, here or in the settings file")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabweave").setLevel(logging.INFO)
    spark = build_session(f"{program} {args.job}", args.master)
    output = OutputFolder(spark, args.output or settings.output)
    options |= {
        name: value
        for name, value in (("output", output.path), ("settings", settings))
        if name in job_params
    }
    output.write(f"{args.job}/result", job(spark, input_path, **options)).show(
        truncate=40
    )


def _build_parser(jobs: Mapping[str, Job], program: str) -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "input",
        nargs="?",
        help="the folder of Parquet tables, or for CSV jobs the landing folder",
    )
    parser.add_argument(
        "--output",
        help="where to store results; by default a new folder under spark.checkpoint.dir",
    )
    parser.add_argument(
        "--settings", help="a TOML file with the input, the output, and run settings"
    )
    parser.add_argument(
        "--set",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    return parser


def _option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
