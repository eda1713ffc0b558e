"""CLI with one subcommand per job, using the job's parameters as options and its docstring as help text."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from wellpanel.plans import (
    cleaning,
    correlation,
    decline,
    features,
    forecasts,
    production,
    refresh,
    sequences,
    statistics,
    trees,
    units,
    uploaded_panels,
    uploads,
)
from wellpanel.session import build_session
from wellpanel.sources.workspace import scratch_scope
from wellpanel.streaming import forecasts as forecast_streams
from wellpanel.streaming import landing, readings

_BATCH_MODULES = (
    uploads,
    units,
    cleaning,
    features,
    statistics,
    correlation,
    production,
    decline,
    refresh,
)
_MODEL_MODULES = (trees, sequences, uploaded_panels, forecasts)
_STREAM_MODULES = (landing, readings, forecast_streams)
_OPTION_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all well and upload jobs, keyed by name."""
    return discover_jobs(*_BATCH_MODULES, *_MODEL_MODULES, *_STREAM_MODULES)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI for the well analytics jobs."""
    run_command(
        "wellpanel", "Oil-well production analytics on Spark.", available_jobs(), argv
    )


def run_command(
    program: str,
    description: str,
    jobs: dict[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run the job named in ``argv``, then write its result to ``--result`` or show the first rows."""
    options = vars(_build_parser(program, description, jobs).parse_args(argv))
    job = jobs[options["job"]]
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wellpanel").setLevel(logging.INFO)

    job_kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(job)
    }
    spark = build_session(f"{program} {options['job']}")
    with scratch_scope(spark):
        result_df = job(spark, **job_kwargs)
        if options["result"]:
            result_df.write.parquet(options["result"])
        else:
            result_df.show()


def _build_parser(
    program: str, description: str, jobs: dict[str, Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        summary = job_doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job_doc)
        subparser.add_argument(
            "--result",
            help="a new folder for the returned table; without it, some rows are shown",
        )
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_OPTION_TYPES[next(iter(typing.get_args(annotation)), annotation)],
        required=required,
        default=default,
        help=None if required or default is None else f"default: {default}",
    )


def _resolve_argument(
    parameter: inspect.Parameter, options: dict[str, object]
) -> object:
    if dataclasses.is_dataclass(parameter.annotation):
        fields = dataclasses.fields(parameter.annotation)
        return parameter.annotation(
            **{field.name: options[field.name] for field in fields}
        )
    return options[parameter.name]
