"""Run a job from the command line: ``python -m furlong JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from furlong import plans
from furlong.modelling.parameters import QUICK_SETTINGS, Settings
from furlong.periods import Period
from furlong.session import get_session
from furlong.sources.store import Store

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions in ``modules`` whose signature starts with ``spark, data_dir``."""
    jobs = {}
    for module in modules:
        for name, member in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(member).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = member
    return dict(sorted(jobs.items()))


def get_available_jobs() -> dict[str, Job]:
    """Return all jobs in ``furlong.plans``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return discover_jobs(*[importlib.import_module(info.name) for info in modules])


class _AsPeriod(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, Period(*values))


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a CLI option for each optional parameter of a job or its ``Settings``."""
    for name, parameter in inspect.signature(target).parameters.items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty or name == "output_dir":
            continue
        if isinstance(default, Settings):
            parser.add_argument(
                "--quick", action="store_true", help="2 trials and 10 trees"
            )
            _add_options(parser, Settings)
        elif isinstance(default, Period):
            parser.add_argument(
                option,
                nargs=2,
                type=date.fromisoformat,
                action=_AsPeriod,
                metavar=("START", "END"),
                help=f"default: {default.start} {default.end}; END is not included",
            )
        elif isinstance(default, int | float | str):
            parser.add_argument(option, type=type(default), help=f"default: {default}")
        elif isinstance(default, tuple):
            parser.add_argument(
                option, type=lambda text: tuple(text.split(",")), metavar="A,B"
            )
        elif parameter.annotation in (date, date | None):
            parser.add_argument(option, type=date.fromisoformat, metavar="YYYY-MM-DD")
        else:
            parser.add_argument(option)


def _get_parameter_defaults(job: Job) -> dict[str, object]:
    return {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }


def build_parser(available: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="furlong", description="Race analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in available.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output_dir", help="the folder to write tables to")
        _add_options(subparser, job)
    return parser


def build_job_kwargs(job: Job, options: dict[str, object]) -> dict[str, object]:
    """Convert parsed CLI options into keyword arguments for ``job``."""
    defaults = _get_parameter_defaults(job)
    kwargs = {name: value for name, value in options.items() if name in defaults}
    if "settings" in defaults:
        overrides = {
            field.name: options[field.name]
            for field in fields(Settings)
            if field.name in options
        }
        preset = QUICK_SETTINGS if "quick" in options else defaults["settings"]
        kwargs["settings"] = replace(preset, **overrides)
    return kwargs


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Run one job. If it does not write its own output, save the result under the job's name."""
    available = available or get_available_jobs()
    options = build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("furlong").setLevel(logging.INFO)
    spark, job = get_session(), available[options.job]
    kwargs = build_job_kwargs(job, vars(options))
    result = job(spark, **kwargs)
    if "output_dir" not in kwargs:
        result = Store(spark, options.output_dir).write(options.job, result)
    result.show()
