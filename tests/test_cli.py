"""Test CLI argument parsing and job output."""

import pytest

from furlong import cli
from tests.compare import assert_tables_equal, run_reference_sql


def parse_job_arguments(command: str) -> dict:
    args = cli.build_parser(cli.get_available_jobs()).parse_args(command.split())
    return cli.build_job_kwargs(cli.get_available_jobs()[args.job], vars(args))


def test_job_receives_only_accepted_arguments():
    kwargs = parse_job_arguments("trailing_form in out --min-starts 0")
    assert kwargs == {"data_dir": "in", "min_starts": 0}


def test_result_is_stored_under_job_name(tiny_dir, store):
    cli.main(["favourite_backtest", tiny_dir, store.path])
    assert_tables_equal(
        store.read("favourite_backtest"),
        run_reference_sql("favourite_backtest", tiny_dir),
    )
