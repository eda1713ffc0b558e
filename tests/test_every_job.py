"""Tests for requirements common to all jobs: handling empty tables and running from the CLI."""

from datetime import date

import pytest

from tests.comparison import get_physical_plan
from tests.made_up import SCHEMAS, write_rows
from tests.sweeps import submit_for_selected_tests
from wellpanel import cli

JOBS = cli.available_jobs()


@pytest.fixture(scope="module")
def plans_and_rows(request, spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_rows(empty_dir, table_name, [])

    def run_job(name: str):
        result_df = JOBS[name](spark, str(empty_dir))
        return get_physical_plan(result_df), result_df.collect()

    return submit_for_selected_tests(request, run_job)


def test_job_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<row_id:bigint>" in get_physical_plan(
        JOBS["random_holdout"](spark, sample_dir)
    )


def test_cli_runs_job_with_options(spark, sample_dir, tmp_path):
    options = [
        "--data-dir",
        sample_dir,
        "--start",
        "2019-11-01",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["monthly_decline_panel", *options])
    months = {
        row.month_end for row in spark.read.parquet(f"{tmp_path}/result").collect()
    }
    assert months == {date(2019, 11, 30), date(2019, 12, 31)}


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
