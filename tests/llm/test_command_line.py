"""Tests for the command-line interface to the corpus jobs."""

import pytest

from wellpanel.llm.__main__ import main


def test_job_receives_options_and_writes_result(spark, sample_dir, tmp_path):
    main(
        [
            "token_counts",
            "--data-dir",
            sample_dir,
            "--limit",
            "300",
            "--result",
            f"{tmp_path}/counts",
        ]
    )
    rows = spark.read.parquet(f"{tmp_path}/counts").collect()
    assert {(row.n_tokens > 300, row.over_limit) for row in rows} == {
        (True, True),
        (False, False),
    }


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {"near_duplicates", "page_texts", "personal_data"} <= set(
        capsys.readouterr().out.split()
    )
