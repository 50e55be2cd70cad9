"""Tests for the command-line interface."""

import pytest

from holdshort.cli import get_all_jobs, main
from holdshort.sources.outputs import OutputFolder


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_all_jobs())


def test_run_publishes_report_under_job_name(spark, small_data, tmp_path):
    main(
        [
            "run",
            "feature_quantiles",
            small_data,
            str(tmp_path),
            "--features",
            "distance",
        ]
    )
    report = OutputFolder(spark, str(tmp_path)).latest().read("feature_quantiles")
    assert [row.feature for row in report.collect()] == ["distance"] * 3


def test_run_passes_output_dir_to_job_that_writes_its_own_outputs(
    spark, small_data, tmp_path
):
    main(["run", "rejected_flights", small_data, str(tmp_path)])
    assert OutputFolder(spark, str(tmp_path)).latest().read("quarantine").count() > 0


def test_run_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "class_weights", "data", "output", "--round-limit", "5"])
    assert "class_weights does not take --round-limit" in capsys.readouterr().err
