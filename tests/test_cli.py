"""The command line: list jobs, run one job into a new folder, refuse existing output."""

from __future__ import annotations

import pytest

from segmenta.__main__ import main

from shared import data_dir


def test_lists_jobs(capsys):
    assert main(["jobs"]) == 0
    names = capsys.readouterr().out.split()
    assert "build_profiles" in names and "stream_purchase_summary" in names


def test_runs_one_job(spark, tmp_path):
    out = str(tmp_path / "hv")
    assert main(["job", "high_value_buyers", "--source", data_dir("sf0.001"), "--output", out,
                 "--day", "20240315"]) == 0
    assert spark.read.parquet(out).columns == ["scode", "price"]
    with pytest.raises(Exception):
        main(["job", "high_value_buyers", "--source", data_dir("sf0.001"), "--output", out])


def test_refuses_a_day_that_the_job_cannot_take(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["job", "match_any", "--source", str(tmp_path), "--output", str(tmp_path / "out"), "--day", "20240315"])
    assert "takes no --day" in capsys.readouterr().err
