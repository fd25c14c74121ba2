"""Tests for the corpus job CLI."""

import runpy
from unittest.mock import patch


def test_job_saves_result(spark, tiny, tmp_path):
    with patch(
        "sys.argv",
        ["riskloom.llm", "benchmark_overlap", tiny, "--save", f"{tmp_path}/overlap"],
    ):
        runpy.run_module("riskloom.llm", run_name="__main__")
    assert spark.read.parquet(f"{tmp_path}/overlap").count() == 200
