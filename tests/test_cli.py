"""Tests for the command-line interface."""

import pytest

from riskloom.cli import main
from riskloom.jobs import discover_jobs
from riskloom.sources.tables import QUOTES
from tests.support import assert_rows_equal, run_reference_sql


def test_every_job_has_a_subcommand_with_help(capsys):
    for arguments in ([], *([name] for name in discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
    help_text = capsys.readouterr().out
    assert all(
        option in help_text
        for option in (
            "--no-create-tables",
            "--as-of",
            "--lateness",
            "--database",
            "--target",
        )
    )


def test_advances_and_serves_snapshot(spark, tiny, tmp_path):
    snapshots_dir = str(tmp_path / "snapshots")
    output_dir = str(tmp_path / "quotes")
    main(["advance_snapshot", tiny, snapshots_dir, "2030-01-01T00:00:00+02:00"])
    main(
        [
            "serve",
            tiny,
            "quick_quote",
            QUOTES.path(tiny),
            "--snapshots",
            snapshots_dir,
            "--save",
            output_dir,
        ]
    )
    expected = run_reference_sql(tiny, "quick_quote")
    assert_rows_equal(
        spark.read.parquet(output_dir).select(*expected.column_names), expected
    )


def test_lists_definitions(tiny, capsys):
    main(["list_definitions", tiny])
    assert "premium_only" in capsys.readouterr().out
