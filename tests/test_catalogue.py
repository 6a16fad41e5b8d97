"""Tests that jobs are documented in the README and can be invoked by name from the CLI."""

from pathlib import Path

import pytest

from gradewright.catalogue import FILE_JOBS, QUERIES
from gradewright.cli import build_parser


def test_every_query_has_subcommand_requiring_only_data_dir():
    parser = build_parser()
    assert [
        parser.parse_args([query.__name__, "tables"]).job for query in QUERIES
    ] == list(QUERIES)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        job.__name__
        for job in (*FILE_JOBS, *QUERIES)
        if f"`{job.__name__}`" not in readme
    ] == []


def test_conf_option_requires_key_value_pair(capsys):
    assert build_parser().parse_args(
        ["ridge_fit", "tables", "--conf", "a.b=c=d"]
    ).conf == [("a.b", "c=d")]
    with pytest.raises(SystemExit):
        build_parser().parse_args(["ridge_fit", "tables", "--conf", "a.b"])
    assert "KEY=VALUE" in capsys.readouterr().err
