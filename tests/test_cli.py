"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from rxtract import cli
from rxtract.plans import jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert all(f"`{name}`" in jobs_doc for name in jobs())


def test_option_types_are_inferred_from_defaults():
    parse = cli.build_parser().parse_args
    assert parse(
        ["lexicon_threshold_sweep", "in", "--min-counts", "2", "5"]
    ).min_counts == [2, 5]
    assert parse(["fit_lexicon", "in", "--min-rate", "0.7"]).min_rate == 0.7
    assert (
        parse(["evaluate_on_imported_baseline", "in", "--model", "builtins:repr"]).model
        is repr
    )
    assert parse(["tuned_evaluation", "in", "--resume"]).resume is True
    assert (
        parse(["resumable_batch_inference", "in", "--model", "builtins:repr"]).model
        is repr
    )


def test_served_model_inference_requires_url(capsys):
    with pytest.raises(SystemExit):
        cli.main(["served_model_inference", "in"])
    assert "required: --url" in capsys.readouterr().err


def test_prints_result_to_stdout(small_data, capsys):
    cli.main(["split_counts", small_data])
    assert "example_count" in capsys.readouterr().out


def test_writes_result_and_tables_to_configured_locations(spark, small_data, tmp_path):
    output_dir = tmp_path / "result"
    workspace_dir = tmp_path / "project"
    output_args = [
        "--output",
        str(output_dir),
        "--namespace",
        "cli_project",
        "--location",
        str(workspace_dir),
    ]
    cli.main(["fit_lexicon", small_data, "--min-count", "5", *output_args])
    assert (
        min(row.use_count for row in spark.read.parquet(str(output_dir)).collect()) == 5
    )
    assert (
        spark.catalog.tableExists("cli_project.lexicon")
        and (workspace_dir / "tables").is_dir()
    )
