"""End-to-end tests for the command-line interface."""

import json

import pytest

from chartcue import jobs
from chartcue.catalog import QUERIES
from chartcue.cli import main
from chartcue.sources.delimited import read_delimited
from chartcue.sources.schemas import REPORT_SCHEMA
from tests.support.compare import assert_matches_spec

PINNED = ("--run-time", "2024-01-16T06:00")


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_list_shows_every_query_with_full_sentence_summary(run):
    summaries = dict(
        line.strip().split(": ", 1) for line in run("list").splitlines() if ": " in line
    )
    assert summaries.keys() == QUERIES.keys()
    assert [
        name for name, summary in summaries.items() if not summary.endswith(".")
    ] == []


def test_daily_workflow_end_to_end(spark, run, tangled, tmp_path):
    days_args = ("--days", "2024-01-12", "2024-01-15")
    run("load-history", tangled, tmp_path, "--days", "2024-01-15", "2024-01-15")
    daily_output = run("daily", tangled, tmp_path, "--history", tmp_path, *PINNED)
    assert daily_output == "delivered 2024-01-15\n"
    assert run("backfill", tangled, tmp_path, *days_args) == "delivered 3 days\n"
    assert run("recover", tangled, tmp_path, *days_args) == "issued 0 corrections\n"
    assert run("merge", tmp_path, *days_args) == "merged 4 days\n"
    merged_df = jobs.coder_table(spark, str(tmp_path)).read()
    assert_matches_spec(merged_df, tangled, "report_table_upsert")


@pytest.mark.parametrize(
    ("options", "spec"),
    [
        (["--finalized"], "finalized_notes_report"),
        (["--window", "2023-12-01", "2024-01-14T17:59:59.997"], "report_for_window"),
    ],
)
def test_report_accepts_finalized_or_window_option(
    spark, run, tangled, tmp_path, options, spec
):
    run("report", tangled, tmp_path / "out", *PINNED, *options)
    assert_matches_spec(
        read_delimited(spark, str(tmp_path / "out"), REPORT_SCHEMA), tangled, spec
    )


def test_query_applies_site_rules_file(spark, run, tangled, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"no_division_label": "Unassigned"}))
    run(
        "query",
        "provider_division",
        tangled,
        "--rules",
        rules_path,
        "--output",
        tmp_path / "out",
    )
    divisions = {
        row.division for row in spark.read.parquet(str(tmp_path / "out")).collect()
    }
    assert "Unassigned" in divisions


def test_stream_resumes_on_restart(run, tangled, tmp_path):
    first_output = run("stream", "stream_distinct_changes", tangled, tmp_path)
    assert run("stream", "stream_distinct_changes", tangled, tmp_path) == first_output


def test_query_applies_window_option(run, tangled):
    window_args = ("--window", "2024-01-09", "2024-01-11")
    output = run("query", "report_for_window", tangled, *PINNED, *window_args)
    assert "|2024-01-09 00:00:00|2024-01-11 00:00:00|" in output


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("daily {source} {folder} --history {folder}", "has not been loaded"),
        ("daily {folder} {folder}", "no source tables"),
        ("daily {source} {folder} --rules {folder}/site.json", "site.json"),
        ("backfill {source} {folder} --days 2024-01-01 9999-01-01", "has not ended"),
        ("query declared_notes {source} --output {folder}", "already exists"),
    ],
)
def test_invalid_input_exits_with_one_line_error(
    run, capsys, tangled, tmp_path, command, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        run(*command.format(source=tangled, folder=tmp_path).split())
    assert (
        exc_info.value.code == 1
        and complaint in capsys.readouterr().err.splitlines()[-1]
    )
    assert not list(tmp_path.iterdir())
