"""Test that the CLI dispatches to jobs with the correct arguments."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from plumbline import cli
from plumbline.sources.warehouse import Warehouse


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_cli_option(command, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([command, "--help"])
    help_text = capsys.readouterr().out
    for name, parameter in inspect.signature(cli.COMMANDS[command]).parameters.items():
        if name != "spark" and parameter.default is parameter.empty:
            assert f"--{name.replace('_', '-')}" in help_text


def test_schedule_model_training_requires_test_split(spark):
    with pytest.raises(SystemExit, match="--test-from"):
        cli.main(
            [
                "train",
                "--model",
                "stage-duration",
                "--input-folder",
                "in",
                "--output-folder",
                "out",
            ]
        )


def test_parses_per_project_dates():
    folder_args = ["--input-folder", "in", "--warehouse-folder", "out"]
    options = ["--projects", "A", "B", "--project-dates", "A=2026-06-08,B=2026-06-09"]
    parsed = cli.build_parser().parse_args(["refresh-projects", *folder_args, *options])
    assert parsed.project_dates == {"A": date(2026, 6, 8), "B": date(2026, 6, 9)}


def test_query_writes_results_for_reference_date(spark, tiny_data, tmp_path):
    output_folder = str(tmp_path / "kpis")
    options = [
        "--input-folder",
        tiny_data,
        "--output-folder",
        output_folder,
        "--ref-date",
        "1970-01-01",
    ]
    cli.main(["query", "--query", "schedule_kpis", *options])
    assert {row.due for row in spark.read.parquet(output_folder).collect()} == {0}


def test_follow_and_export_commands_update_warehouse(
    spark, tiny_data, tmp_path, capsys
):
    warehouse_args = ["--warehouse-folder", str(tmp_path)]
    cli.main(
        ["follow", "--stream", "requests", "--input-folder", tiny_data, *warehouse_args]
    )
    cli.main(
        [
            "export-actions",
            "--output-folder",
            str(tmp_path / "exports"),
            *warehouse_args,
        ]
    )
    assert str(tmp_path / "exports") in capsys.readouterr().out
    actions_df = Warehouse(spark, str(tmp_path)).read("actions")
    assert (
        actions_df.count() == actions_df.filter("exported_at IS NOT NULL").count() > 0
    )
