import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtally.cli import build_parser, main
from playtally.commands import COMMANDS
from playtally.jobs.sql import DAILY_KPI_REFRESH_SQL
from tests.support.comparing import assert_matches_sql
from tests.support.warehouses import read_table, split_into_files, write_warehouse

PROJECT_ROOT = Path(__file__).parents[1]


def build_refresh_args(source, target):
    options = ["--source", source, "--target", target, "--run-time", "2024-05-01 09:00"]
    return ["daily_kpi_refresh", *options]


def test_refreshes_and_exports_kpi_table(spark, odd_source, target, tmp_path):
    export_path = str(tmp_path / "export")
    assert main(build_refresh_args(odd_source, target)) == 0
    assert main(["read_published", "--source", target, "--output", export_path]) == 0
    exported_df = spark.read.parquet(export_path).drop("run_day")
    assert_matches_sql(exported_df, odd_source, DAILY_KPI_REFRESH_SQL)
    assert main(["read_published", "--source", target, "--output", export_path]) == 1


def test_missing_source_column_exits_with_error_without_publishing(tmp_path, target):
    source = write_warehouse(tmp_path / "warehouse")
    invalid_payments = read_table(source, "payments").drop_columns("amount_paid")
    pq.write_table(invalid_payments, f"{source}/payments.parquet")
    command = [sys.executable, "-m", "playtally", *build_refresh_args(source, target)]
    process = subprocess.run(
        command, cwd=PROJECT_ROOT, capture_output=True, text=True, timeout=300
    )
    assert process.returncode == 1
    assert "amount_paid is missing" in process.stderr
    assert not Path(target).exists()


@pytest.mark.parametrize("position", range(3))
@pytest.mark.parametrize("fault", ["missing", "double"])
def test_schema_mismatch_in_any_file_prevents_publishing(
    spark, tmp_path, target, caplog, position, fault
):
    source = write_warehouse(tmp_path / "warehouse", payments=[{"payment_id": 1}])
    parts = [read_table(source, "payments")] * 3
    parts[position] = parts[position].drop_columns("amount_paid")
    if fault == "double":
        parts[position] = parts[position].append_column("amount_paid", [[5.0]])
    split_into_files(source, "payments", parts)
    assert main(build_refresh_args(source, target)) == 1
    assert f"amount_paid is {fault}" in caplog.text
    assert not Path(target).exists()


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["daily_kpi_refresh", "--source", "in", "--target", "out"],
        ["daily_kpi_refresh", "--source", "in", "--run-time", "2024-05-01"],
        ["kpi_cards", "--source", "in", "--run-time", "2024-05-01 09:00+02:00"],
    ],
    ids=["no command", "no run time", "no target", "zoned run time"],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_all_commands_are_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (PROJECT_ROOT / "README.md").read_text()
    for command in COMMANDS:
        assert command.__name__ in help_text
        assert f"`{command.__name__}`" in readme
