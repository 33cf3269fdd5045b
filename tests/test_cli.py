"""Tests for CLI options and exit codes."""

import pytest
from tests.support import values
from tillhouse.cli import CHECKS_FAILED, JOB_FAILED, main

pytestmark = pytest.mark.usefixtures("spark")


def test_options_are_passed_to_job(spark, corner_lake, warehouse_dir, tmp_path):
    path_args = ["--lake", corner_lake, "--warehouse", warehouse_dir]
    assert (
        main(
            [
                "refresh_layers",
                *path_args,
                "--layers",
                "silver",
                "gold",
                "--vip",
                "4999.99",
            ]
        )
        == 0
    )
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "segment_customer_list",
                *path_args,
                "--segment",
                "VIP",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert sorted(values(spark.read.parquet(output), "customer_id")) == [1, 2, 3, 4]


def test_failed_checks_are_listed_first_and_set_exit_code(
    capsys, corner_lake, corner_warehouse
):
    status = main(
        ["quality_report", "--lake", corner_lake, "--warehouse", corner_warehouse]
    )
    stdout = capsys.readouterr().out
    assert status == CHECKS_FAILED
    assert stdout.rindex("|fail ") < stdout.index("|warn ") < stdout.index("|pass ")


@pytest.mark.parametrize(
    ("as_of", "status"), [("2023-01-03", 0), ("2023-01-04", CHECKS_FAILED)]
)
def test_source_freshness_fails_only_past_error_threshold(corner_lake, as_of, status):
    assert main(["source_freshness", "--lake", corner_lake, "--as-of", as_of]) == status


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ([], "required: --report-date"),
        (["--warehouse", ""], "--warehouse: must not be empty"),
    ],
)
def test_missing_or_empty_option_is_rejected(capsys, corner_lake, options, complaint):
    with pytest.raises(SystemExit):
        main(["daily_report", "--lake", corner_lake, *options])
    assert complaint in capsys.readouterr().err


def test_failed_job_prints_error_to_stderr(capsys, tmp_path):
    assert main(["silver_sales", "--lake", str(tmp_path)]) == JOB_FAILED
    assert "no table shop_sales" in capsys.readouterr().err
