from datetime import date
from pathlib import Path

import pytest

from recoup import catalog, cli
from tests.support.compare import collect_sorted_rows


def test_every_query_has_subcommand_with_help(capsys):
    for name in catalog.queries():
        with pytest.raises(SystemExit) as exc_info:
            cli.main([name, "--help"])
        assert (
            exc_info.value.code == 0 and "--data-dir" in capsys.readouterr().out
        ), name


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.queries() if f"| `{name}` |" not in readme] == []


def test_run_date_defaults_to_today_and_as_of_to_yesterday():
    parser = cli.build_parser(today=date(2024, 5, 1))
    assert parser.parse_args(["daily_close_run", "--data-dir", "in"]).run_date == date(
        2024, 5, 1
    )
    assert parser.parse_args(["post_upgrade_deals", "--data-dir", "in"]).as_of == date(
        2024, 4, 30
    )


def test_options_are_passed_to_job(spark, sample_dir, output_dir):
    date_args = ["--run-date", "2019-03-12", "--lag", "2"]
    correction_args = ["--corrections", "missing_slot_as_zero", "every_history_file"]
    path_args = ["--data-dir", sample_dir, "--save-as", output_dir]
    cli.main(["payback_report", *date_args, *correction_args, *path_args])
    report_df = spark.read.parquet(output_dir)
    assert ("ads", 88, 23) in collect_sorted_rows(
        report_df, "line", "total_revenue", "day_revenue"
    )


def test_result_is_printed_when_not_saved(spark, sample_dir, capsys):
    cli.main(["cohort_membership", "--data-dir", sample_dir, "--cohorts", "17"])
    stdout = capsys.readouterr().out
    assert "dd04" in stdout and "aa01" not in stdout
