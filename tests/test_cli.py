from datetime import date

import pytest

from noticemart import Period, Settings, cli
from noticemart.plans.dashboard.marts import MATCHES
from noticemart.runs import Run
from tests.tables import collect_sorted_rows

DIR_ARGS = ["--data-dir", "in", "--output-dir", "out"]


def parse_job_arguments(command: str) -> dict:
    job, *options = command.split()
    return cli.build_job_kwargs(
        cli.build_parser().parse_args([job, *DIR_ARGS, *options])
    )


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


def test_parses_options_into_settings():
    assert parse_job_arguments(
        "monthly_close_run --tenants 9 7 --months 2016-01 2016-03 --no-adjust-takedowns"
    ) == {
        "data_dir": "in",
        "output_dir": "out",
        "settings": Settings(
            tenants=(7, 9), period=Period.months("2016-01", "2016-03")
        ),
        "adjust_takedowns": False,
        "correct_countries": False,
        "rebuild_year": False,
    }
    settings = parse_job_arguments(
        "daily_dashboard_run --as-of 2016-01-01 --period yesterday --hour-offset 0"
    )["settings"]
    assert settings == Settings(
        as_of=date(2016, 1, 1), period=Period.days(date(2015, 12, 31)), hour_offset=0
    )


def test_job_specific_parameters_are_exposed_as_options():
    job_kwargs = parse_job_arguments(
        "ops_metric_sheet --run-date 2016-03-03 --targets ugc_compliance=>=90%"
    )
    assert (job_kwargs["run_date"], job_kwargs["targets"]) == (
        date(2016, 3, 3),
        {"ugc_compliance": ">=90%"},
    )


@pytest.mark.parametrize(
    "options",
    ["--months 2016-13", "--days 2016-01-01 --period yesterday", "--targets nothing"],
)
def test_rejects_invalid_options(options):
    with pytest.raises(SystemExit):
        parse_job_arguments(f"ops_metric_sheet {options}")


def test_runs_job_from_command_line(spark, tables, output_dir, capsys):
    tables.set_with_dimensions(matched_videos=[{"created_at": "2016-03-01 07:30"}])
    cli.main(
        [
            "match_daily",
            "--data-dir",
            tables.path,
            "--output-dir",
            output_dir,
            "--hour-offset",
            "-7",
        ]
    )
    assert "2016-03-01" in capsys.readouterr().out
    assert collect_sorted_rows(
        Run.start(spark, tables.path, output_dir, Settings()).read(MATCHES),
        "report_day",
    ) == [("2016-03-01",)]
