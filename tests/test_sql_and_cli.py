"""Test ad hoc SQL queries and the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from tests.building import snapshot
from tests.comparing import collect_rows
from trendlake import cli
from trendlake.jobs import JOBS
from trendlake.reports.adhoc import TABLES, adhoc_sql, sql_video_search


def test_adhoc_sql_exposes_all_tables_and_binds_parameters(spark, odd_data):
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name} WHERE region = :region) AS {name}"
        for name in TABLES
    )
    (row,) = collect_rows(
        adhoc_sql(spark, odd_data, f"SELECT {count_subqueries}", {"region": "us"})
    )
    assert list(row) == list(TABLES) and all(row.values())
    assert not adhoc_sql(spark, odd_data).isEmpty()


@pytest.mark.parametrize("word", ["' OR true --", "%", "_", ".*", "\\", ":first_day"])
def test_search_term_is_treated_as_literal(spark, inputs, word):
    videos = [
        snapshot("plain", title="plain"),
        snapshot("odd", title=f"a{word.upper()}b"),
    ]
    inputs.add(
        video_statistics=videos,
        raw_statistics=[],
        video_categories=[],
        chart_regions=[],
    )
    assert [
        row["video_id"]
        for row in collect_rows(sql_video_search(spark, inputs.path, word))
    ] == ["odd"]


def test_adhoc_sql_cannot_write_to_input_tables(spark, inputs):
    inputs.add(
        video_statistics=[], raw_statistics=[], video_categories=[], chart_regions=[]
    )
    with pytest.raises(AnalysisException):
        adhoc_sql(
            spark, inputs.path, "INSERT INTO chart_regions VALUES ('xx', 'Nowhere')"
        )


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    output_words = capsys.readouterr().out.split()
    assert all(name in output_words for name in JOBS)


def test_run_command_passes_parameters_and_saves_result(
    spark, inputs, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    inputs.add(video_statistics=[snapshot("most", views=2), snapshot("less", views=1)])
    lake_args = ["--lake", str(tmp_path / "lake"), "--database", "cli_test"]
    cli.main(
        [
            "run",
            "top_videos_report",
            "--data",
            inputs.path,
            *lake_args,
            "--set",
            "n=1",
            "--save",
            "top",
        ]
    )
    assert "most" in capsys.readouterr().out

    attach_args = [*lake_args[:3], "cli_attached", "--attach", "top"]
    inputs.add(raw_statistics=[], video_categories=[], chart_regions=[])
    statement_arg = "statement=SELECT upper(video_id) FROM cli_attached.top"
    cli.main(
        [
            "run",
            "adhoc_sql",
            "--data",
            inputs.path,
            *attach_args,
            "--set",
            statement_arg,
        ]
    )
    assert "MOST" in capsys.readouterr().out

    cli.main(
        [
            "run",
            "refresh_daily_summary",
            "--data",
            inputs.path,
            *lake_args,
            "--set",
            "since=2024-01-01",
        ]
    )
    assert spark.table("cli_test.daily_summary").first().refresh_action == "inserted"


@pytest.mark.parametrize("arguments", ["", "--data d --set x=1", "--data d --save t"])
def test_rejects_invalid_arguments_before_starting_spark(arguments, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(["run", "trend_report", *arguments.split()])
