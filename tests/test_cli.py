from unittest.mock import create_autospec

import pytest

from repotide import cli
from tests.support import get_data_folder, make_response, responses, rows


@pytest.fixture
def command(warehouse):
    def run(*args):
        namespace_args = [
            "--raw-namespace",
            warehouse.raw_namespace,
            "--mart-namespace",
            warehouse.mart_namespace,
        ]
        return cli.main([*args, "--warehouse", warehouse.root, *namespace_args])

    return run


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def landing(spark, tmp_path):
    star = {"starred_at": "2026-01-01T00:00:00Z", "user": {"id": 1}}
    responses(spark, [make_response("stargazers", [star])]).write.parquet(
        str(tmp_path / "landing/responses/1")
    )
    return str(tmp_path / "landing")


def test_import_refresh_check_and_compact(spark, warehouse, command, landing, capsys):
    assert command("import", get_data_folder("sf0.001")) == 0
    assert command("refresh", "--landing", landing) == 0
    yearly_df = spark.table(f"{warehouse.mart_namespace}.fct_star_growth_yearly")
    assert rows(yearly_df.filter("repo = 'a/a'")) == [("a/a", 2026, 1, 1)]
    assert command("check") == 1, "the sample tables have repeated stars"

    n_stars = spark.table(f"{warehouse.raw_namespace}.stg_stargazers").count()
    command("compact", "--resources", "stargazers")
    assert spark.table(f"{warehouse.raw_namespace}.stg_stargazers").count() == n_stars
    capsys.readouterr()
    command("superseded")
    superseded = [
        line.split("/raw/")[1] for line in capsys.readouterr().out.splitlines()
    ]
    assert [folder.rpartition("/_bucket=")[0] or folder for folder in superseded] == [
        "stargazers/_batch=00000001-full/_table=stargazers",
        "stargazers/_batch=00000002-add",
    ], "only the bucket that gained a star is merged"


def test_write_commands_update_catalog_tables(
    spark, warehouse, command, landing, tmp_path
):
    def read_raw_column(table, column):
        return rows(spark.table(f"{warehouse.raw_namespace}.{table}"), column)

    command("ingest", "--landing", landing, "--hints", "stargazers.weight=double")
    assert read_raw_column("stargazers", "user_id") == [(1,)] and read_raw_column(
        "stargazers", "weight"
    ) == [(None,)]

    second_load = [
        make_response("stargazers", [], load_id=2),
        make_response("commits", [{"sha": "a"}], load_id=2),
    ]
    responses(spark, second_load).write.parquet(str(tmp_path / "landing/responses/2"))
    command("backfill-commits", "--landing", landing)
    assert read_raw_column("commits", "sha") == [("a",)]
    command("sync-stars", "--landing", landing)
    assert read_raw_column("stargazers", "user_id") == []


def test_reports_receive_required_arguments_and_are_published(
    spark, warehouse, command, landing, monkeypatch
):
    command("ingest", "--landing", landing, "--resources", "stargazers")
    command("report", "audience_sketches")
    command("report", "repo_scorecard", "--as-of", "2026-01-02")
    assert rows(
        spark.table(f"{warehouse.mart_namespace}.repo_scorecard"), "repo", "stars_30d"
    ) == [("a/a", 1)]

    monkeypatch.setattr(cli, "publish_table", lambda df, name, namespace: df)
    for name, report in dict(cli.REPORTS).items():
        monkeypatch.setitem(cli.REPORTS, name, create_autospec(report))
        command("report", name, "--landing", landing)
        cli.REPORTS[name].assert_called_once()
