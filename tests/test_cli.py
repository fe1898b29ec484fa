from types import SimpleNamespace

import pytest

from aerolag import cli
from aerolag.jobs import daily, distances, legs, requests, training
from aerolag.jobs.deployment import deployment_path
from aerolag.jobs.site import SiteSummaries
from aerolag.streaming.responses import LatestResponses
from aerolag.streaming.scoring import RequestScorer
from tests.support import collect_sorted_rows, collect_column


@pytest.fixture
def run(spark, workspace, small_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--base-path",
        workspace.base_path,
        "--data-dir",
        small_dir,
        "--namespace",
        workspace.namespace,
    ]
    return lambda command: cli.main([*options, *command.split()])


def test_batch_pipeline_from_raw_flights_to_daily_results(run, workspace):
    run("extract-features --fraction 0.5")
    run("retrain")
    run("load-distances")
    run("enqueue tasks")
    run("enqueue forms")
    for step in ("fetch-days", "score-days", "load-days"):
        run(f"{step} 2024-12-20")
    run("backfill --first-day 2024-12-20 --last-day 2024-12-21")

    results_df = daily.result_collection(workspace).read()
    assert training.training_runs(workspace).read().count() == 1
    assert {day.isoformat() for day in collect_column(results_df, "result_day")} == {
        "2024-12-20",
        "2024-12-21",
    }
    source_keys = collect_sorted_rows(results_df, "source_kind", "source_id")
    assert len(source_keys) == len(set(source_keys)) and {
        kind for kind, _ in source_keys
    } == {"task", "form"}


def test_streaming_pipeline_from_forms_to_latest_responses(run, trained_workspace):
    requests_path = requests.request_topic(trained_workspace).path
    responses_path = trained_workspace.path("topics", "responses")
    run("load-distances")
    run("publish-forms")
    run(
        f"stream score --requests {requests_path} --responses {responses_path} --catch-up"
    )
    run(f"stream latest-responses --responses {responses_path} --catch-up")
    run("compact latest-responses")
    latest_rows = collect_sorted_rows(
        LatestResponses(trained_workspace).table.read(), "uuid", "prediction"
    )
    assert latest_rows and latest_rows == collect_sorted_rows(
        RequestScorer(trained_workspace).table.read(), "uuid", "prediction"
    )


def test_table_maintenance_commands(run, workspace):
    run("export-distances")
    run(f"load-distances --file {distances.distance_export_path(workspace)}")
    loaded_rows = collect_sorted_rows(distances.distance_table(workspace).read())
    for command in ("refresh-distances", "merge-reports", "rebuild-site", "compact"):
        run(command)
    assert (
        loaded_rows
        and collect_sorted_rows(distances.distance_table(workspace).read())
        == loaded_rows
    )
    assert (
        legs.leg_table(workspace).read().count()
        and SiteSummaries(workspace).fleets().count()
    )


def test_find_and_plan_commands(run, spark, tmp_path, capsys):
    run("find flights carrier=q7 --start 15")
    assert "|16 " in capsys.readouterr().out
    run(f"plan longest_routes --output {tmp_path}/routes")
    assert spark.read.parquet(f"{tmp_path}/routes").count() == 100
    with pytest.raises(SystemExit):
        run("find flights q7")


def test_scoring_with_deployed_model_and_custom_storage_formats(
    run, spark, workspace, small_dir, tmp_path, capsys
):
    model_option = f"--shipped-model {deployment_path(workspace)}"
    results_option = f"--results format=orc path={tmp_path}/results"
    run(f"deploy-model {small_dir}")
    run("enqueue tasks")
    run(
        f"backfill {model_option} {results_option} --queue path={requests.request_queue(workspace).path}"
    )
    run(f"show-results 2024-12-20 {results_option}")
    assert "Slightly" in capsys.readouterr().out and list(
        tmp_path.glob("results/*/*.orc")
    )

    run(
        f"stream score --catch-up {model_option} --mirror format=json path={tmp_path}/mirror compression=gzip"
    )
    assert spark.read.json(f"{tmp_path}/mirror/*.gz").count()
    run("status unknown")
    assert "WAIT" in capsys.readouterr().out


def test_running_on_cluster_requires_base_path(monkeypatch, capsys):
    monkeypatch.setattr(
        cli,
        "build_session",
        lambda: SimpleNamespace(sparkContext=SimpleNamespace(master="yarn")),
    )
    with pytest.raises(SystemExit):
        cli.main(["rebuild-site"])
    assert "all executors share" in capsys.readouterr().err
