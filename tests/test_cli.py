"""Test the CLI end to end with typical operator workflows."""

from uuid import uuid4

import pytest

from rackgauge import cli
from tests.builders import HOT, at, reading, make_raw_readings, values


@pytest.fixture
def command(spark):
    return lambda *args: cli.run(spark, cli.parse_arguments(list(map(str, args))))


@pytest.fixture
def ask(spark, command, tmp_path):
    def run_and_read_output(*args):
        output_path = tmp_path / uuid4().hex
        command(*args, "--output", output_path)
        return spark.read.parquet(str(output_path))

    return run_and_read_output


@pytest.fixture
def history(spark, tmp_path):
    path = str(tmp_path / "history")
    make_raw_readings(
        spark, [reading(minute, HOT) for minute in (0, 60, 120)] + [reading(180)]
    ).write.save(path)
    return path


def test_published_readings_are_ingested_and_queryable(
    command, ask, history, lake, tmp_path
):
    broker_args = ("--broker", tmp_path / "topics")
    lake_args = ("--lake", lake.root)
    command("publish", history, *broker_args)
    command("ingest", *broker_args, *lake_args, "--quarantine")
    command("watch", "rules", *broker_args, *lake_args)
    command("archive", *broker_args, *lake_args)
    command("compact", *lake_args)

    assert values(ask("latest", "temperature", *lake_args), "event_time") == [at(180)]
    assert (
        values(ask("stats", "temperature", *lake_args), "zone") == ["consumption"] * 3
    )
    assert ask("anomalies", *lake_args, "--start", "2025-01-01T01:00").count() == 2
    assert values(ask("repair", *lake_args), "n_added", "n_after") == [(0, 4)]
    assert ask("correct", *lake_args).isEmpty()
    command("rebuild", *lake_args)
    assert lake.consumption.read().count() == 4


def test_backfilled_lake_supports_queries_and_maintenance(
    command, ask, history, lake, tmp_path
):
    lake_args = ("--lake", lake.root)
    command("backfill", history, *lake_args)
    command("reports", tmp_path / "reports", *lake_args)
    command("isolate", *lake_args)

    assert len(list(tmp_path.glob("reports/*/*.csv"))) == 4
    assert values(lake.tagged.read(), "quality") == ["fault"] * 3 + ["ok"]
    count_sql = "SELECT count(*) AS n FROM curated WHERE sensor = :kind"
    assert values(
        ask("sql", count_sql, *lake_args, "--param", "kind", "temperature"), "n"
    ) == [4]
    assert ask("merge", history, *lake_args).isEmpty()
    assert values(ask("reflag", *lake_args), "n_changed") == [0]


def test_prints_result_when_no_output_path_is_given(command, fleet_dir, capsys):
    command("sensors")
    command("queries")
    command("query", "top_anomaly_hours", fleet_dir)
    stdout = capsys.readouterr().out
    assert "hPa" in stdout
    assert "top_anomaly_hours: The five hours" in stdout
    assert "|count|" in stdout


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["query", "no_such_query", "tables"])
    assert "invalid choice" in capsys.readouterr().err
