"""CLI tests, run in-process against the test Spark session."""

import re
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from cubemill import cli
from cubemill.cli import main
from cubemill.jobs import load_job_sql
from cubemill.jobs.catalog import JOBS
from cubemill.plans.presets import PAYMENT
from cubemill.sinks.declared import stored_types
from cubemill.sinks.serving import TRIPS_LAYOUT, ParquetStore
from cubemill.sinks.trips import open_archive_table
from cubemill.streaming.deployment import Deployment, Locations
from cubemill.streaming.keyed_trips import KeyedTrips
from tests.compare import assert_same_rows, connect_duckdb
from tests.made_up import add_to_log, arrow_table, line, message, trip


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    listed_jobs = [
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, description in listed_jobs] == list(JOBS)


def test_all_jobs_are_documented():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### (\w+)", guide, re.MULTILINE) == list(JOBS)


def test_run_command_writes_job_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "cube")
    main(["run", "cube_payment", "--data", awkward_dir, "--result", output_path])
    expected = connect_duckdb(awkward_dir).sql(load_job_sql("cube_payment"))
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_stream_replay_and_compact(spark, awkward_dir, tmp_path, capsys):
    common_args = [
        "--root",
        str(tmp_path),
        "--config",
        f"{awkward_dir}/cube_specs.parquet",
    ]
    command = [
        "stream",
        *common_args,
        "--log",
        f"{awkward_dir}/trip_messages.parquet",
        "--once",
    ]
    main([*command, "--preview"])
    assert "avg_total_amount" in capsys.readouterr().out
    main([*command, "--replay"])
    main(["compact", *common_args])
    assert f"{tmp_path}/cubes/payment/part-" in capsys.readouterr().out
    assert_same_rows(
        Deployment(spark, Locations.under(str(tmp_path))).serving_cells(),
        connect_duckdb(awkward_dir).sql(load_job_sql("stream_archive_and_cubes")),
    )


def test_strict_stream_exits_with_bad_line_position(spark, awkward_dir, tmp_path):
    log_path = f"{awkward_dir}/trip_messages.parquet"
    with pytest.raises(SystemExit, match=r"partition \d+, offset \d+, line \d+"):
        main(
            ["stream", "--root", str(tmp_path), "--log", log_path, "--once", "--strict"]
        )


def test_keyed_trip_table_is_dropped_only_with_drop_flag(spark, tmp_path):
    add_to_log(
        tmp_path / "log", [message(0, datetime(2016, 1, 1), line(total_amount=8))]
    )
    store = KeyedTrips(spark, str(tmp_path / "trips"))
    store.load(
        spark.createDataFrame(arrow_table("trip_archive", [trip(total_amount=9.0)]))
    )
    command = [
        "keep-trips",
        "--log",
        str(tmp_path / "log"),
        "--root",
        store.folder,
        "--once",
    ]
    for options, expected_amounts in [([], [8, 9]), (["--drop"], [8]), ([], [8])]:
        main([*command, *options])
        assert (
            sorted(row.total_amount for row in store.trips().collect())
            == expected_amounts
        )
        assert [row.n_saved for row in store.saved.read().collect()] == [1]


def test_load_files_writes_to_custom_archive_path(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    archive_path = str(tmp_path / "elsewhere")
    exports_dir.mkdir()
    (exports_dir / "day.csv").write_text(line())
    main(
        [
            "load-files",
            str(exports_dir),
            "--root",
            str(tmp_path),
            "--archive",
            archive_path,
            "--once",
        ]
    )
    assert open_archive_table(spark, archive_path).read().count() == 1


@pytest.fixture
def places(tmp_path):
    """Write a log with one synthetic message and return the --log and --root arguments."""
    lines = [line(total_amount=8), line(total_amount=6, pulocationid=7), "not a trip"]
    add_to_log(tmp_path / "log", [message(40, datetime(2016, 1, 1), "\n".join(lines))])
    return ["--log", str(tmp_path / "log"), "--root", str(tmp_path / "stores")]


def test_broker_and_store_options_are_passed_to_connectors(spark):
    options = (
        "--kafka kafka.sasl.jaas.config=a=b --table payment=paid --labelled-measures"
    )
    with mock.patch.object(cli, "Deployment") as mock_deployment:
        main(
            f"stream --root unused --brokers b:1 --keyspace old --once {options}".split()
        )
    source = mock_deployment.return_value.catch_up.call_args.args[0]
    store = mock_deployment.call_args.kwargs["store"]
    assert source.options()["kafka.sasl.jaas.config"] == "a=b"
    assert store.address(PAYMENT) == "cassandra.old.paid" and store.labelled_measures


def test_saved_cells_are_logged_published_and_reported(
    spark, places, tmp_path, caplog, capsys
):
    store_args = ["--store-dir", str(tmp_path / "serving"), "--table", "payment=paid"]
    main(["stream", *places, *store_args, "--labelled-measures", "--once"])
    assert "1 cells saved in the payment cube" in caplog.text
    assert "2 cells saved in the location cube" in caplog.text
    assert "`avg(total_amount)`" in stored_types(
        spark, str(tmp_path / "serving" / "paid")
    )

    add_to_log(tmp_path / "log", [message(50, datetime(2016, 1, 2), line())])
    files_before = set(tmp_path.rglob("*"))
    main(["status", *places])
    metrics = dict(
        re.findall(r"^([\w/ ]+?) +(\d+)$", capsys.readouterr().out, re.MULTILINE)
    )
    assert set(tmp_path.rglob("*")) == files_before
    assert {name: int(value) for name, value in metrics.items()} == {
        "trips_archived": 2,
        "lines_quarantined": 1,
        "payment_cells_saved": 1,
        "payment_cells_stored": 1,
        "location_cells_saved": 2,
        "location_cells_stored": 2,
        "yellow/0 messages_done": 1,
        "yellow/0 messages_waiting": 1,
        "yellow/0 last_offset": 40,
    }


def test_keyed_trips_are_published(spark, places, tmp_path):
    main(
        [
            "keep-trips",
            *places,
            "--store-dir",
            str(tmp_path / "serving"),
            "--once",
            "--drop",
        ]
    )
    store = ParquetStore(spark, str(tmp_path / "serving"))
    store.create_if_absent(TRIPS_LAYOUT)
    assert sorted(row.total_amount for row in store.read(TRIPS_LAYOUT).collect()) == [
        6,
        8,
    ]


def test_file_backfill_does_not_overwrite_streamed_cells(spark, places, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "day.csv").write_text(
        "\n".join([line(), line(payment_type=2)])
    )
    main(["stream", *places, "--once"])
    main(["load-files", str(tmp_path / "exports"), *places[2:], "--once"])
    cells_df = (
        Deployment.existing(spark, Locations.under(places[3])).cubes["payment"].cells()
    )
    assert dict(cells_df.select("payment_type", "avg_total_amount").collect()) == {
        1: 7,
        2: 10,
    }
