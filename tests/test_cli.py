"""Tests for the command-line interface."""

import pytest

from tests import wire
from tests.comparing import read_parquet_rows
from tests.frames import create_df, store
from wakeline.cli import main
from wakeline.sinks.text_log import TextLog
from wakeline.sources.tables import CONNECTORS, WAL_EVENTS


@pytest.fixture
def data_dir(spark, tmp_path):
    events = wire.run(
        wire.relation(9, "public.events", [("id", wire.INT8)]),
        wire.insert(9, [1]),
        {"kind": "stopped"},
    )
    folder = str(tmp_path / "input tables")
    create_df(spark, WAL_EVENTS, events).coalesce(1).write.parquet(
        WAL_EVENTS.path_in(folder)
    )
    store(
        folder,
        CONNECTORS,
        [{"source_id": "shop", "broker_url": "broker", "log_envelope": "1"}],
    )
    return folder


def test_fleet_command_reports_each_connector(spark, data_dir, output, capsys):
    input_args = [
        "--capture",
        WAL_EVENTS.path_in(data_dir),
        "--settings",
        CONNECTORS.path_in(data_dir),
    ]
    main(["fleet", *input_args, "--output", output, "--layout", "plain"], spark)
    assert "stopped" in capsys.readouterr().out
    assert read_parquet_rows(f"{output}/messages", "subject") == [
        ("cdc.public.events",)
    ]


def test_query_accepts_parameters_as_options(spark, data_dir, output):
    main(["size_gate_stall", data_dir, "--limit-bytes", "10", "--save", output], spark)
    assert read_parquet_rows(output, "outcome") == [("stalled",)]


def test_rerunning_follow_does_not_reprocess_input(spark, data_dir, output):
    command = ["follow", "fleet", WAL_EVENTS.path_in(data_dir), "--output", output]
    with pytest.raises(SystemExit, match="needs --settings"):
        main(command, spark)
    for _ in range(2):
        main([*command, "--settings", CONNECTORS.path_in(data_dir)], spark)
    assert read_parquet_rows(f"{output}/messages", "batch_id", "seq") == [(0, 2)]
    assert TextLog(spark, output).lines().count() == 1
    with pytest.raises(SystemExit, match="takes no --retry-every"):
        main([*command, "--retry-every", "5"], spark)

    main(["compact", "--output", output, "--target-bytes", "10"], spark)
    assert read_parquet_rows(f"{output}/messages", "batch_id", "seq") == [(1, 2)]


def test_stream_publishes_via_configured_sender_and_drains_after_stall(
    spark, data_dir, output
):
    common_args = ["--output", output, "--settings", CONNECTORS.path_in(data_dir)]
    follow_command = ["follow", "publish", WAL_EVENTS.path_in(data_dir), *common_args]
    with pytest.raises(SystemExit, match="needs --sender"):
        main(follow_command, spark)

    sender_args = ["--sender", "wakeline.sinks.stand_ins:healthy_broker"]
    store(
        data_dir,
        CONNECTORS,
        [{"source_id": "shop", "broker_url": "broker", "max_payload_bytes": "10"}],
    )
    main([*follow_command, *sender_args], spark)
    assert read_parquet_rows(f"{output}/receipts", "seq") == []

    store(data_dir, CONNECTORS, [{"source_id": "shop", "broker_url": "broker"}])
    main(["drain", "publish", *common_args, *sender_args], spark)
    assert read_parquet_rows(f"{output}/receipts", "seq", "attempts") == [(2, 1)]
