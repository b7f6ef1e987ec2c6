"""Tests for the CLI, invoked as a scheduler would invoke it."""

from datetime import UTC, datetime

import pytest

from tests.builders import event, message, write_parquet_file, write_tables
from tests.compare import collect_by_key
from tillwatch import cli
from tillwatch.schemas import MESSAGE_SCHEMA
from tillwatch.sources.store import Store


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == cli.EXIT_OK
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.get_jobs())
    assert all(len(line.split()) > 5 for line in lines)


def test_run_applies_rule_overrides(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, txn_events=[event(1, amount=60.0), event(2, amount=40.0)]
    )
    args = [
        "run",
        "backfill_alerts",
        "--data",
        data_dir,
        "--high-amount",
        "50",
        "--save",
        output,
    ]

    assert cli.main(args, spark) == cli.EXIT_OK
    assert collect_by_key(spark.read.parquet(output), "transaction_id", "amount") == {
        "t1": 60.0
    }


def test_run_rejects_option_unsupported_by_job(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not take: rules"):
        cli.main(
            ["run", "decode_messages", "--data", str(tmp_path), "--high-amount", "50"],
            spark,
        )


def test_score_check_and_probe_commands_with_file_source(
    spark, tmp_path, output, capsys
):
    def write_message(message_id: int) -> None:
        payment = event(message_id, batch_id=message_id, timestamp=datetime.now(UTC))
        write_parquet_file(
            tmp_path / "topic" / f"{message_id}.parquet",
            [message(payment)],
            MESSAGE_SCHEMA,
        )

    def run_cli(command: str, *args: str) -> int:
        return cli.main([command, "--output", output, *args], spark)

    source_args = ["--source", str(tmp_path / "topic")]
    strict_args = [*source_args, "--max-lag", "0", "--max-failed-restarts", "0"]

    assert run_cli("check") == cli.EXIT_CHECK_FAILED
    write_message(1)
    assert run_cli("score", *source_args) == cli.EXIT_OK
    assert run_cli("check") == cli.EXIT_OK
    assert run_cli("probe", *strict_args) == cli.EXIT_OK
    write_message(2)
    assert run_cli("probe", *strict_args) == cli.EXIT_CHECK_FAILED
    assert (
        run_cli("probe", *strict_args, "--restart-failed") == cli.EXIT_BREAKER_TRIPPED
    )
    assert run_cli("table", "merchant_profiles") == cli.EXIT_OK

    assert "Kafka lag too high: 1" in capsys.readouterr().out
    assert Store(spark, f"{output}/health").read("critical_notices").count() == 1
    with pytest.raises(SystemExit, match="it has: alerts"):
        run_cli("table", "missing")
