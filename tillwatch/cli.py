"""Command-line interface: ``python -m tillwatch --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import HealthLimits, Rules
from tillwatch.operators.health import run_table_checks
from tillwatch.operators.profile_loads import update_risk_scores
from tillwatch.plans import (
    alerts,
    detection,
    estimates,
    health,
    history,
    ingest,
    learning,
    profiles,
    reports,
    scoring,
    streams,
    workflows,
)
from tillwatch.schemas import (
    MERCHANT_PROFILE_SCHEMA,
    MESSAGE_SCHEMA,
    SCORED_TRANSACTION_SCHEMA,
    USER_PROFILE_SCHEMA,
    to_ddl,
)
from tillwatch.session import build_session
from tillwatch.sources import feeds, jdbc, probes
from tillwatch.sources.literals import create_empty_df
from tillwatch.sources.store import Store, run_transaction
from tillwatch.sources.tables import Tables
from tillwatch.streaming.health import HealthJob
from tillwatch.streaming.scoring import ScoringJob

JOB_MODULES = (
    scoring,
    workflows,
    ingest,
    profiles,
    detection,
    history,
    alerts,
    reports,
    health,
    streams,
    estimates,
    learning,
)

# Exit codes, in addition to 1 (unhandled error) and 2 (invalid arguments).
EXIT_OK = 0
EXIT_CHECK_FAILED = 3
EXIT_BREAKER_TRIPPED = 4


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in get_jobs().items():
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0]}")
        return EXIT_OK
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    return options.command(spark or build_session("tillwatch"), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> int:
    job = get_jobs()[options.job]
    job_kwargs = {
        name: getattr(options, name)
        for name in ("output", "as_of", "start", "end", "cutoff")
    }
    job_kwargs.update(
        rules=_build_settings(Rules, options),
        limits=_build_settings(HealthLimits, options),
    )
    job_kwargs = {
        name: value
        for name, value in job_kwargs.items()
        if value not in (None, Rules(), HealthLimits())
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        sys.exit(f"{options.job} does not take: {', '.join(sorted(unsupported))}")
    return _output_result(job(spark, options.data, **job_kwargs), options.save)


def _score(spark: SparkSession, options: argparse.Namespace) -> int:
    def load_profiles(path: str | None, schema: dict[str, str]) -> DataFrame:
        return (
            spark.read.schema(to_ddl(schema)).parquet(path)
            if path
            else create_empty_df(spark, schema)
        )

    users = load_profiles(options.users, USER_PROFILE_SCHEMA)
    merchants = load_profiles(options.merchants, MERCHANT_PROFILE_SCHEMA)
    job_kwargs = {
        "by_trigger": bool(options.kafka),
        "database": _get_database(spark, options),
    }
    job = ScoringJob(
        spark,
        options.output,
        options.progress,
        _build_settings(Rules, options),
        users,
        merchants,
        **job_kwargs,
    )
    has_data = job.run_and_check(
        _read_message_stream(job, options), options.every, options.stop_after
    )
    return EXIT_OK if has_data else EXIT_CHECK_FAILED


def _read_message_stream(job: ScoringJob, options: argparse.Namespace) -> DataFrame:
    source_options = dict(options.source_option)
    if options.kafka:
        starting_offsets = "latest" if options.latest else "earliest"
        return feeds.read_kafka_stream(
            job.spark, options.kafka, options.source, starting_offsets, source_options
        )
    if options.latest:
        start_after_id = feeds.get_or_create_start_id(
            job.spark, options.source, job.progress
        )
        return feeds.read_message_stream(
            job.spark, options.source, start_after_id, **source_options
        )
    return feeds.read_folder_stream(
        job.spark, options.source, to_ddl(MESSAGE_SCHEMA), **source_options
    )


def _probe(spark: SparkSession, options: argparse.Namespace) -> int:
    job = ScoringJob(spark, options.output, options.progress)
    health_dir = f"{options.output}/health"
    scoring_tables = job.tables()
    health_tables = Tables(spark, health_dir)
    if options.kafka:
        end_offsets = probes.fetch_kafka_end_offsets(
            spark, options.kafka, options.source, dict(options.source_option)
        )
        offsets = probes.get_kafka_offsets(
            scoring_tables, job.progress, options.source, end_offsets
        )
    else:
        start_after_id = (
            feeds.get_or_create_start_id(spark, options.source, job.progress)
            if options.latest
            else None
        )
        offsets = probes.get_table_offsets(
            scoring_tables,
            feeds.read_folder_messages(spark, options.source),
            start_after_id,
        )
    probe_id = probes.record_probe(
        health_tables,
        options.source,
        scoring_tables,
        offsets,
        options.as_of,
        options.restart_failed,
    )

    health_job = HealthJob(
        spark, health_tables, health_dir, limits=_build_settings(HealthLimits, options)
    )
    status = (
        health_job.consume(health_tables, "health_probes")
        .filter(F.col("probe_id") == probe_id)
        .first()
    )
    print(
        f"{status.issues or 'healthy'} (lag {status.lag}, failed restarts {status.failed_restarts})"
    )
    if status.tripped:
        return EXIT_BREAKER_TRIPPED
    return EXIT_OK if status.healthy else EXIT_CHECK_FAILED


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    transactions = Store(spark, options.output).read(
        "transactions", SCORED_TRANSACTION_SCHEMA
    )
    checks = run_table_checks(
        transactions, options.as_of, _build_settings(HealthLimits, options)
    ).collect()
    for check in checks:
        print(
            f"{check.check_name}: {'ok' if check.ok else 'FAILED'} ({check.measured})"
        )
    return EXIT_OK if all(check.ok for check in checks) else EXIT_CHECK_FAILED


def _table(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.output)
    if options.name not in store:
        sys.exit(
            f"{options.output} has no table {options.name}; it has: {', '.join(store.names) or 'none'}"
        )
    return _output_result(store.read(options.name), options.save)


def _mirror(spark: SparkSession, options: argparse.Namespace) -> int:
    database = _get_database(spark, options) or sys.exit("mirror needs --url")
    updated_tables = jdbc.sync_to_database(
        Store(spark, options.output),
        database,
        options.progress or f"{options.output}/mirror",
    )
    print(f"updated: {', '.join(updated_tables) or 'nothing'}")
    return EXIT_OK


def _correct(spark: SparkSession, options: argparse.Namespace) -> int:
    database = _get_database(spark, options)
    if bool(database) == bool(options.scores):
        sys.exit("correct needs either --scores or --url")

    def apply_corrections(store: Store) -> None:
        for entity in ("user", "merchant"):
            key = f"{entity}_id"
            if database:
                risk_scores = database.read(
                    f"{entity}_profiles", options.split_by.format(key=key)
                )
            else:
                risk_scores = (
                    Store(spark, options.scores)
                    .read("risk_scores")
                    .filter(F.col("entity") == entity)
                )
                risk_scores = risk_scores.withColumnRenamed("entity_id", key)
            update_risk_scores(store, entity, risk_scores)

    run_transaction(spark, options.output, apply_corrections)
    return EXIT_OK


def _get_database(
    spark: SparkSession, options: argparse.Namespace
) -> jdbc.Database | None:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return jdbc.Database(spark, options.url, properties) if options.url else None


def _output_result(df: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Payment fraud monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable | None, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", required=True, help="where the job keeps its tables"
    )

    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument(
        "--source",
        required=True,
        help="folder of message files, or the topic with --kafka",
    )
    source_args.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    source_args.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
    )
    source_args.add_argument(
        "--latest",
        action="store_true",
        help="start after the newest message; a trigger is a batch",
    )
    source_args.add_argument(
        "--progress", help="where the job saves its progress (default: OUTPUT/progress)"
    )

    jdbc_args = argparse.ArgumentParser(add_help=False)
    jdbc_args.add_argument("--url", help="JDBC address of the database")
    jdbc_args.add_argument(
        "--properties",
        type=Path,
        help="JSON file of connection properties, such as the login",
    )

    add_command("list", None, "list the ready-made jobs")

    run = add_command("run", _run, "run a ready-made job over a folder of tables")
    run.add_argument(
        "job",
        choices=get_jobs(),
        metavar="JOB",
        help="a name that the list command shows",
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--output", help="where the job keeps the tables that it writes")
    run.add_argument(
        "--save",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    for name in ("--as-of", "--start", "--end", "--cutoff"):
        run.add_argument(
            name,
            type=_instant,
            help="ISO time, for the jobs that take it; UTC unless it names a zone",
        )
    _add_settings_arguments(run, Rules, HealthLimits)

    score = add_command(
        "score",
        _score,
        "score a stream of messages, then check for data",
        source_args,
        output_args,
        jdbc_args,
    )
    score.add_argument(
        "--users", help="Parquet table that the user profiles start from"
    )
    score.add_argument(
        "--merchants", help="Parquet table that the merchant profiles start from"
    )
    score.add_argument(
        "--every",
        help="trigger interval such as '5 seconds'; without it the run ends by itself",
    )
    score.add_argument(
        "--stop-after", type=float, metavar="SECONDS", help="time limit of the run"
    )
    _add_settings_arguments(score, Rules)

    probe = add_command(
        "probe",
        _probe,
        "judge the scoring job's lag and freshness, in OUTPUT/health",
        source_args,
        output_args,
    )
    probe.add_argument(
        "--restart-failed",
        action="store_true",
        help="a restart was just tried and failed",
    )
    probe.add_argument(
        "--as-of", type=_instant, help="ISO time of the check (default: now)"
    )
    _add_settings_arguments(probe, HealthLimits)

    check = add_command(
        "check",
        _check,
        "check that a job's transactions table holds data and is fresh",
        output_args,
    )
    check.add_argument("--as-of", type=_instant, help="ISO time (default: now)")
    _add_settings_arguments(check, HealthLimits)

    table = add_command(
        "table", _table, "show or export one of a job's tables", output_args
    )
    table.add_argument("name")
    table.add_argument("--save", help="new folder for the table as plain Parquet")

    mirror = add_command(
        "mirror",
        _mirror,
        "send what is new in the scoring job's tables to a database",
        output_args,
        jdbc_args,
    )
    mirror.add_argument(
        "--progress",
        help="where to note what this database has got (default: OUTPUT/mirror)",
    )

    correct = add_command(
        "correct",
        _correct,
        "give the scoring job's profiles new risk scores",
        output_args,
        jdbc_args,
    )
    correct.add_argument(
        "--scores",
        help="output of refresh_risk_scores; with --url, the database's profiles are read",
    )
    correct.add_argument(
        "--split-by",
        default="hashtext({key})",
        help="SQL integer that divides a database read",
    )
    return parser


def _add_settings_arguments(
    parser: argparse.ArgumentParser, *settings_classes: type
) -> None:
    for field in (
        field for settings_class in settings_classes for field in fields(settings_class)
    ):
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )


def _build_settings(
    settings_class: type, options: argparse.Namespace
) -> Rules | HealthLimits:
    return settings_class(
        **{field.name: getattr(options, field.name) for field in fields(settings_class)}
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
