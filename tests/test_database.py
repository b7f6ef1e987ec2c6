"""Tests for the JDBC source and sink, using Spark's bundled Derby database embedded in the test JVM."""

import uuid

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import event, message
from tests.compare import assert_same_rows, collect_by_key, collect_tuples
from tillwatch import cli
from tillwatch.sources.jdbc import Database, sync_to_database
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.store import Store

PAYMENT_SCHEMA = {"transaction_id": "string", "amount": "double", "batch_id": "bigint"}
MERCHANT_SCHEMA = {"merchant_id": "string", "txn_count": "bigint"}


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    database.execute(
        [
            "CREATE TABLE fraud_transactions (transaction_id VARCHAR(40) PRIMARY KEY, amount DOUBLE)",
            "CREATE TABLE merchant_profiles (merchant_id VARCHAR(40) PRIMARY KEY, txn_count BIGINT, "
            "CHECK (txn_count >= 0))",
        ]
    )
    return database


def read_table_rows(database: Database, table: str) -> list[tuple]:
    return collect_tuples(database.read(table, "0"))


def test_partitioned_read_returns_each_row_once(spark, database):
    merchants = [("m1", 1), ("m2", 2), ("m3", None)]
    database.upsert(
        {
            "merchant_profiles": (
                create_literal_df(spark, MERCHANT_SCHEMA, merchants * 2),
                "merchant_id",
            )
        }
    )
    result_df = database.read("merchant_profiles", "-txn_count")

    assert result_df.rdd.getNumPartitions() == 2
    assert_same_rows(collect_tuples(result_df), merchants)


def test_failed_upsert_rolls_back_and_drops_staging_tables(spark, database):
    upserts = {
        "fraud_transactions": (
            create_literal_df(spark, PAYMENT_SCHEMA, [("t1", 5.0, 1)]),
            "transaction_id",
        ),
        "merchant_profiles": (
            create_literal_df(spark, MERCHANT_SCHEMA, [("m1", -1)]),
            "merchant_id",
        ),
    }
    with pytest.raises(Py4JJavaError):
        database.upsert(upserts)

    assert read_table_rows(database, "fraud_transactions") == []
    assert (
        len(
            read_table_rows(
                database,
                "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') names",
            )
        )
        == 2
    )


def test_sync_is_incremental_and_idempotent(spark, database, output):
    store = Store(spark, output)
    for count in (1, 2):
        store.append(
            "transactions",
            create_literal_df(spark, PAYMENT_SCHEMA, [(f"t{count}", 5.0, count)]),
        )
        store.replace(
            merchant_profiles=create_literal_df(spark, MERCHANT_SCHEMA, [("m1", count)])
        )
        store.commit()
        assert sync_to_database(store, database, f"{output}/first") == [
            "fraud_transactions",
            "merchant_profiles",
        ]
    assert sync_to_database(store, database, f"{output}/first") == []
    assert (
        cli.main(["mirror", "--output", output, "--url", database.url], spark)
        == cli.EXIT_OK
    )

    assert_same_rows(
        read_table_rows(database, "fraud_transactions"), [("t1", 5.0), ("t2", 5.0)]
    )
    assert read_table_rows(database, "merchant_profiles") == [("m1", 2)]


def test_scoring_job_upserts_rows_and_imports_corrections(
    spark, database, landing, output
):
    database.execute(
        [
            "CREATE TABLE user_profiles (user_id VARCHAR(40) PRIMARY KEY, risk_score DOUBLE)",
            "ALTER TABLE merchant_profiles ADD COLUMN risk_score DOUBLE",
            "CREATE TABLE fraud_alerts (alert_id INT GENERATED ALWAYS AS IDENTITY (START WITH 70), "
            "transaction_id VARCHAR(40) UNIQUE, severity VARCHAR(10), analyst VARCHAR(40))",
        ]
    )
    target_args = ["--output", output, "--url", database.url]

    def score_events(*events: dict) -> None:
        source_dir = landing.send("txn_messages", map(message, events)).parent
        assert (
            cli.main(["score", "--source", str(source_dir), *target_args], spark)
            == cli.EXIT_OK
        )

    score_events(event(1, amount=5000.0))
    database.execute(["UPDATE fraud_alerts SET analyst = 'someone'"])
    score_events(event(2), event(3), event(4))
    alerts = sorted(read_table_rows(database, "fraud_alerts"))
    assert len(alerts) == 4 and alerts[0] == (70, "t1", "HIGH", "someone")
    assert read_table_rows(database, "merchant_profiles") == [("m1", 4, 0.5)]

    database.execute(["UPDATE user_profiles SET risk_score = 0.8"])
    assert (
        cli.main(["correct", "--split-by", "LENGTH({key})", *target_args], spark)
        == cli.EXIT_OK
    )
    score_events(event(5, batch_id=2))
    assert (
        collect_by_key(
            Store(spark, output).read("transactions"),
            "transaction_id",
            "risk_score_user",
        )["t5"]
        == 0.8
    )
