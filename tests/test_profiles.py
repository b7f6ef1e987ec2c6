"""Tests for profile upserts and lifetime profiles: overwritten fields, accumulated fields, and idempotent reruns."""

import math
import statistics

import pytest

from tests.builders import event, make_df, write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    collect_tuples,
)
from tests.landing import split_rows
from tillwatch.operators import baselines, profiles
from tillwatch.plans import profiles as jobs
from tillwatch.plans import profiles_sql
from tillwatch.schemas import MERCHANT_PROFILE_SCHEMA, USER_PROFILE_SCHEMA
from tillwatch.sources.store import Store

STORED_USERS = [
    {
        "user_id": "u1",
        "avg_amount": 50.0,
        "std_amount": 5.0,
        "normal_devices": ["MOBILE"],
    },
    {
        "user_id": "u2",
        "avg_amount": 70.0,
        "std_amount": 7.0,
        "normal_devices": ["WEB", "MOBILE"],
    },
]
USER_UPDATES = [
    {"user_id": user, "avg_amount": 10.0, "normal_devices": ["WEB"]}
    for user in ("u1", "u3")
]
STORED_MERCHANTS = [
    {
        "merchant_id": "m1",
        "avg_amount": 50.0,
        "txn_count": 2**31 - 1,
        "category": "ECOM",
    }
]
MERCHANT_UPDATES = [
    {"merchant_id": merchant, "avg_amount": 20.0, "txn_count": 3}
    for merchant in ("m1", "m2")
]


def test_user_upsert_overwrites_all_fields_even_with_null(spark):
    merged_df = profiles.upsert_users(
        make_df(spark, STORED_USERS, USER_PROFILE_SCHEMA),
        make_df(spark, USER_UPDATES, USER_PROFILE_SCHEMA),
    )
    assert_same_rows(
        collect_tuples(
            merged_df.select(
                "user_id", "action", "avg_amount", "std_amount", "normal_devices"
            )
        ),
        [
            ("u1", "updated", 10.0, None, ["WEB"]),
            ("u2", "kept", 70.0, 7.0, ["WEB", "MOBILE"]),
            ("u3", "inserted", 10.0, None, ["WEB"]),
        ],
    )


@pytest.mark.parametrize(
    ("keep_empty", "means"), [(False, {"u1": 20.0}), (True, {"u1": 40.0, "u2": 5.0})]
)
def test_staged_user_rows_are_weighted_by_device_count(spark, keep_empty, means):
    staged_rows = [
        {"user_id": "u1", "avg_amount": 10.0, "normal_devices": ["WEB", None]},
        {"user_id": "u1", "avg_amount": 40.0, "normal_devices": ["WEB"]},
        {"user_id": "u1", "avg_amount": 100.0, "normal_devices": []},
        {"user_id": "u2", "avg_amount": 5.0, "normal_devices": None},
    ]
    compacted_df = profiles.compact_user_updates(
        make_df(spark, staged_rows, USER_PROFILE_SCHEMA), keep_empty
    )
    assert collect_by_key(compacted_df, "user_id", "avg_amount") == means
    assert sum(collect_by_key(compacted_df, "user_id", "staged_rows").values()) == (
        4 if keep_empty else 2
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path, output, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        user_profiles=STORED_USERS,
        user_profiles_staging=USER_UPDATES,
        merchant_profiles=STORED_MERCHANTS,
        merchant_profiles_staging=MERCHANT_UPDATES,
    )

    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(profiles, "upsert_users", raise_storage_error)
        jobs.merge_staged_profiles(spark, data_dir, output)
    assert Store(spark, output).names == []

    jobs.merge_staged_profiles(spark, data_dir, output)
    assert {
        row["action"]
        for row in collect_dicts(jobs.merge_staged_profiles(spark, data_dir, output))
    } == {"kept"}
    merchants_df = jobs.upsert_merchant_profiles(spark, data_dir, output)
    assert_same_rows(
        collect_tuples(merchants_df),
        [("m1", 20.0, 2**31 + 2, None, None), ("m2", 20.0, 3, None, None)],
    )
    assert merchants_df.columns == list(MERCHANT_PROFILE_SCHEMA)
    assert Store(spark, output).read("user_profiles").columns == list(
        USER_PROFILE_SCHEMA
    )


@pytest.mark.parametrize(
    "job",
    [jobs.upsert_merchant_profiles, jobs.merge_staged_profiles],
    ids=["upsert", "merge"],
)
def test_each_staged_file_is_merged_exactly_once_as_new_files_arrive(
    spark, landing, output, job
):
    def sum_txn_counts(df) -> int:
        return sum(row["txn_count"] for row in collect_dicts(df))

    first_file = landing.send("merchant_profiles_staging", MERCHANT_UPDATES)
    assert sum_txn_counts(job(spark, landing.data_dir, output)) == 6
    first_file.with_name("_SUCCESS").touch()
    assert sum_txn_counts(job(spark, landing.data_dir, output)) == 6

    second_file = landing.send("merchant_profiles_staging", MERCHANT_UPDATES[:1])
    merged_df = job(spark, landing.data_dir, output)
    second_file.unlink()
    assert sum_txn_counts(merged_df) == 9


def test_merchant_upsert_reads_staging_job_output(spark, landing, output):
    landing.send("txn_events", [event(1), event(2, batch_id=2)])
    jobs.merchant_batch_updates(spark, landing.data_dir, landing.data_dir)
    merged_df = jobs.upsert_merchant_profiles(spark, landing.data_dir, output)
    assert collect_by_key(merged_df, "merchant_id", "txn_count") == {"m1": 2}


def test_lifetime_profiles_handle_out_of_order_and_duplicate_loads(
    spark, odd, odd_dir, landing, output
):
    first_load, second_load, third_load = split_rows(
        odd["txn_events"], "message_id", [2, 600]
    )
    for load in (third_load, first_load, third_load, second_load):
        landing.send("txn_events", load)
        lifetime_df = jobs.incremental_user_profiles(
            spark, landing.data_dir, output, loads=1
        )
    assert_matches_sql(lifetime_df, profiles_sql.LIFETIME_USER_PROFILES, odd_dir)


def test_lifetime_profiles_load_only_new_archive_events(
    spark, odd, odd_dir, tmp_path, output
):
    initial_dir = write_tables(
        tmp_path,
        txn_events=[row for row in odd["txn_events"] if row["message_id"] < 500],
    )
    jobs.incremental_user_profiles(spark, initial_dir, output, loads=1)
    lifetime_df = jobs.incremental_user_profiles(spark, odd_dir, output, loads=2)
    assert_matches_sql(lifetime_df, profiles_sql.LIFETIME_USER_PROFILES, odd_dir)


def test_clipping_removes_outliers_masked_by_larger_outliers(spark):
    normal_amounts = [100.0 + i for i in range(20)]
    payments = [
        event(i, amount=amount)
        for i, amount in enumerate([*normal_amounts, 1e3, 1e5, 1e7])
    ]
    constant_payments = [
        event(i, user_id="steady", amount=0.1) for i in range(100, 130)
    ]

    assert_same_rows(
        collect_tuples(
            baselines.compute_clipped_baselines(
                make_df(spark, payments + constant_payments)
            )
        ),
        [
            (
                "u1",
                20,
                3,
                3,
                statistics.mean(normal_amounts),
                statistics.stdev(normal_amounts),
            ),
            ("steady", 30, 0, 0, 0.1, 0.0),
        ],
    )


def test_clipping_retains_user_when_amount_spread_is_below_summation_error(spark):
    amounts = [0.1] * 300 + [math.nextafter(0.1, 1)]
    payments_df = make_df(
        spark, [event(i, amount=amount) for i, amount in enumerate(amounts)]
    )
    assert collect_by_key(
        baselines.compute_clipped_baselines(payments_df), "user_id", "kept"
    ) == {"u1": 300}
