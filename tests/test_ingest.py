"""Ingest jobs against plain-Python statements of their rules."""

from __future__ import annotations

import pytest

import brute_force as B
from helpers import assert_same_bag, data_folder, spark_rows

from grainline.plans import ingest

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_payload_validation(spark, name):
    folder = data_folder(name)
    got = spark_rows(ingest.payload_validation(spark, folder))
    assert_same_bag(got, B.validation(folder), "payload_validation")


@pytest.mark.parametrize("name", FOLDERS)
def test_payload_records(spark, name):
    folder = data_folder(name)
    got = spark_rows(ingest.payload_records(spark, folder))
    assert_same_bag(got, B.payload_records(folder), "payload_records")


@pytest.mark.parametrize("name", FOLDERS)
def test_incremental_refresh_outcomes_store_and_ledger(spark, name):
    folder = data_folder(name)
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-refresh"))
    ingest.seed_state(spark, state, tables["export_weeks"], tables["release_ledger"])
    out = ingest.run_incremental_refresh(
        spark, state, tables["release_dates"], tables["slice_payloads"]
    )
    expected = [(*k, *v) for k, v in B.outcomes(folder).items()]
    assert_same_bag(spark_rows(out), expected, "outcomes")
    store = ingest.S.read_store(spark, state.store)
    assert_same_bag(spark_rows(store), B.refreshed_store(folder), "store")
    ledger = ingest.read_ledger(spark, state)
    assert_same_bag(spark_rows(ledger), B.next_ledger(folder), "ledger")

    # A second run on the advanced ledger only retries quarantined and missing slices,
    # and leaves the store as it was.
    again = ingest.run_incremental_refresh(
        spark, state, tables["release_dates"], tables["slice_payloads"]
    )
    assert {r["outcome"] for r in again.collect()} <= {"quarantined", "missing"}
    assert_same_bag(spark_rows(ingest.S.read_store(spark, state.store)), B.refreshed_store(folder), "rerun store")
    assert_same_bag(spark_rows(ingest.read_ledger(spark, state)), B.next_ledger(folder), "rerun ledger")


def test_restart_after_store_commit_repeats_harmlessly(spark):
    """A run stopped after the store commit but before the ledger commit is simply repeated."""
    folder = data_folder("sf0.001")
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-restart"))
    ingest.seed_state(spark, state, tables["export_weeks"], tables["release_ledger"])
    original = ingest.write_ledger

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the ledger commit")

    ingest.write_ledger = stop
    try:
        with pytest.raises(RuntimeError):
            ingest.run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    finally:
        ingest.write_ledger = original
    ingest.run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    assert_same_bag(spark_rows(ingest.S.read_store(spark, state.store)), B.refreshed_store(folder), "store")
    assert_same_bag(spark_rows(ingest.read_ledger(spark, state)), B.next_ledger(folder), "ledger")


@pytest.mark.parametrize("batch_size", [1, 3])
def test_batched_backfill_equals_one_refresh(spark, batch_size):
    folder = data_folder("sf0.001")
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-backfill"))
    ingest.seed_state(spark, state, tables["export_weeks"], tables["release_ledger"])
    ledger = ingest.run_batched_backfill(
        spark, state, tables["release_dates"], tables["slice_payloads"], batch_size
    )
    assert_same_bag(spark_rows(ledger), B.next_ledger(folder), "ledger")
    assert_same_bag(spark_rows(ingest.S.read_store(spark, state.store)), B.refreshed_store(folder), "store")


def test_backfill_stages_payloads_once_for_many_batches(spark, monkeypatch):
    folder = data_folder("sf0.001")
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-backfill-stages"))
    ingest.seed_state(spark, state, tables["export_weeks"], tables["release_ledger"])
    calls = {"stage_refresh": 0, "run_incremental_refresh": 0}
    for name in calls:
        def counted(*args, name=name, original=getattr(ingest, name), **kwargs):
            calls[name] += 1
            return original(*args, **kwargs)

        monkeypatch.setattr(ingest, name, counted)
    ledger = ingest.run_batched_backfill(spark, state, tables["release_dates"], tables["slice_payloads"], 1)
    assert calls["stage_refresh"] == 1 < calls["run_incremental_refresh"]
    assert_same_bag(spark_rows(ledger), B.next_ledger(folder), "ledger")


def test_first_run_without_ledger_fetches_every_released_slice(spark):
    folder = data_folder("sf0.001")
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-first-run"))
    ingest.seed_state(spark, state, tables["export_weeks"], None)
    out = ingest.run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    released = {k for k, v in B.diff(folder).items() if v[0] is not None and v[2]}
    assert {(r[0], r[1]) for r in spark_rows(out)} == released


def test_pure_plans_equal_the_stored_results(spark):
    """The DataFrame plans of store and ledger agree with what a run commits."""
    folder = data_folder("odd")
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-pure-plans"))
    ingest.seed_state(spark, state, [tables.path("export_weeks")], tables["release_ledger"])
    outcomes = ingest.run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    diff = ingest.R.release_diff(ingest.R.typed_manifest(tables["release_dates"]), tables["release_ledger"])
    work = ingest.R.changed_releases(diff).select("commodity_code", "market_year", "release_time_stamp")
    chosen = ingest.P.latest_payloads(tables["slice_payloads"]).join(work, ["commodity_code", "market_year"])
    records = ingest.P.records_of(ingest.P.classify(chosen), ingest.F.col("release_time_stamp"))
    planned = ingest.refreshed_store_of(tables["export_weeks"], outcomes, records)
    assert_same_bag(spark_rows(planned), spark_rows(ingest.S.read_store(spark, state.store)), "store")
    assert_same_bag(
        spark_rows(ingest.next_ledger_of(diff, outcomes)), spark_rows(ingest.read_ledger(spark, state)), "ledger"
    )


def test_backfill_stopped_in_a_batch_resumes_to_the_same_end(spark):
    folder = data_folder("sf0.001")
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-backfill-restart"))
    ingest.seed_state(spark, state, tables["export_weeks"], tables["release_ledger"])
    original = ingest.run_incremental_refresh
    calls = {"n": 0}

    def stop_in_second_batch(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped during the second batch")
        return original(*args, **kwargs)

    ingest.run_incremental_refresh = stop_in_second_batch
    try:
        with pytest.raises(RuntimeError):
            ingest.run_batched_backfill(spark, state, tables["release_dates"], tables["slice_payloads"], 2)
    finally:
        ingest.run_incremental_refresh = original
    ledger = ingest.run_batched_backfill(spark, state, tables["release_dates"], tables["slice_payloads"], 2)
    assert_same_bag(spark_rows(ledger), B.next_ledger(folder), "ledger")
    assert_same_bag(spark_rows(ingest.S.read_store(spark, state.store)), B.refreshed_store(folder), "store")


def test_csv_ledger_gives_the_same_refresh(spark):
    folder = data_folder("odd")
    tables = ingest.Tables(spark, folder)
    state = ingest.RefreshState(ingest.workspace(spark, "test-csv-ledger"), ledger_format="csv")
    ingest.seed_state(spark, state, [tables.path("export_weeks")], tables["release_ledger"])
    ingest.run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    assert_same_bag(spark_rows(ingest.read_ledger(spark, state)), B.next_ledger(folder), "csv ledger")
    again = ingest.run_incremental_refresh(spark, state, tables["release_dates"], tables["slice_payloads"])
    assert {r["outcome"] for r in again.collect()} <= {"quarantined", "missing"}
