"""Tests for SCD Type 2 enrolment history, including late, replayed and interrupted merges."""

from datetime import date, datetime

import pytest

from tests.support import Stopped, assert_matches_sql, make_df, rows, fail_before_write
from vidalens.cli import main
from vidalens.jobs.history_store import HistoryStore
from vidalens.operators import lookups
from vidalens.plans.updates import ENROLMENT_HISTORY_SQL
from vidalens.sinks.versions import VersionedTable, read_published
from vidalens.sources.schemas import BENEFICIARIES_SCHEMA, MOVEMENTS_SCHEMA
from vidalens.sources.tables import Registry

VERSION_COLUMNS = (
    "id_beneficiario",
    "version_no",
    "valid_from",
    "valid_to",
    "cd_operadora",
)


def july_date(day):
    return date(2024, 7, day)


def make_movements_df(spark, *movements):
    """Build a DataFrame from (movement ID, enrolment ID, day of July, operator) tuples.

    A movement without an operator is a deletion.
    """
    records = [
        {
            "id_movimento": movement_id,
            "id_beneficiario": enrolment_id,
            "dt_movimento": datetime(2024, 7, day, 23, 59),
            "tp_movimento": "MUDANCA" if operator else "EXCLUSAO",
            "cd_operadora": operator,
        }
        for movement_id, enrolment_id, day, operator in movements
    ]
    return make_df(spark, MOVEMENTS_SCHEMA, records)


@pytest.fixture
def store(spark, tmp_path):
    """Create a store where enrolment 1 has operator 20 and enrolment 2 has only null attributes."""
    loads = [(1, 5, 99), (1, 6, 10), (1, 6, 20), (1, 6, None), (2, 6, None)]
    extract = [
        {
            "id_beneficiario": enrolment_id,
            "dt_carga": datetime(2024, month, 1),
            "cd_operadora": code,
        }
        for enrolment_id, month, code in loads
    ]
    history_store = HistoryStore(spark, str(tmp_path))
    history_store.create(make_df(spark, BENEFICIARIES_SCHEMA, extract))
    return history_store


def test_creates_version_only_when_end_of_day_state_changes(spark, store):
    reverted = [(1, 1, 1, 30), (2, 1, 1, 20)]
    tied = [(4, 1, 2, 30), (3, 1, 2, None)]
    deleted_then_reinserted = [(5, 1, 4, None), (6, 1, 5, None), (7, 1, 6, 30)]
    inserts = [(8, 3, 3, 40), (8, 3, 3, 40)]
    unmatched_delete = [(9, 4, 3, None)]
    store.merge(
        make_movements_df(
            spark,
            *reverted,
            *tied,
            *deleted_then_reinserted,
            *inserts,
            *unmatched_delete,
        )
    )
    assert rows(store.read(), *VERSION_COLUMNS) == [
        (1, 1, None, july_date(2), 20),
        (1, 2, july_date(2), july_date(4), 30),
        (1, 3, july_date(6), None, 30),
        (2, 1, None, None, None),
        (3, 1, july_date(3), None, 40),
    ]
    assert [rows(store.as_of(july_date(day)), "cd_operadora") for day in (1, 2, 4)] == [
        [(None,), (20,)],
        [(None,), (30,)],
        [(None,), (40,)],
    ]


def test_late_arriving_movement_backdates_or_removes_version(spark, store):
    store.merge(make_movements_df(spark, (1, 1, 5, 30), (2, 3, 5, 40)))
    store.merge(make_movements_df(spark, (3, 1, 2, 30), (4, 3, 5, None)))
    assert rows(store.read(), *VERSION_COLUMNS) == [
        (1, 1, None, july_date(2), 20),
        (1, 2, july_date(2), None, 30),
        (2, 1, None, None, None),
    ]


def test_replayed_batch_writes_no_new_snapshot(spark, store, tmp_path):
    for _ in range(2):
        store.merge(make_movements_df(spark, (1, 1, 5, 30)))
    assert VersionedTable(spark, f"{tmp_path}/history").versions() == [0, 1]


def test_out_of_order_merges_recover_from_interruption_without_broadcast(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    registry = Registry(spark, odd_tables)
    interrupted_store = HistoryStore(spark, str(tmp_path))
    interrupted_store.create(registry.beneficiaries)
    interrupted_store.merge(registry.movements.filter("id_movimento % 3 = 2"))
    with fail_before_write("history"), pytest.raises(Stopped):
        interrupted_store.merge(registry.movements.filter("id_movimento % 3 = 0"))
    resumed_store = HistoryStore(spark, str(tmp_path))
    resumed_store.create(registry.beneficiaries)
    resumed_store.merge(registry.movements.filter("id_movimento % 3 > 0"))
    assert_matches_sql(resumed_store.read(), ENROLMENT_HISTORY_SQL, odd_tables)


def test_demographics_report_runs_on_point_in_time_snapshot(
    spark, odd_tables, tmp_path
):
    history, snapshot, report = (
        str(tmp_path / name) for name in ("history", "past", "report")
    )
    table_path = f"{snapshot}/beneficiaries"
    for args in (
        ["record-history", "--tables", odd_tables, "--output", history],
        [
            "registry-as-of",
            "--history",
            history,
            "--day",
            "2024-08-01",
            "--output",
            table_path,
        ],
        ["report", "operator_demographics", "--tables", snapshot, "--output", report],
    ):
        assert main(args, spark) == 0
    expected = (
        HistoryStore(spark, history)
        .as_of(date(2024, 8, 1))
        .groupBy("cd_operadora")
        .count()
    )
    totals = rows(read_published(spark, f"{report}/result"), "cd_operadora", "total")
    assert totals and totals == rows(expected.dropna())
