"""Test overwrite scope, idempotency and failure recovery for stored tables."""

from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, raise_error

from tests.support import (
    Stopped,
    assert_matches_sql,
    get_file_stats,
    make_df,
    rows,
    fail_before_write,
    write_files,
)
from vidalens import Rules
from vidalens.jobs.indicator_store import IndicatorStore
from vidalens.jobs.registry_updates import (
    DemographicsView,
    MovementLog,
    RegistryStore,
    monthly_batches,
)
from vidalens.jobs.state_store import StateStore
from vidalens.operators.beneficiaries import REPORTED_COLUMNS
from vidalens.plans.updates import (
    BENEFICIARY_UPSERT_SQL,
    DEMOGRAPHICS_INCREMENTAL_REFRESH_SQL,
)
from vidalens.sinks.versions import VersionedTable, publish, read_published
from vidalens.sources.operator_list import create_operator_list
from vidalens.sources.schemas import ENROLMENT_SCHEMA
from vidalens.sources.tables import Registry

RULES = Rules(year=2024)


def with_failing_column(df, column):
    return df.withColumn(column, coalesce(raise_error("disk lost"), col(column)))


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError, match=root):
        read_published(spark, root)
    publish(spark.range(2), root)
    with pytest.raises(PySparkException, match="disk lost"):
        publish(with_failing_column(spark.range(5), "id"), root)
    assert rows(read_published(spark, root)) == [(0,), (1,)]
    assert (
        rows(publish(spark.range(1), root))
        == rows(read_published(spark, root))
        == [(0,)]
    )


def test_direct_read_of_published_table_fails_instead_of_double_counting(
    spark, tmp_path
):
    for _ in range(2):
        publish(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        spark.read.parquet(str(tmp_path))


def test_table_path_can_contain_glob_characters(spark, tmp_path):
    root = str(tmp_path / "run [1] {a,b}")
    publish(spark.range(1), root)
    assert rows(read_published(spark, root)) == [(0,)]


def test_committed_version_is_not_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(1), 10)
    table.write(spark.range(5), 10)
    table.write(spark.range(7, 8), 9)
    assert rows(table.read_all()) == [(0,), (7,)]
    assert rows(table.read_latest()) == [(0,)]


def test_retire_only_removes_snapshots_from_current_run(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        table.write(spark.range(1))
    table.retire(keep=2)
    assert table.versions() == [0, 3, 4]


def test_upsert_is_atomic_and_idempotent(spark, tmp_path, odd_tables):
    beneficiaries_df = Registry(spark, odd_tables).beneficiaries
    store = IndicatorStore(spark, str(tmp_path))
    operators_df = create_operator_list(spark, [1, 999, 1])
    store.rebuild(beneficiaries_df, Rules(2023))
    rows_before = rows(store.read())
    with pytest.raises(PySparkException, match="disk lost"):
        store.upsert(
            with_failing_column(beneficiaries_df, "dt_nascimento"), operators_df, RULES
        )
    assert rows(store.read()) == rows_before

    store.upsert(beneficiaries_df, operators_df, RULES)
    rows_after = rows(store.read())
    assert {record[:2] for record in set(rows_after) - set(rows_before)} == {
        (1, 2024),
        (999, 2024),
    }
    assert len(rows_after) == len(rows_before) + 1
    store.upsert(beneficiaries_df, operators_df, RULES)
    assert rows(store.read()) == rows_after


@pytest.mark.parametrize("regroup", [False, True])
def test_reload_overwrites_only_delivered_state_partitions(spark, tmp_path, regroup):
    states = ["SP", "SP", "sp", "SP ", "RJ", "", None]
    store = StateStore(spark, str(tmp_path / "store"), regroup)
    extract_df = make_df(
        spark, ENROLMENT_SCHEMA, [{"cd_operadora": 1, "sg_uf": uf} for uf in states]
    )
    with pytest.raises(PySparkException, match="disk lost"):
        store.create(with_failing_column(extract_df.repartition(2), "dt_nascimento"))
    store.create(extract_df)
    rj_file_stats = {
        path: stats
        for path, stats in get_file_stats(tmp_path).items()
        if "state=RJ" in path.parts
    }
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["CD_OPERADORA;SG_UF", "2;SP", "2;BA", "3;"]}
    )
    for _ in range(2):
        store.reload(input_dir)
        store.create(extract_df)
        assert rows(store.read(), "sg_uf", "cd_operadora", "reloaded") == [
            (None, 1, False),
            ("", 1, False),
            ("BA", 2, True),
            ("RJ", 1, False),
            ("SP", 2, True),
            ("SP ", 1, False),
            ("sp", 1, False),
        ]
        assert rows(store.set_aside(), "cd_operadora") == [(3,)]
    assert rj_file_stats and rj_file_stats.items() <= get_file_stats(tmp_path).items()


def test_rows_without_state_are_quarantined_once_per_distinct_delivery(spark, tmp_path):
    store = StateStore(spark, str(tmp_path / "store"))
    assert store.set_aside().isEmpty()
    deliveries = [
        ["1;SP", "7;", "7;"],
        ["1;RJ", "7;", "7;"],
        ["1;SP", "7;", "7;"],
        ["1;SP", "8;"],
    ]
    for index, lines in enumerate(deliveries):
        store.reload(
            write_files(
                tmp_path / str(index), {"a.csv": ["CD_OPERADORA;SG_UF", *lines]}
            )
        )
    assert rows(store.set_aside(), "cd_operadora") == [(7,)] * 4 + [(8,)]


def make_shuffled_batches(movements_df, seed):
    """Split movements into three out-of-order batches and return them with one duplicated."""
    bucket = pmod(F.hash("_metadata.row_index", lit(seed)), lit(3))
    return [
        movements_df.filter(bucket == n) for n in Random(seed).sample([0, 1, 2, 0], 4)
    ]


@pytest.mark.parametrize("stopped_batch", [None, 1])
def test_registry_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, tmp_path, odd_tables, stopped_batch
):
    registry = Registry(spark, odd_tables)
    for batch_id, batch_df in enumerate(
        make_shuffled_batches(registry.movements, seed=3)
    ):
        store = RegistryStore(spark, str(tmp_path))
        store.create(registry.beneficiaries)
        if batch_id == stopped_batch:
            with fail_before_write("registry"), pytest.raises(Stopped):
                store.merge(batch_df)
        else:
            store.merge(batch_df)
    stored_df = read_published(spark, f"{tmp_path}/registry")
    stored_df = stored_df.select("id_beneficiario", *REPORTED_COLUMNS, "id_movimento")
    assert_matches_sql(stored_df, BENEFICIARY_UPSERT_SQL, odd_tables)


def test_single_movement_is_merged_into_stored_table(spark, tmp_path, odd_tables):
    registry = Registry(spark, odd_tables)
    store = RegistryStore(spark, str(tmp_path))
    inserts_df = registry.movements.filter("tp_movimento = 'INCLUSAO'")
    movement_df = inserts_df.orderBy("id_movimento").limit(1)
    store.create(registry.beneficiaries)
    store.merge_by_month(movement_df)
    merged_ids_df = (
        read_published(spark, f"{tmp_path}/registry").select("id_movimento").dropna()
    )
    assert rows(merged_ids_df) == rows(movement_df, "id_movimento")


def test_movement_log_tracks_latest_movement_across_summaries(spark, tmp_path):
    log = MovementLog(spark, f"{tmp_path}/log")
    event_times = [5, 1, 2, 7, 6, 3, 8, 4]
    for event_time in event_times:
        log.merge(
            spark.sql(
                f"SELECT 1L id_beneficiario, {event_time} dt_movimento, 0 id_movimento"
            )
        )
    logged_rows = rows(log.since(0), "dt_movimento", "previous.dt_movimento")
    assert logged_rows == [(5, None), (7, 5), (8, 7)]


def test_movement_log_summaries_handle_duplicates_null_ids_and_empty_batches(
    spark, tmp_path
):
    schema = dict.fromkeys(
        ["id_beneficiario", "dt_movimento", "id_movimento"], "bigint"
    )
    batches = {
        1: [(1, 5), (1, 5), (None, 3), (3, None)],
        8: [(2, 4)],
        9: [(1, 4), (2, 6), (None, 1)],
        12: [(2, 5), (3, None)],
        17: [(1, 7), (2, 6), (3, 1)],
    }
    log = MovementLog(spark, f"{tmp_path}/log")
    for batch_id in range(1, 18):
        records = [
            dict(zip(schema, (*movement, 0))) for movement in batches.get(batch_id, [])
        ]
        log.merge(make_df(spark, schema, records))
    assert VersionedTable(spark, f"{tmp_path}/log_summaries").has(16)
    assert rows(
        log.since(0), "id_beneficiario", "dt_movimento", "previous.dt_movimento"
    ) == [
        (None, 1, None),
        (None, 3, None),
        (1, 5, None),
        (1, 7, 5),
        (2, 4, None),
        (2, 6, 4),
        (3, None, None),
        (3, 1, None),
    ]


def test_monthly_batches_splits_movements_by_load_month(spark, odd_tables):
    movements_df = Registry(spark, odd_tables).movements
    batches = [batch_df.collect() for batch_df in monthly_batches(movements_df)]
    months = [{row.dt_carga.month for row in batch} for batch in batches]
    assert months == [{7}, {8}, {9}, {10}]
    assert sum(map(len, batches)) == movements_df.count()


def test_view_recovers_from_failure_between_log_and_aggregate_writes(
    spark, tmp_path, odd_tables
):
    registry = Registry(spark, odd_tables)
    first_batch_df, second_batch_df, *remaining_batches = make_shuffled_batches(
        registry.movements, seed=5
    )
    view = DemographicsView(registry.beneficiaries, str(tmp_path), RULES)
    view.create()
    view.refresh(first_batch_df)
    with fail_before_write("figures"), pytest.raises(Stopped):
        view.refresh(second_batch_df)

    restarted_view = DemographicsView(registry.beneficiaries, str(tmp_path), RULES)
    restarted_view.create()
    for batch_df in remaining_batches:
        restarted_view.refresh(batch_df)
    assert_matches_sql(
        restarted_view.drift(), DEMOGRAPHICS_INCREMENTAL_REFRESH_SQL, odd_tables
    )
    restarted_view.refresh(registry.movements)
    assert_matches_sql(
        restarted_view.drift(), DEMOGRAPHICS_INCREMENTAL_REFRESH_SQL, odd_tables
    )


def test_existing_view_rejects_different_rules(spark, tmp_path, odd_tables):
    extract_df = Registry(spark, odd_tables).beneficiaries
    for _ in range(2):
        DemographicsView(extract_df, str(tmp_path), RULES)
    with pytest.raises(ValueError, match="year=2024, active_only=False;"):
        DemographicsView(extract_df, str(tmp_path), Rules(2025, active_only=True))
