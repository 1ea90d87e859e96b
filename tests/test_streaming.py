"""Fail each streaming job at critical points, restart it and compare it with a batch run."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    make_df,
    sort_rows,
    rows,
    fail_before_write,
    write_files,
)
from vidalens import Rules
from vidalens.plans.indicators import INDICATOR_TABLE_SQL
from vidalens.plans.sql_parts import (
    IS_ACTIVE_SQL,
    BAND_COUNTS_SQL,
    RATIOS_SQL,
    UPDATED_REGISTRY_SQL,
)
from vidalens.sources import schemas
from vidalens.sources.tables import Registry
from vidalens.streaming.base import read_landing_stream
from vidalens.streaming.file_ingest import FileIngest
from vidalens.streaming.indicators import (
    STATE_PARTITIONS,
    ActiveDemographicsStream,
    IndicatorStream,
    build_streaming_session,
)
from vidalens.streaming.movements import DailyMovementsStream, MovementValidationStream

RULES = Rules(year=2024)


def make_batched_stream(spark, tables_dir, table_name, schema, tmp_path):
    """Return a stream that reads the table in three micro-batches."""
    table = pq.read_table(f"{tables_dir}/{table_name}.parquet")
    landing_dir = tmp_path / table_name
    landing_dir.mkdir()
    for part in range(3):
        pq.write_table(
            table.take(list(range(part, len(table), 3))),
            landing_dir / f"{part}.parquet",
        )
    return read_landing_stream(spark, str(landing_dir), schema, files_per_batch=1)


@pytest.fixture
def movements(spark, odd_tables, tmp_path):
    return make_batched_stream(
        spark, odd_tables, "beneficiary_updates", schemas.MOVEMENTS_SCHEMA, tmp_path
    )


@pytest.fixture
def distinct_movements(spark, odd_tables):
    return set(Registry(spark, odd_tables).movements.collect())


def fail_during_second_batch(job, before_table):
    """Fail the second batch before writing ``before_table`` or, if None, just before commit."""
    original_store = job.store

    def store_with_failure(batch_df, batch_id):
        if batch_id == 0:
            original_store(batch_df, batch_id)
            return
        with fail_before_write(before_table or "no table"):
            original_store(batch_df, batch_id)
        assert before_table is None, f"{before_table} was never written"
        raise Stopped

    job.store = store_with_failure
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up()


def run_to_completion(job):
    job.catch_up()
    return job


@pytest.mark.parametrize("before_table", ["counts", None])
def test_files_are_ingested_exactly_once_across_restarts(spark, tmp_path, before_table):
    landing_dir = tmp_path / "landing zone"
    write_files(
        landing_dir,
        {
            "a.csv": ["CD_OPERADORA;DT_NASCIMENTO", "1;2009", "1;2009", "x;1950"],
            "b 100% [2].csv": ["DT_NASCIMENTO;CD_OPERADORA", "1950;2"],
            "c.csv.tmp": ["CD_OPERADORA", "9"],
        },
    )

    def make_job():
        return FileIngest(
            spark, str(landing_dir), str(tmp_path / "out"), RULES, files_per_batch=1
        )

    fail_during_second_batch(make_job(), before_table)
    write_files(
        landing_dir,
        {"c.csv": ["CD_OPERADORA", "3"], "d.csv": ["CD_OPERADORA"], "e.csv": []},
    )
    os.utime(landing_dir / "c.csv", (1e9, 1e9))
    job = run_to_completion(make_job())
    assert job.rows().count() == 5
    assert rows(job.read()) == [
        ("a.csv", 1, 2, 2, 0, 2),
        ("b 100% [2].csv", 2, 1, 0, 1, 0),
        ("c.csv", 3, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("before_table", ["indicators", None])
def test_streaming_indicators_match_batch_results(
    spark, tmp_path, odd_tables, before_table
):
    beneficiaries_df = make_batched_stream(
        spark, odd_tables, "beneficiaries", schemas.BENEFICIARIES_SCHEMA, tmp_path
    )
    plans_df = make_batched_stream(
        spark, odd_tables, "plan_hospitals", schemas.PLAN_HOSPITALS_SCHEMA, tmp_path
    )
    job_args = (beneficiaries_df, plans_df, str(tmp_path / "out"), RULES)
    fail_during_second_batch(IndicatorStream(*job_args), before_table)
    assert not IndicatorStream(*job_args).read().isEmpty()
    assert_matches_sql(
        run_to_completion(IndicatorStream(*job_args)).read(),
        INDICATOR_TABLE_SQL,
        odd_tables,
    )


@pytest.mark.parametrize("before_table", ["figures", None])
def test_active_demographics_match_full_recompute(
    spark, tmp_path, odd_tables, movements, before_table
):
    job_args = (
        Registry(spark, odd_tables).beneficiaries,
        movements,
        str(tmp_path / "out"),
        RULES,
    )
    fail_during_second_batch(ActiveDemographicsStream(*job_args), before_table)
    expected_sql = f"""
        SELECT cd_operadora, {BAND_COUNTS_SQL}, {RATIOS_SQL} FROM {UPDATED_REGISTRY_SQL}
        WHERE {IS_ACTIVE_SQL} AND cd_operadora IS NOT NULL GROUP BY cd_operadora"""
    assert_matches_sql(
        run_to_completion(ActiveDemographicsStream(*job_args)).read(),
        expected_sql,
        odd_tables,
    )


def test_movements_apply_to_extract_rows_excluded_from_counts(spark, tmp_path):
    # Synthetic enrolments and movements.
    columns = (
        "id_beneficiario",
        "cd_operadora",
        "cd_bene_motiv_cancelamento",
        "tp_movimento",
    )
    included_rows = [(None, 10, None), (1, 10, None), (1, 10, None), (4, 10, None)]
    excluded_rows = [(1, 20, "41"), (2, 10, ""), (3, None, None)]
    batches = [
        ([(2, 10, None, "ALTERACAO"), (3, 20, None, "ALTERACAO")], [(10, 5), (20, 1)]),
        ([], [(10, 5), (20, 1)]),
        (
            [
                (1, None, None, "EXCLUSAO"),
                (3, 20, "41", "ALTERACAO"),
                (4, 10, None, None),
            ],
            [(10, 2)],
        ),
    ]
    records = [dict(zip(columns, row)) for row in included_rows + excluded_rows]
    extract_df = make_df(spark, schemas.BENEFICIARIES_SCHEMA, records)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = read_landing_stream(spark, str(landing_dir), schemas.MOVEMENTS_SCHEMA)
    for day, (movement_rows, expected_totals) in enumerate(batches, start=1):
        records = [
            dict(zip(columns, row), dt_movimento=datetime(2024, 7, day))
            for row in movement_rows
        ]
        pq.write_table(
            make_arrow_table(schemas.MOVEMENTS_SCHEMA, records),
            landing_dir / f"{day}.parquet",
        )
        job = run_to_completion(
            ActiveDemographicsStream(extract_df, stream_df, f"{tmp_path}/out", RULES)
        )
        assert rows(job.read(), "cd_operadora", "total") == expected_totals


@pytest.mark.parametrize("before_table", ["days", None])
def test_movements_are_counted_exactly_once_by_event_date(
    tmp_path, movements, distinct_movements, before_table
):
    fail_during_second_batch(
        DailyMovementsStream(movements, str(tmp_path / "out")), before_table
    )
    total_counts, late_counts = Counter(), Counter()
    for row in distinct_movements:
        key = (row.dt_movimento.date(), row.cd_operadora, row.tp_movimento)
        total_counts[key] += 1
        late_counts[key] += row.dt_carga - row.dt_movimento > timedelta(hours=24)
    daily_df = run_to_completion(
        DailyMovementsStream(movements, str(tmp_path / "out"))
    ).read()
    assert rows(daily_df) == sort_rows(
        (*key, total_counts[key], late_counts[key]) for key in total_counts
    )


def expected_validation_status(row, registered_operators):
    if row.tp_movimento == "EXCLUSAO":
        return "ok"
    if row.cd_operadora not in registered_operators:
        return "unknown_operator"
    if (
        row.dt_nascimento is None
        or not 0 <= row.dt_movimento.year - row.dt_nascimento <= 110
    ):
        return "birth_year"
    if row.tp_movimento == "CANCELAMENTO" and row.cd_bene_motiv_cancelamento is None:
        return "missing_reason"
    return "ok"


@pytest.mark.parametrize("before_table", ["accepted", None])
def test_movements_are_accepted_or_quarantined_exactly_once(
    spark, tmp_path, odd_tables, movements, distinct_movements, before_table
):
    operators_df = Registry(spark, odd_tables).operators
    job_args = (movements, operators_df, str(tmp_path / "out"))
    fail_during_second_batch(MovementValidationStream(*job_args), before_table)
    job = run_to_completion(MovementValidationStream(*job_args))
    registered_operators = {code for (code,) in rows(operators_df, "cd_operadora")}
    expected = sorted(
        (row.id_movimento, expected_validation_status(row, registered_operators))
        for row in distinct_movements
    )
    assert len({status for _, status in expected}) == 4
    for output_df, is_accepted in ((job.accepted(), True), (job.quarantined(), False)):
        expected_rows = [
            entry for entry in expected if (entry[1] == "ok") == is_accepted
        ]
        assert rows(output_df, "id_movimento", "verdict") == expected_rows


def test_operator_table_change_before_restart_does_not_drop_or_duplicate_movements(
    spark, tmp_path, odd_tables, movements, distinct_movements
):
    operators_df = Registry(spark, odd_tables).operators
    output_dir = str(tmp_path / "out")
    fail_during_second_batch(
        MovementValidationStream(movements, operators_df, output_dir), "accepted"
    )
    job = run_to_completion(
        MovementValidationStream(movements, operators_df.limit(0), output_dir)
    )
    assert rows(job.read(), "id_movimento") == sorted(
        row[:1] for row in distinct_movements
    )


def test_running_job_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = FileIngest(spark, str(landing_dir), str(tmp_path / "out"), RULES)
    query = job.start(every="100 milliseconds")
    try:
        assert job.read().isEmpty()
        write_files(tmp_path, {"a.csv": ["CD_OPERADORA", "1"]})
        (tmp_path / "a.csv").rename(landing_dir / "a.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read(), "cd_operadora", "total") == [(1, 1)]


def test_hidden_input_file_raises_error_with_file_name(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in", {"a.csv": ["CD_OPERADORA"], "_b.csv": ["CD_OPERADORA"]}
    )
    with pytest.raises(ValueError, match="_b.csv"):
        FileIngest(spark, landing_dir, str(tmp_path / "out"), RULES).catch_up()


def test_restart_fails_when_checkpoint_is_missing(tmp_path, movements):
    run_to_completion(DailyMovementsStream(movements, str(tmp_path / "out")))
    (tmp_path / "out" / "progress").rename(tmp_path / "mislaid")
    with pytest.raises(FileNotFoundError, match="progress is gone"):
        DailyMovementsStream(movements, str(tmp_path / "out")).catch_up()


def test_state_partition_count_is_independent_of_parent_session(
    spark, tmp_path, odd_tables, configure
):
    configure("spark.sql.shuffle.partitions", "500")
    streaming_spark = build_streaming_session(spark)
    beneficiaries_df = make_batched_stream(
        streaming_spark,
        odd_tables,
        "beneficiaries",
        schemas.BENEFICIARIES_SCHEMA,
        tmp_path,
    )
    plans_df = make_batched_stream(
        streaming_spark,
        odd_tables,
        "plan_hospitals",
        schemas.PLAN_HOSPITALS_SCHEMA,
        tmp_path,
    )
    run_to_completion(
        IndicatorStream(beneficiaries_df, plans_df, str(tmp_path / "out"), RULES)
    )
    assert len(list(tmp_path.glob("out/progress/state/0/[0-9]*"))) == STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_indicator_stream_rejects_distinct_plans_rule(tmp_path, movements):
    with pytest.raises(ValueError, match="batch job"):
        IndicatorStream(
            movements, movements, str(tmp_path), RULES.corrected("distinct_plans")
        )
