"""Test the query plan properties and helpers that large-scale runs depend on."""

import io
import re
from contextlib import redirect_stdout
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, when

from tests.support import REPORT_SQL, assert_matches_sql, get_data_dir, make_df, rows
from vidalens import Rules
from vidalens.jobs.indicator_store import IndicatorStore
from vidalens.jobs.registry_updates import (
    DemographicsView,
    MovementLog,
    materialize_extract,
)
from vidalens.operators import lookups
from vidalens.operators.beneficiaries import _latest_of_each, get_latest_enrolments
from vidalens.operators.families.pairs import with_hospitals
from vidalens.operators.indicators import indicator_table, aggregate_by_operator
from vidalens.operators.lookups import lookup_join
from vidalens.operators.movements import apply_movements
from vidalens.plans.beneficiaries import beneficiary_dedup, operator_members
from vidalens.plans.catalog import REPORTS
from vidalens.scratch import (
    materialize_as_parquet,
    checkpointed,
    new_scratch_path,
    get_scratch_root,
)
from vidalens.sinks.versions import VersionedTable
from vidalens.sources.operator_list import create_operator_list
from vidalens.sources.schemas import BENEFICIARIES_SCHEMA
from vidalens.sources.tables import Registry

RULES = Rules(year=2024)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_indicator_table_scans_each_source_once_with_column_pruning(spark):
    registry = Registry(spark, get_data_dir("sf0.001"))
    tables = (registry.beneficiaries, registry.plan_hospitals)
    assert re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(aggregate_by_operator(*tables, RULES)),
    ) == [
        "cd_operadora:bigint,dt_nascimento:int",
        "cd_operadora:string,de_tipo_contratacao:string",
    ]
    assert not re.search(
        "Scan parquet|Join|Window", get_query_plan(indicator_table(*tables, RULES))
    )


@pytest.mark.parametrize(
    ("name", "n_scans"), [("plan_key_check", 1), ("network_gaps", 0)]
)
def test_reports_do_not_rescan_plan_hospitals(spark, name, n_scans):
    plan = get_query_plan(REPORTS[name](spark, get_data_dir("sf0.001")))
    assert len(re.findall(r"Location: .*plan_hospitals", plan)) == n_scans


def test_operator_members_pushes_down_birth_year_filters(spark):
    plan = get_query_plan(operator_members(spark, get_data_dir("sf0.001")))
    assert (
        "GreaterThanOrEqual(dt_nascimento,1965), LessThanOrEqual(dt_nascimento,2009)"
        in plan
    )


def test_upsert_pushes_down_operator_filter(spark, tmp_path):
    beneficiaries_df = Registry(spark, get_data_dir("sf0.001")).beneficiaries
    store = IndicatorStore(spark, str(tmp_path))
    with patch.object(VersionedTable, "write") as mock_write:
        store.upsert(beneficiaries_df, create_operator_list(spark, [3, 4]), RULES)
    assert re.search(
        r"PushedFilters: .*In\(cd_operadora, \[3,4]",
        get_query_plan(mock_write.call_args.args[0]),
    )


def test_dedup_skips_full_row_shuffle_for_most_unique_enrolments(spark):
    with patch(
        "vidalens.operators.beneficiaries._latest_of_each", wraps=_latest_of_each
    ) as mock_dedup:
        counts = [
            n
            for (n,) in rows(
                beneficiary_dedup(spark, get_data_dir("sf0.001")), "n_rows"
            )
        ]
    n_duplicate_rows = sum(n for n in counts if n > 1)
    assert (
        0
        < n_duplicate_rows
        <= mock_dedup.call_args.args[0].count()
        < n_duplicate_rows + len(counts) / 50
    )


def test_dedup_counts_ids_in_one_shuffle_without_coalescing_partitions(spark):
    with patch(
        "vidalens.operators.beneficiaries.checkpointed", wraps=checkpointed
    ) as mock_checkpointed:
        beneficiary_dedup(spark, get_data_dir("sf0.001"))
    final_plan, separator, _ = get_query_plan(
        mock_checkpointed.call_args.args[0]
    ).partition("== Initial Plan ==")
    assert (
        separator
        and final_plan.count("Exchange") == 1
        and "AQEShuffleRead" not in final_plan
    )


@pytest.mark.parametrize(
    "sift_keys", [lookups.SIFT_KEYS, 0], ids=["roomy filter", "full filter"]
)
def test_precounting_ids_does_not_change_latest_enrolments(
    spark, monkeypatch, sift_keys
):
    monkeypatch.setattr(lookups, "SIFT_KEYS", sift_keys)
    # Synthetic enrolment records.
    columns = ("id_beneficiario", "dt_carga", "cd_operadora", "sg_uf")
    may = datetime(2024, 5, 1)
    june = datetime(2024, 6, 1)
    unique_records = [(None, may, 1, "SP"), (-(2**63), None, None, None)]
    unique_records += [(n, may, n, "") for n in range(100)]
    duplicates = [
        (None, june, None, None),
        (1, may, 1, ""),
        (2, may, 2, "é"),
        (3, None, 9, "RJ"),
    ]
    for records in (
        [],
        unique_records,
        unique_records + duplicates,
        unique_records * 2 + [(100, may, 1, "SP")],
    ):
        input_df = make_df(
            spark,
            BENEFICIARIES_SCHEMA,
            [dict(zip(columns, record)) for record in records],
        )
        latest_df = get_latest_enrolments(input_df, stored=True)
        expected_df = get_latest_enrolments(input_df)
        assert latest_df.schema == expected_df.schema
        assert rows(latest_df) == rows(expected_df)


def test_bloom_filter_size_is_capped(spark, monkeypatch, table):
    monkeypatch.setattr(lookups, "SIFT_KEYS", 400)
    with patch.object(F, "broadcast", wraps=broadcast) as mock_broadcast:
        _, unmatched_df = lookups.split_by_bloom_filter(
            spark.range(12_000).toDF("key"), table, ["key"]
        )
    assert mock_broadcast.call_args.args[0].count() <= 101
    assert unmatched_df.isEmpty()


def get_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def test_small_batch_refresh_reads_fraction_of_extract_and_log(
    spark, tmp_path, configure
):
    configure("parquet.hadoop.vectored.io.enabled", "false")
    enrolments_df = spark.range(2_000_000).selectExpr(
        "id id_beneficiario",
        "pmod(hash(id), 300) cd_operadora",
        "1930 + pmod(hash(id, 1), 90) dt_nascimento",
        "string(null) cd_bene_motiv_cancelamento",
    )

    def make_deletions(condition, time):
        ordering_exprs = f"{time} dt_movimento", "0 id_movimento"
        return enrolments_df.filter(condition).selectExpr(
            "*", *ordering_exprs, "'EXCLUSAO' tp_movimento"
        )

    view = DemographicsView(
        materialize_extract(enrolments_df, f"{tmp_path}/extract"), str(tmp_path), RULES
    )
    view.create()
    view.refresh(make_deletions("id_beneficiario % 3 = 0", time=1))
    stored_bytes = sum(path.stat().st_size for path in tmp_path.rglob("part-*"))
    bytes_read_before = get_bytes_read(spark)
    view.refresh(make_deletions("id_beneficiario IN (3, 4, 1999998)", time=2))
    assert 0 < get_bytes_read(spark) - bytes_read_before < stored_bytes / 5
    assert rows(view.read().agg(F.sum("total"))) == [(1_333_332,)]


def deletions(spark, n_ids, time=0):
    ordering_exprs = f"{time} dt_movimento", "0 id_movimento"
    return spark.range(n_ids).selectExpr(
        "id id_beneficiario", *ordering_exprs, "'EXCLUSAO' tp_movimento"
    )


def test_movement_log_appends_first_batches_without_count_or_compaction(
    spark, tmp_path
):
    log = MovementLog(spark, f"{tmp_path}/log")
    with patch.object(
        type(spark.range(0)), "count", side_effect=AssertionError("counted")
    ):
        for time in range(3):
            log.merge(deletions(spark, 10, time))
    assert [path.name for path in tmp_path.iterdir()] == ["log"]
    assert log.since(0).count() == 30


@pytest.mark.parametrize(("n_ids", "shuffled"), [(10, False), (11, True)])
def test_large_batch_ids_are_not_broadcast(
    spark, tmp_path, monkeypatch, n_ids, shuffled
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 10)
    log = MovementLog(spark, f"{tmp_path}/log")
    log.merge(deletions(spark, 1))
    with patch.object(
        lookups, "_salted_join", wraps=lookups._salted_join
    ) as mock_salted_join:
        log.merge(deletions(spark, n_ids, time=1))
    assert mock_salted_join.called == shuffled


def test_refresh_scans_logged_batch_once_for_ids_and_once_for_changes(
    spark, tmp_path, odd_tables
):
    registry = Registry(spark, odd_tables)
    view = DemographicsView(registry.beneficiaries, str(tmp_path), RULES)
    view.create()
    original_write = VersionedTable.write
    with (
        patch.object(
            type(spark.range(0)), "count", side_effect=AssertionError("counted")
        ),
        patch.object(
            VersionedTable, "write", autospec=True, side_effect=original_write
        ) as mock_write,
    ):
        view.refresh(registry.movements)
    assert (
        len(
            re.findall(
                r"Location: .*/movements/v",
                get_query_plan(mock_write.call_args.args[1]),
            )
        )
        == 2
    )


def test_active_only_view_pushes_down_cancellation_filter_to_sorted_extract(
    spark, tmp_path
):
    extract_df = Registry(spark, get_data_dir("sf0.001")).beneficiaries
    materialized_df = materialize_extract(extract_df, f"{tmp_path}/extract")
    assert materialized_df.count() == extract_df.count()
    for path in tmp_path.rglob("part-*"):
        records = pq.read_table(path).to_pylist()
        sort_keys = [
            (r["cd_bene_motiv_cancelamento"] is not None, r["id_block"])
            for r in records
        ]
        assert sort_keys == sorted(sort_keys)
    with patch.object(VersionedTable, "write") as mock_write:
        DemographicsView(
            materialized_df, str(tmp_path), RULES.corrected("active_only")
        ).create()
    assert re.search(
        r"PushedFilters: .*IsNull\(cd_bene_motiv",
        get_query_plan(mock_write.call_args.args[0]),
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the keys are 7 and a third are null."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id).cast("int")
    return spark.range(24_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(12_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"BROADCAST_ROWS": 0},
        {"BROADCAST_ROWS": 0, "FILTER_WORDS": 3},
        {"BROADCAST_ROWS": 0, "FILTER_KEYS": 0},
    ],
    ids=["broadcast", "filtered", "crowded filter", "no filter"],
)
def test_lookup_join_matches_native_join(monkeypatch, skewed, table, how, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(lookups, name, limit)
    assert rows(lookup_join(skewed, table, ["key"], how)) == rows(
        skewed.join(table, "key", how)
    )


@pytest.fixture
def too_large_to_broadcast(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_large_lookup_skips_broadcast_and_salts_hot_keys(configure, skewed, table):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "64")
    joined_df = lookup_join(skewed, table, ["key"], "left")
    assert "Broadcast" not in get_query_plan(joined_df)
    (max_partition_size,) = max(
        rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    )
    assert max_partition_size < 24_000 / 6


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize(
    "sides", [("network_a", "network_b"), ("network_b", "network_a")]
)
def test_pairs_sharing_a_pivot_are_spread_across_partitions(spark, configure, sides):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    networks_df = spark.range(12_000)
    shards_df = networks_df.selectExpr(
        "8 n_parts", "0 shard", "id network", "array(id) hospitals"
    )
    pairs_df = with_hospitals(
        networks_df.selectExpr("id", "7L", "8").toDF(*sides, "n_parts"), shards_df
    )
    partition_sizes = [
        n for (n,) in rows(pairs_df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 12_000 / 5


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_lookup_join_skips_shuffle_for_most_unmatched_rows(spark, table, how):
    with patch.object(
        lookups, "_salted_join", wraps=lookups._salted_join
    ) as mock_salted_join:
        lookup_join(spark.range(500_000).toDF("key"), table, ["key"], how)
    assert 12_000 <= mock_salted_join.call_args.args[0].count() < 12_000 + 500_000 / 100


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_materializing_candidate_rows_preserves_null_and_duplicate_keys(
    skewed, table, how
):
    for lookup_df in (table, table.limit(0)):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how, few_match=True)
        assert rows(joined_df) == rows(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_merge_detects_hot_key_without_scanning_full_registry(spark):
    registry_df = spark.range(50_000).selectExpr("if(id < 500, 7, id) id_beneficiario")
    with (
        patch.object(lookups, "_is_hot", wraps=lookups._is_hot) as mock_is_hot,
        patch.object(
            lookups, "_salted_join", wraps=lookups._salted_join
        ) as mock_salted_join,
    ):
        merged_df = apply_movements(registry_df, deletions(spark, 100))
    assert mock_is_hot.call_args.args[0].count() < 1_000
    assert (
        registry_df.filter("id_beneficiario = 7")
        .filter(mock_salted_join.call_args.args[3])
        .count()
        == 500
    )
    assert merged_df.count() == 49_500


@pytest.mark.usefixtures("too_large_to_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "age_bracket_counts",
        "beneficiary_upsert",
        "demographics_incremental_refresh",
        "hospital_reach",
        "operator_transfers",
        "plan_network_families",
        "source_line_quarantine",
    ],
)
def test_reports_match_sql_with_broadcast_disabled(spark, odd_tables, name):
    assert_matches_sql(REPORTS[name](spark, odd_tables), REPORT_SQL[name], odd_tables)


def test_intermediate_tables_use_configured_scratch_root(spark):
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        get_scratch_root(spark) in path
        for path in materialize_as_parquet(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "k8s://localhost"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("master", ["local[2]", "local-cluster[2,1,1024]"])
def test_local_master_uses_temp_dir_unless_checkpoint_dir_is_set(master):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    with patch("vidalens.scratch.Files") as mock_files:
        scratch_root = get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    mock_files().make_temporary_folder.assert_called_once_with(scratch_root)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_scratch_root(configured_spark) == "hdfs:///shared"
    context.setCheckpointDir.assert_called_with("hdfs:///shared")
