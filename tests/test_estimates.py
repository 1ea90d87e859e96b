"""Tests for sampling, sketches and models: invariants and holdout accuracy."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, floor, lit, when

from tests.support import assert_same_rows, get_data_dir, make_df, rows, run_sql
from vidalens import Rules
from vidalens.models.cancellation import predict_holdout_risk
from vidalens.models.forecast import backtest, forecast_upcoming_months
from vidalens.models.imputation import impute_ages
from vidalens.models.segments import segment_operators
from vidalens.operators import sampling
from vidalens.operators.networks import approx_network_size
from vidalens.operators.sampling import sample_per_operator
from vidalens.plans.beneficiaries import PERSON, beneficiary_sample
from vidalens.plans.sql_parts import AGE_SQL, PLANS_SQL
from vidalens.sources.schemas import ENROLMENT_SCHEMA, PLAN_HOSPITALS_SCHEMA
from vidalens.sources.tables import Registry

UNTIL = date(2024, 6, 30)
ORIGIN = date(2023, 6, 30)


@pytest.fixture(scope="module")
def sample(spark):
    return Registry(spark, get_data_dir("sf0.01"))


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_tables):
    return odd_tables if request.param == "odd" else get_data_dir("sf0.01")


def update_where(df, condition, **values):
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def test_sample_has_exact_size_and_is_subset_of_population(spark, folder):
    population = Counter(rows(Registry(spark, folder).beneficiaries, *PERSON))
    sizes = Counter(row[1] for row in population.elements() if row[1] is not None)
    sampled = rows(beneficiary_sample(spark, folder, size=25))
    assert Counter(row[:4] for row in sampled) <= population
    assert Counter(row[1] for row in sampled) == {
        code: min(n, 25) for code, n in sizes.items()
    }
    assert all(row[4] == sizes[row[1]] / min(sizes[row[1]], 25) for row in sampled)


def test_sample_depends_on_seed_but_not_on_partitioning_or_margin(spark):
    df = spark.range(5000).withColumn("cd_operadora", col("id") % 3)
    sampled = rows(sample_per_operator(df, 50, seed=1))
    assert (
        rows(sample_per_operator(df.repartition(7), 50, seed=1, margin=0.1)) == sampled
    )
    assert rows(sample_per_operator(df, 50, seed=2)) != sampled


def test_sample_is_independent_of_file_names_and_splits(spark, tmp_path, sample):
    sample.beneficiaries.repartition(5).write.parquet(
        f"{tmp_path}/beneficiaries.parquet"
    )
    samples = (
        beneficiary_sample(spark, folder)
        for folder in (str(tmp_path), get_data_dir("sf0.01"))
    )
    assert rows(next(samples)) == rows(next(samples))


def test_duplicate_rows_are_sampled_proportionally_regardless_of_range_size(
    spark, monkeypatch
):
    person = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(60_000).select(
        lit(1).alias("cd_operadora"), person.alias("person")
    )
    sampled = rows(sample_per_operator(df), "person")
    assert 280 < sampled.count((-1,)) < 390
    monkeypatch.setattr(sampling, "COPIES_PER_RANGE", 777)
    assert rows(sample_per_operator(df), "person") == sampled


def test_sketch_estimates_are_close_to_exact_counts(spark, folder):
    _, exact = run_sql(
        f"""SELECT ['operator_state', 'operator', NULL, 'all'][grouping(cd_operadora, sg_uf) + 1],
                   cd_operadora, sg_uf, count(*), count(DISTINCT id_plano),
                   count(DISTINCT id_estabelecimento)
            FROM {PLANS_SQL} GROUP BY ROLLUP (cd_operadora, sg_uf)
            HAVING (grouping(cd_operadora) OR cd_operadora IS NOT NULL)
               AND (grouping(sg_uf) OR sg_uf IS NOT NULL)""",
        folder,
    )
    actual = rows(approx_network_size(Registry(spark, folder).plan_hospitals))
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in exact])
    estimates = {row[:4]: row[4:] for row in actual}
    for row in exact:
        assert estimates[row[:4]] == pytest.approx(row[4:], rel=0.05, abs=3)


def test_sketch_estimates_are_accurate_for_large_networks(spark):
    links = spark.range(600_000).selectExpr(
        "id % 2 cd_operadora",
        "'SP' sg_uf",
        "id id_plano",
        "id % 50001 id_estabelecimento",
    )
    overall = approx_network_size(links).where("area_level = 'all'").first()
    assert overall[-2:] == pytest.approx((600_000, 50_001), rel=0.05)


def test_segments_are_a_fixed_point_of_k_means(spark, folder):
    result = segment_operators(Registry(spark, folder).beneficiaries, Rules(2024))
    _, expected_shares = run_sql(
        f"""SELECT cd_operadora, avg(({AGE_SQL} <= 15)::INT) * 100, avg(({AGE_SQL} >= 60)::INT) * 100
            FROM beneficiaries WHERE cd_operadora IS NOT NULL
            GROUP BY ALL HAVING count({AGE_SQL}) >= 20""",
        folder,
    )
    assert_same_rows(
        rows(result, "cd_operadora", "pct_young", "pct_old"), expected_shares
    )
    pdf = result.toPandas()
    points = pdf[["pct_young", "pct_old"]]
    centroids = pdf[["centre_young", "centre_old"]].to_numpy()
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert np.allclose(points.groupby(pdf.segment).transform("mean"), centroids)
    assigned_distances = np.linalg.norm(points - centroids, axis=1)
    for centroid in np.unique(centroids, axis=0):
        assert (
            assigned_distances <= np.linalg.norm(points - centroid, axis=1) + 1e-9
        ).all()
    assert (assigned_distances**2).sum() <= 0.5 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("n_points", [1, 3, 4, 5])
def test_segment_count_is_capped_by_distinct_points(spark, n_points):
    n_elderly = when(col("cd_operadora") < n_points, col("cd_operadora")).otherwise(0)
    members = spark.range(20 * 200).withColumn("cd_operadora", floor(col("id") / 20))
    birth_year = when(col("id") % 20 < n_elderly, 1950).otherwise(1990)
    result = segment_operators(
        members.withColumn("dt_nascimento", birth_year), Rules(2024)
    )
    assert set(rows(result, "segment")) == {
        (segment,) for segment in range(min(n_points, 4))
    }


def test_cancellation_risk_meets_auc_and_calibration_thresholds(sample):
    scored = predict_holdout_risk(
        sample.beneficiaries, sample.plan_hospitals, UNTIL
    ).toPandas()
    assert len(scored) == sample.beneficiaries.where("id_beneficiario % 5 = 0").count()
    assert scored.probability.between(0, 1).all()
    positives = scored.cancelled.sum()
    negatives = (~scored.cancelled).sum()
    rank_sum = scored.probability.rank()[scored.cancelled].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.74
    assert abs(scored.probability.mean() - scored.cancelled.mean()) <= 0.03


def test_cancellation_risk_has_no_leakage_from_holdout_labels_or_end_dates(sample):
    def predict_risks(df):
        scored = predict_holdout_risk(df, sample.plan_hospitals, UNTIL)
        return rows(scored, "id_beneficiario", "probability")

    is_holdout = col("id_beneficiario") % 5 == 0
    relabelled = update_where(
        sample.beneficiaries, is_holdout, cd_bene_motiv_cancelamento="41"
    )
    assert predict_risks(
        relabelled.drop("dt_cancelamento", "dt_carga")
    ) == predict_risks(sample.beneficiaries)


@pytest.mark.parametrize("reasons", [[], [None, None], ["41"], ["41", None]])
def test_models_handle_empty_or_tiny_training_sets(spark, reasons):
    columns = (
        "id_beneficiario",
        "cd_operadora",
        "dt_nascimento",
        "cd_bene_motiv_cancelamento",
    )
    training = [
        dict(zip(columns, (n, n, 1990 + n, reason)))
        for n, reason in enumerate(reasons, start=1)
    ]
    df = make_df(spark, ENROLMENT_SCHEMA, [*training, {"id_beneficiario": 5}])
    (risk,) = predict_holdout_risk(
        df, make_df(spark, PLAN_HOSPITALS_SCHEMA, []), UNTIL
    ).collect()
    (age,) = impute_ages(df, 2024).collect()
    assert 0 <= risk.probability <= 1
    assert 0 <= age.estimated_age <= 110


def test_imputation_returns_invalid_age_and_holdout_rows(spark, folder):
    result = impute_ages(Registry(spark, folder).beneficiaries, 2024)
    _, expected = run_sql(
        f"""SELECT id_beneficiario, if({AGE_SQL} BETWEEN 0 AND 110, 'check', 'impute') AS role, {AGE_SQL}
            FROM beneficiaries WHERE role = 'impute' OR id_beneficiario % 5 = 0""",
        folder,
    )
    actual = rows(result)
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 110 for row in actual)


def test_imputation_beats_mean_baseline_without_label_leakage(sample):
    is_holdout = col("id_beneficiario") % 5 == 0
    has_valid_age = col("dt_nascimento").between(1914, 2024)
    training = sample.beneficiaries.where(has_valid_age & ~is_holdout)
    mean_age = 2024 - training.agg(avg("dt_nascimento")).first()[0]
    result = impute_ages(sample.beneficiaries, 2024)
    holdout = result.where("row_role = 'check'").toPandas()
    error = math.dist(holdout.anos, holdout.estimated_age)
    assert error <= 0.98 * math.dist(holdout.anos, [mean_age] * len(holdout))

    relabelled = impute_ages(
        update_where(sample.beneficiaries, is_holdout, dt_nascimento=1950), 2024
    )
    columns = ("id_beneficiario", "estimated_age")
    assert rows(relabelled, *columns) == rows(result, *columns)


def test_backtest_actuals_match_sql_for_every_operator_with_members(spark, folder):
    is_active_sql = "dt_contratacao <= {0} AND coalesce(dt_cancelamento > {0}, true)"
    _, expected = run_sql(
        f"""SELECT cd_operadora, day, count(*) FILTER ({is_active_sql.format("day")})
            FROM (SELECT *, last_day(DATE '2023-07-01' + to_months(unnest(range(12)))) AS day,
                         DATE '2023-06-30' AS origin
                  FROM beneficiaries WHERE cd_operadora IS NOT NULL)
            GROUP BY ALL HAVING count(*) FILTER ({is_active_sql.format("origin")}) > 0""",
        folder,
    )
    actual = rows(backtest(Registry(spark, folder).beneficiaries, UNTIL))
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] < math.inf for row in actual)


def test_forecast_beats_naive_baseline_without_lookahead(sample):
    start_date = col("dt_contratacao")
    end_date = col("dt_cancelamento")
    enrolled = sample.beneficiaries.where(start_date <= ORIGIN)
    origin_df = update_where(enrolled, end_date > ORIGIN, dt_cancelamento=None)
    origin_counts = dict(
        rows(origin_df.where(end_date.isNull()).groupBy("cd_operadora").count())
    )
    result = backtest(sample.beneficiaries, UNTIL)
    pdf = result.toPandas()
    naive_error = (pdf.actual - pdf.cd_operadora.map(origin_counts)).abs().sum()
    assert (pdf.actual - pdf.forecast).abs().sum() <= 0.6 * naive_error

    columns = ("cd_operadora", "month_end", "forecast")
    assert rows(backtest(origin_df, UNTIL), *columns) == rows(result, *columns)


@pytest.mark.parametrize("extracted", [ORIGIN, date(2023, 7, 12)])
def test_previous_year_forecast_matches_backtest(sample, extracted):
    expected = rows(
        backtest(sample.beneficiaries, UNTIL), "cd_operadora", "month_end", "forecast"
    )
    assert_same_rows(
        forecast_upcoming_months(sample.beneficiaries, extracted).collect(), expected
    )


def test_forecast_tracks_exponential_growth(spark):
    records = [
        {
            "cd_operadora": 1,
            "dt_contratacao": date(2019 + month // 12, month % 12 + 1, 15),
        }
        for month in range(6, 66)
        for _ in range(round(6 * 3 ** (month / 12)))
    ]
    result = rows(
        backtest(make_df(spark, ENROLMENT_SCHEMA, records), UNTIL), "actual", "forecast"
    )
    actual, forecast = zip(*result)
    assert len(actual) == 12 and forecast == pytest.approx(actual, rel=0.05)
