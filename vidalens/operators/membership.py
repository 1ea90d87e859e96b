"""Membership metrics over time, derived from enrolment start and end dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lead,
    least,
    lit,
    percentile,
    product,
    sequence,
    struct,
    when,
)

from vidalens.functions.measures import (
    AGE_SUMS,
    age_in,
    conditional_counts,
    has_operator,
    is_active,
    mean_age,
    percent,
    sum_counts,
)
from vidalens.functions.months import month_end, month_index, month_index_from_date
from vidalens.rules import Rules


def _filter_valid_enrolments(beneficiaries: DataFrame) -> DataFrame:
    """Keep enrolments that have an operator and a start date and do not end before they start."""
    start_date = col("dt_contratacao")
    end_date = col("dt_cancelamento")
    return beneficiaries.filter(
        has_operator()
        & start_date.isNotNull()
        & (end_date.isNull() | (end_date >= start_date))
    )


def _event_struct(month: Column, joined: int, exited: int, elderly: Column) -> Column:
    return struct(
        month.cast("bigint").alias("month"),
        lit(joined).alias("joined"),
        lit(exited).alias("exited"),
        elderly.alias("elderly"),
    )


def monthly_changes(beneficiaries: DataFrame, rules: Rules, until: date) -> DataFrame:
    """Sum ``joined``, ``exited`` and the net ``elderly`` change per operator and month index.

    Each enrolment produces at most three events regardless of its duration: its start, the January
    in which the member becomes elderly, and its end. Enrolments that end before they start are
    excluded.
    """
    elderly_year = col("dt_nascimento").cast("bigint") + rules.applied_bands.elderly_min
    intervals = _filter_valid_enrolments(beneficiaries).select(
        "cd_operadora",
        month_index(col("dt_contratacao")).alias("start"),
        month_index(col("dt_cancelamento")).alias("end"),
        (elderly_year * 12).alias("old_from"),
    )
    start = col("start")
    end = col("end")
    elderly_from = col("old_from")
    becomes_elderly = (elderly_from > start) & (end.isNull() | (elderly_from <= end))
    events = array(
        _event_struct(
            start, joined=1, exited=0, elderly=when(elderly_from <= start, 1)
        ),
        _event_struct(
            when(becomes_elderly, elderly_from), joined=0, exited=0, elderly=lit(1)
        ),
        _event_struct(end, joined=0, exited=1, elderly=when(elderly_from <= end, -1)),
    )
    return (
        intervals.select("cd_operadora", inline(events))
        .filter(col("month") <= month_index_from_date(until))
        .groupBy("cd_operadora", "month")
        .agg(*sum_counts("joined", "exited", "elderly"))
    )


def monthly_membership(
    beneficiaries: DataFrame, rules: Rules, until: date
) -> DataFrame:
    """Return each operator's new enrolments, exits, members and elderly share at each month end.

    Months are gap-filled from the operator's first enrolment through the month of ``until``.
    Running totals are computed over one row per month, so large operators do not cause skew.
    """
    window = Window.partitionBy("cd_operadora").orderBy("month")
    unchanged_until = (
        lead("month", default=month_index_from_date(until) + 1).over(window) - 1
    )
    is_event_month = col("shown") == col("month")
    return (
        monthly_changes(beneficiaries, rules, until)
        .withColumns(
            {
                "members": F.sum(col("joined") - col("exited")).over(window),
                "p60": F.sum("elderly").over(window),
                "unchanged_until": unchanged_until,
            }
        )
        .withColumn("shown", explode(sequence("month", "unchanged_until")))
        .select(
            "cd_operadora",
            month_end(col("shown")).alias("month_end"),
            when(is_event_month, col("joined")).otherwise(0).alias("joined"),
            when(is_event_month, col("exited")).otherwise(0).alias("exited"),
            "members",
            "p60",
            percent("p60", "members").alias("idosos"),
        )
    )


def yearly_turnover(beneficiaries: DataFrame, until: date) -> DataFrame:
    """Compute member counts, flows and turnover rates per operator and year with enrolments.

    Rates are percentages of the ``opening`` members. ``pct_lost`` counts only exits among those
    members, so unlike ``pct_exited`` it is not inflated by members who join and leave within the
    same calendar year. The final year ends at ``until``.
    """
    start_date = col("dt_contratacao")
    end_date = col("dt_cancelamento")
    year = col("data_ano")
    is_opening_member = col("first_year") < year
    exited_in_year = col("last_year").eqNullSafe(year)
    conditions = {
        "opening": is_opening_member,
        "joined": ~is_opening_member,
        "exited": exited_in_year,
        "closing": ~exited_in_year,
        "lost": is_opening_member & exited_in_year,
    }
    rates = {
        f"pct_{flow}": percent(flow, "opening") for flow in ("joined", "exited", "lost")
    }
    years = sequence("first_year", coalesce("last_year", lit(until.year)))
    return (
        _filter_valid_enrolments(beneficiaries)
        .filter(start_date <= until)
        .groupBy(
            "cd_operadora",
            F.year(start_date).alias("first_year"),
            when(end_date <= until, F.year(end_date)).alias("last_year"),
        )
        .agg(count("*").alias("people"))
        .withColumn("data_ano", explode(years))
        .groupBy("cd_operadora", "data_ano")
        .agg(*conditional_counts(conditions, col("people")))
        .withColumns(rates)
    )


def compute_retention_curves(beneficiaries: DataFrame, until: date) -> DataFrame:
    """Compute each operator's Kaplan-Meier curve: the percentage retained beyond ``months``.

    Enrolments still active at ``until`` are right-censored: they count as ``at_risk`` only for
    their observed duration, so new members do not inflate a fast-growing operator's retention.
    Tenure is measured in calendar months, with one row for each tenure that has at least one exit.
    """
    start_date = col("dt_contratacao")
    end_date = col("dt_cancelamento")
    tenure_months = month_index(least(end_date, lit(until))) - month_index(start_date)
    operator_window = Window.partitionBy("cd_operadora")
    survival_rate = 1 - col("exited") / col("at_risk")
    return (
        _filter_valid_enrolments(beneficiaries)
        .filter(start_date <= until)
        .groupBy("cd_operadora", tenure_months.alias("months"))
        .agg(count("*").alias("people"), count_if(end_date <= until).alias("exited"))
        .withColumn(
            "at_risk", F.sum("people").over(operator_window.orderBy(desc("months")))
        )
        .filter(col("exited") > 0)
        .select(
            "cd_operadora",
            "months",
            "at_risk",
            "exited",
            (
                product(survival_rate).over(operator_window.orderBy("months")) * 100
            ).alias("pct_retained"),
        )
    )


def cancellation_reasons(beneficiaries: DataFrame, year: int) -> DataFrame:
    """Return the cancellation count, mean age and median tenure in days per operator and reason.

    The exact median is computed from frequency counts, so each group holds one entry per distinct
    tenure rather than one per member.
    """
    keys = ("cd_operadora", "cd_bene_motiv_cancelamento")
    age = age_in(year)
    tenure_days = datediff("dt_cancelamento", "dt_contratacao")
    operator_total = F.sum("cancelled").over(Window.partitionBy("cd_operadora"))
    return (
        beneficiaries.filter(has_operator() & ~is_active())
        .groupBy(*keys, when(tenure_days >= 0, tenure_days).alias("days"))
        .agg(
            count("*").alias("cancelled"),
            count(age).alias("known_ages"),
            F.sum(age).alias("age_sum"),
        )
        .groupBy(*keys)
        .agg(
            percentile("days", 0.5, col("cancelled")).alias("median_days"),
            *sum_counts("cancelled", *AGE_SUMS),
        )
        .select(
            *keys,
            "cancelled",
            percent("cancelled", operator_total).alias("pct_cancelled"),
            mean_age().alias("media_anos"),
            "median_days",
        )
    )
