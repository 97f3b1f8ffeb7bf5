"""Dashboard reports over the store tables.

Every report takes the stored table(s) as DataFrames and returns a lazy
DataFrame: partial aggregation on the executors, one small shuffle, and for the
top-k reports a ``TakeOrderedAndProject`` rather than a global sort. Ties in
the report ordering are broken by the group key, ascending. Rounding is on
the exact binary value of the double: half away from zero for reports, half to
even for the success rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import age_group, month_key, ratio_percent, round_half_even, round_half_up

C = F.col


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _year(as_of_year: int | None) -> F.Column:
    return F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)


def patient_demographics(patients: DataFrame) -> DataFrame:
    """Patients per gender with each gender's share of all counted patients (1 dp)."""
    counts = patients.where(C("gender").isNotNull()).groupBy("gender").agg(
        F.count(F.lit(1)).alias("total_patients")
    )
    # The window runs over the already aggregated rows, one per gender.
    total = F.sum("total_patients").over(Window.partitionBy())
    return counts.select(
        "gender",
        "total_patients",
        round_half_up(ratio_percent(C("total_patients"), total), 1).alias("percentage"),
    ).orderBy(C("total_patients").desc(), C("gender").asc())


def with_age_group(patients: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """patient_id, birth_date and the age band as of ``as_of_year``, by default the current year."""
    return patients.select(
        "patient_id", "birth_date", age_group(C("birth_date"), _year(as_of_year)).alias("age_group")
    )


def age_distribution(patients: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Patients per age band as of a year, by default the current one; bands without patients are absent."""
    return (
        patients.groupBy(age_group(C("birth_date"), _year(as_of_year)).alias("age_group"))
        .agg(F.count(F.lit(1)).alias("total_patients"))
        .orderBy(C("total_patients").desc(), C("age_group").asc())
    )


def lab_result_summary(observations: DataFrame, limit: int | None = 20) -> DataFrame:
    """Per (test name, unit): count, mean, min, max (2 dp), abnormal count and rate (1 dp).

    A NULL unit is its own group. The ``limit`` largest groups are kept.
    """
    groups = (
        observations.where(C("value").isNotNull() & C("display").isNotNull())
        .groupBy(C("display").alias("test_name"), "unit")
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            F.avg("value").alias("_avg"),
            F.min("value").alias("_min"),
            F.max("value").alias("_max"),
            _count_if(C("is_abnormal")).alias("abnormal_count"),
        )
    )
    out = groups.select(
        "test_name",
        "total_results",
        round_half_up(C("_avg"), 2).alias("avg_value"),
        round_half_up(C("_min"), 2).alias("min_value"),
        round_half_up(C("_max"), 2).alias("max_value"),
        "unit",
        "abnormal_count",
        round_half_up(ratio_percent(C("abnormal_count"), C("total_results")), 1).alias(
            "abnormal_rate"
        ),
    ).orderBy(C("total_results").desc(), C("test_name").asc(), C("unit").asc_nulls_last())
    return out if limit is None else out.limit(limit)


def abnormal_results(observations: DataFrame) -> DataFrame:
    """Every abnormal observation, newest effective date (as text) first; no limit."""
    return (
        observations.where(C("is_abnormal"))
        .select(
            "observation_id",
            "patient_id",
            C("display").alias("test_name"),
            "value",
            "unit",
            "reference_low",
            "reference_high",
            "effective_date",
        )
        .orderBy(C("effective_date").desc_nulls_last(), C("observation_id").asc_nulls_last())
    )


def abnormal_count(observations: DataFrame) -> DataFrame:
    """Number of stored observations flagged abnormal."""
    return observations.agg(_count_if(C("is_abnormal")).cast("bigint").alias("abnormal_count"))


def medication_summary(medications: DataFrame, limit: int | None = 20) -> DataFrame:
    """Per medication name: prescriptions and active, cancelled, completed counts."""
    out = (
        medications.where(C("medication_name").isNotNull())
        .groupBy("medication_name")
        .agg(
            F.count(F.lit(1)).alias("total_prescriptions"),
            _count_if(C("status") == "active").alias("active"),
            _count_if(C("status") == "cancelled").alias("cancelled"),
            _count_if(C("status") == "completed").alias("completed"),
        )
        .orderBy(C("total_prescriptions").desc(), C("medication_name").asc())
    )
    return out if limit is None else out.limit(limit)


def medication_status_breakdown(summary: DataFrame) -> DataFrame:
    """Active, cancelled and completed counts summed over the summary's rows.

    Three rows (Status, Count); none if the summary is empty.
    """
    sums = summary.agg(
        F.sum("active").alias("Active"),
        F.sum("cancelled").alias("Cancelled"),
        F.sum("completed").alias("Completed"),
        F.count(F.lit(1)).alias("_n"),
    ).where(C("_n") > 0)
    return sums.unpivot(
        [], ["Active", "Cancelled", "Completed"], "Status", "Count"
    ).select("Status", C("Count").cast("bigint").alias("Count"))


def encounter_trends(encounters: DataFrame, limit: int | None = 12) -> DataFrame:
    """Per start month: total and ambulatory, inpatient, emergency encounters; latest months."""
    out = (
        encounters.where(C("start").isNotNull())
        .groupBy(month_key(C("start")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            _count_if(C("class") == "AMB").alias("ambulatory"),
            _count_if(C("class") == "IMP").alias("inpatient"),
            _count_if(C("class") == "EMER").alias("emergency"),
        )
        .orderBy(C("month").desc())
    )
    return out if limit is None else out.limit(limit)


def encounter_class_breakdown(trends: DataFrame) -> DataFrame:
    """The trend's three class columns as (month, class, count) rows, zeros kept."""
    return trends.unpivot(
        ["month"], ["ambulatory", "inpatient", "emergency"], "class", "count"
    ).select("month", "class", C("count").cast("bigint").alias("count"))


def run_history(runs: DataFrame, limit: int = 20) -> DataFrame:
    """The latest run-log rows: run time descending, then run id descending."""
    return (
        runs.orderBy(C("run_at").desc(), C("run_id").desc())
        .limit(limit)
        .select("run_at", "resource", "records_extracted", "records_loaded", "status")
    )


def run_success_rate(history: DataFrame) -> DataFrame:
    """Percent of the given run-log rows whose status is exactly 'success' (1 dp, ties to even)."""
    agg = history.agg(
        _count_if(C("status") == "success").alias("_ok"), F.count(F.lit(1)).alias("_n")
    ).where(C("_n") > 0)
    return agg.select(round_half_even(ratio_percent(C("_ok"), C("_n")), 1).alias("success_rate"))
