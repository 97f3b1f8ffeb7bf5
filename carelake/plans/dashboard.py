"""Every figure of the clinical dashboard, recomputed from the store in one table.

Rows are (page, figure, label, value), one per number that a page shows: the overview counts,
demographics and age bands; all figures of the twenty largest lab groups; the abnormal results; the
twenty most prescribed medications and their status breakdown; the monthly encounter trend by class;
and the latest runs with their success rate. Each report is computed once and its number columns
become rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators import reports
from carelake.plans.warehouse import Warehouse

C = F.col


def _label(*columns: str) -> Column:
    """The columns' texts joined by ' | '; a NULL shows as 'none', so that it differs from an empty text."""
    return F.concat_ws(" | ", *[F.coalesce(C(c).cast("string"), F.lit("none")) for c in columns])


def _figures(report: DataFrame, page: str, label: Column, figures: dict[str, str]) -> DataFrame:
    """One row per report row and figure; ``figures`` maps each figure's name to its column."""
    values = [F.struct(F.lit(name).alias("figure"), C(c).cast("double").alias("value")) for name, c in figures.items()]
    return report.select(F.lit(page).alias("page"), label.cast("string").alias("label"), F.inline(F.array(*values))).select(
        "page", "figure", "label", "value")


def _same(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def dashboard_figures(store: Warehouse, as_of_year: int | None = None) -> DataFrame:
    """All dashboard figures; age bands are as of a year, by default the current one."""
    patients, observations = store.read("patients"), store.read("observations")
    medications = reports.medication_summary(store.read("medications"), 20)
    history = reports.run_history(store.runs(), 20)
    nothing = F.lit(None)
    parts = [
        _figures(store.record_counts(), "overview", C("table_name"), _same("record_count")),
        _figures(reports.patient_demographics(patients), "overview", C("gender"),
                 {"patients_by_gender": "total_patients", "gender_percentage": "percentage"}),
        _figures(reports.age_distribution(patients, as_of_year), "overview", C("age_group"), {"patients_by_age_group": "total_patients"}),
        _figures(reports.lab_result_summary(observations, 20), "lab_results", _label("test_name", "unit"),
                 _same("total_results", "avg_value", "min_value", "max_value", "abnormal_count", "abnormal_rate")),
        _figures(reports.abnormal_count(observations), "abnormal_results", nothing, _same("abnormal_count")),
        _figures(reports.abnormal_results(observations), "abnormal_results",
                 _label("observation_id", "patient_id", "test_name", "unit", "effective_date"), _same("value", "reference_low", "reference_high")),
        _figures(medications, "medications", C("medication_name"), _same("total_prescriptions", "active", "cancelled", "completed")),
        _figures(reports.medication_status_breakdown(medications), "medications", C("Status"), {"status_breakdown": "Count"}),
        _figures(reports.encounter_trends(store.read("encounters"), 12), "encounters", C("month"),
                 _same("total_encounters", "ambulatory", "inpatient", "emergency")),
        _figures(history, "pipeline", _label("run_at", "resource", "status"), _same("records_extracted", "records_loaded")),
        _figures(reports.run_success_rate(history), "pipeline", nothing, _same("success_rate")),
    ]
    return reduce(DataFrame.unionByName, parts)
