"""Flatten nested FHIR resources to flat columns, without cleaning.

Each function maps one row to one row: a ``select`` of struct paths over a
DataFrame whose columns hold the resource fields (a landing table, or parsed
Bundle entries / export lines). ``keep`` names pass-through columns such as the
arrival order. A missing field, NULL struct or empty array on a path gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import (
    abnormal_flag,
    default_unknown,
    first,
    nullif_empty,
    safe_float,
    strip,
    subject_id,
)

C = F.col


def full_name(name: Column) -> Column:
    """First name entry's given parts and family, NULLs skipped, space-joined, stripped."""
    entry = first(name)
    parts = F.concat(F.coalesce(entry.getField("given"), F.array()), F.array(entry.getField("family")))
    joined = strip(F.concat_ws(" ", parts))
    return F.coalesce(nullif_empty(joined), F.lit("Unknown"))


def display_or_text(concept: Column) -> Column:
    """First coding's display, or the concept's text if the display is NULL or ''."""
    return F.coalesce(nullif_empty(first(concept.getField("coding")).getField("display")),
                      concept.getField("text"))


def patient_columns() -> list[Column]:
    address = first(C("address"))
    return [
        C("id").alias("patient_id"),
        full_name(C("name")).alias("full_name"),
        default_unknown(C("gender")).alias("gender"),
        C("birthDate").alias("birth_date"),
        address.getField("city").alias("city"),
        address.getField("state").alias("state"),
        address.getField("country").alias("country"),
        C("maritalStatus.text").alias("marital_status"),
        first(C("communication")).getField("language").getField("text").alias("language"),
    ]


def observation_columns() -> list[Column]:
    rng = first(C("referenceRange"))
    return [
        C("id").alias("observation_id"),
        subject_id(C("subject.reference")).alias("patient_id"),
        C("status").alias("status"),
        first(first(C("category")).getField("coding")).getField("code").alias("category"),
        first(C("code.coding")).getField("code").alias("code"),
        display_or_text(C("code")).alias("display"),
        C("valueQuantity.value").alias("value"),
        C("valueQuantity.unit").alias("unit"),
        rng.getField("low").getField("value").alias("reference_low"),
        rng.getField("high").getField("value").alias("reference_high"),
        abnormal_flag(
            safe_float(C("valueQuantity.value")),
            safe_float(rng.getField("low").getField("value")),
            safe_float(rng.getField("high").getField("value")),
        ).alias("is_abnormal"),
        C("effectiveDateTime").alias("effective_date"),
    ]


def medication_columns() -> list[Column]:
    dosage = first(C("dosageInstruction"))
    dose = first(dosage.getField("doseAndRate")).getField("doseQuantity")
    return [
        C("id").alias("medication_id"),
        subject_id(C("subject.reference")).alias("patient_id"),
        C("status").alias("status"),
        C("intent").alias("intent"),
        first(C("medicationCodeableConcept.coding")).getField("code").alias("medication_code"),
        display_or_text(C("medicationCodeableConcept")).alias("medication_name"),
        C("authoredOn").alias("authored_on"),
        dose.getField("value").alias("dose_value"),
        dose.getField("unit").alias("dose_unit"),
        dosage.getField("route").getField("text").alias("route"),
        dosage.getField("text").alias("frequency"),
    ]


def encounter_columns() -> list[Column]:
    return [
        C("id").alias("encounter_id"),
        subject_id(C("subject.reference")).alias("patient_id"),
        C("status").alias("status"),
        C("class.code").alias("class"),
        first(first(C("type")).getField("coding")).getField("display").alias("type"),
        C("period.start").alias("start"),
        C("period.end").alias("end"),
        first(C("participant")).getField("individual").getField("display").alias("provider"),
        first(first(C("reasonCode")).getField("coding")).getField("display").alias("reason"),
        first(C("location")).getField("location").getField("display").alias("location"),
    ]


def _flatten(df: DataFrame, cols: list[Column], keep: Sequence[str]) -> DataFrame:
    return df.select(*[C(k) for k in keep], *cols)


def flatten_patients(df: DataFrame, keep: Sequence[str] = ("record_seq",)) -> DataFrame:
    """Patient to nine columns; gender defaults to 'unknown', name parts joined."""
    return _flatten(df, patient_columns(), keep)


def flatten_observations(df: DataFrame, keep: Sequence[str] = ("record_seq",)) -> DataFrame:
    """Observation to twelve columns, values as text, with the abnormal flag."""
    return _flatten(df, observation_columns(), keep)


def flatten_medications(df: DataFrame, keep: Sequence[str] = ("record_seq",)) -> DataFrame:
    """MedicationRequest to eleven columns, dose as text."""
    return _flatten(df, medication_columns(), keep)


def flatten_encounters(df: DataFrame, keep: Sequence[str] = ("record_seq",)) -> DataFrame:
    """Encounter to ten columns; class is an object, type has no text fallback."""
    return _flatten(df, encounter_columns(), keep)
