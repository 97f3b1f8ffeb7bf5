"""Clean flattened resources into the rows the store keeps.

Each ``normalize_*`` takes the output of the matching ``flatten_*`` and
rewrites columns in place with column expressions, so scan, flatten and clean
fuse into one narrow whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import (
    abnormal_flag,
    checked_reference,
    default_unknown,
    fix_encoding,
    lower_strip,
    normalize_date,
    nullif_empty,
    safe_float,
)

C = F.col


def normalize_patients(flat: DataFrame) -> DataFrame:
    """Patient id '' to NULL, name encoding repaired, gender lower-cased and stripped,
    birth date by the clinical date rule."""
    return flat.withColumns(
        {
            "patient_id": nullif_empty(C("patient_id")),
            "full_name": fix_encoding(C("full_name")),
            "gender": lower_strip(C("gender")),
            "birth_date": normalize_date(C("birth_date")),
        }
    )


def normalize_observations(flat: DataFrame) -> DataFrame:
    """Reference cleaned, display repaired, value and bounds coerced to DOUBLE,
    abnormal flag from the coerced numbers, effective date normalized."""
    value = safe_float(C("value"))
    low = safe_float(C("reference_low"))
    high = safe_float(C("reference_high"))
    return flat.withColumns(
        {
            "patient_id": checked_reference(C("patient_id")),
            "display": fix_encoding(C("display")),
            "value": value,
            "reference_low": low,
            "reference_high": high,
            "is_abnormal": abnormal_flag(value, low, high),
            "effective_date": normalize_date(C("effective_date")),
        }
    )


def normalize_medications(flat: DataFrame) -> DataFrame:
    """Reference cleaned, status defaulted then lower-cased and stripped, name repaired,
    date normalized, dose coerced to DOUBLE."""
    return flat.withColumns(
        {
            "patient_id": checked_reference(C("patient_id")),
            "status": lower_strip(default_unknown(C("status"))),
            "medication_name": fix_encoding(C("medication_name")),
            "authored_on": normalize_date(C("authored_on")),
            "dose_value": safe_float(C("dose_value")),
        }
    )


def normalize_encounters(flat: DataFrame) -> DataFrame:
    """Reference cleaned, status and class 'unknown' when NULL or '', period dates normalized."""
    return flat.withColumns(
        {
            "patient_id": checked_reference(C("patient_id")),
            "status": default_unknown(C("status"), empty_too=True),
            "class": default_unknown(C("class"), empty_too=True),
            "start": normalize_date(C("start")),
            "end": normalize_date(C("end")),
        }
    )
