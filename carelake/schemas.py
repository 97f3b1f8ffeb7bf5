"""Declared schemas for landed FHIR resources and for the clinical store.

Nothing is inferred: resources are read with these schemas from Parquet landing
tables, Bundle page bodies and NDJSON export lines alike. Numeric leaves are
declared STRING so that text such as ``" 5.2 "`` survives the read and is
coerced later by one explicit rule (a JSON number is read as its numeric text).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

from pyspark.sql import types as T

# Fields of each supported resource type, as they land (numeric leaves as text).
PATIENT_FIELDS = (
    "resourceType string, id string, gender string, birthDate string, "
    "name array<struct<given: array<string>, family: string>>, "
    "address array<struct<city: string, state: string, country: string>>, "
    "maritalStatus struct<text: string>, "
    "communication array<struct<language: struct<text: string>>>"
)

OBSERVATION_FIELDS = (
    "resourceType string, id string, status string, effectiveDateTime string, "
    "subject struct<reference: string>, "
    "category array<struct<coding: array<struct<code: string>>>>, "
    "code struct<coding: array<struct<code: string, display: string>>, text: string>, "
    "valueQuantity struct<value: string, unit: string>, "
    "referenceRange array<struct<low: struct<value: string>, high: struct<value: string>>>"
)

MEDICATION_REQUEST_FIELDS = (
    "resourceType string, id string, status string, intent string, authoredOn string, "
    "subject struct<reference: string>, "
    "medicationCodeableConcept struct<coding: array<struct<code: string, display: string>>, "
    "text: string>, "
    "dosageInstruction array<struct<text: string, route: struct<text: string>, "
    "doseAndRate: array<struct<doseQuantity: struct<value: string, unit: string>>>>>"
)

ENCOUNTER_FIELDS = (
    "resourceType string, id string, status string, "
    "subject struct<reference: string>, class struct<code: string>, "
    "type array<struct<coding: array<struct<display: string>>>>, "
    "period struct<start: string, end: string>, "
    "participant array<struct<individual: struct<display: string>>>, "
    "reasonCode array<struct<coding: array<struct<display: string>>>>, "
    "location array<struct<location: struct<display: string>>>"
)

# Columns every landing table carries in front of the resource fields.
LANDING_PREFIX = "record_seq bigint, landed_at timestamp, source_file string, "


@lru_cache(maxsize=None)
def _struct(ddl: str) -> T.StructType:
    """Parse a DDL schema (needs an active Spark session; cached)."""
    return T.StructType.fromDDL(ddl)


def landing_schema(resource_fields: str) -> T.StructType:
    """Schema of a landing table: arrival columns plus one resource per row."""
    return _struct(LANDING_PREFIX + resource_fields)


# Store tables: columns in order, as the load writes them.
PATIENTS = (
    "patient_id string, full_name string, gender string, birth_date string, city string, "
    "state string, country string, marital_status string, language string, loaded_at timestamp"
)
OBSERVATIONS = (
    "observation_id string, patient_id string, status string, category string, code string, "
    "display string, value double, unit string, reference_low double, reference_high double, "
    "is_abnormal boolean, effective_date string, loaded_at timestamp"
)
MEDICATIONS = (
    "medication_id string, patient_id string, status string, intent string, "
    "medication_code string, medication_name string, authored_on string, dose_value double, "
    "dose_unit string, route string, frequency string, loaded_at timestamp"
)
ENCOUNTERS = (
    "encounter_id string, patient_id string, status string, class string, type string, "
    "start string, end string, provider string, reason string, location string, "
    "loaded_at timestamp"
)
PIPELINE_RUNS = (
    "run_id bigint, run_at timestamp, resource string, records_extracted bigint, "
    "records_loaded bigint, status string"
)

STORE_DDL = {
    "patients": PATIENTS,
    "observations": OBSERVATIONS,
    "medications": MEDICATIONS,
    "encounters": ENCOUNTERS,
    "pipeline_runs": PIPELINE_RUNS,
}


class _StoreSchemas(Mapping):
    """Store table schemas by name, parsed when first used."""

    def __getitem__(self, name: str) -> T.StructType:
        return _struct(STORE_DDL[name])

    def __iter__(self) -> Iterator[str]:
        return iter(STORE_DDL)

    def __len__(self) -> int:
        return len(STORE_DDL)


STORE_TABLES: Mapping[str, T.StructType] = _StoreSchemas()


# Options that make Spark's JSON reader refuse what a strict JSON parser refuses.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "false",
}
