"""The four supported resource types and how each becomes a store table.

A ``ResourceSpec`` carries what the load needs for one type: the FHIR
``resourceType``, the landing table, the declared fields, the flatten and clean
steps, the store table and its key. Jobs iterate over ``RESOURCES`` in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas
from carelake.operators import flatten, normalize


@dataclass(frozen=True)
class ResourceSpec:
    name: str  # store table: patients, observations, ...
    resource_type: str  # FHIR resourceType
    landing_table: str  # landing table name
    fields_ddl: str  # declared resource fields
    key: str  # id column of the store table
    flatten: Callable[..., DataFrame]
    normalize: Callable[[DataFrame], DataFrame]

    @property
    def store_schema(self) -> T.StructType:
        return schemas.STORE_TABLES[self.name]

    @property
    def store_columns(self) -> list[str]:
        return [f.name for f in self.store_schema.fields]

    @property
    def landing_schema(self) -> T.StructType:
        return schemas.landing_schema(self.fields_ddl)

    def of_type(self, resources: DataFrame) -> DataFrame:
        """Rows whose resourceType is exactly this type."""
        return resources.where(F.col("resourceType") == F.lit(self.resource_type))

    def flat(self, resources: DataFrame, keep: Sequence[str] = ("record_seq",)) -> DataFrame:
        return self.flatten(resources, keep)

    def candidates(self, resources: DataFrame, keep: Sequence[str] = ("record_seq",)) -> DataFrame:
        """Rows of this type, flattened and cleaned: what a load would store, before dedup."""
        return self.normalize(self.flatten(self.of_type(resources), keep))


PATIENTS = ResourceSpec(
    "patients", "Patient", "patient_resources", schemas.PATIENT_FIELDS, "patient_id",
    flatten.flatten_patients, normalize.normalize_patients,
)
OBSERVATIONS = ResourceSpec(
    "observations", "Observation", "observation_resources", schemas.OBSERVATION_FIELDS,
    "observation_id", flatten.flatten_observations, normalize.normalize_observations,
)
MEDICATIONS = ResourceSpec(
    "medications", "MedicationRequest", "medication_request_resources",
    schemas.MEDICATION_REQUEST_FIELDS, "medication_id",
    flatten.flatten_medications, normalize.normalize_medications,
)
ENCOUNTERS = ResourceSpec(
    "encounters", "Encounter", "encounter_resources", schemas.ENCOUNTER_FIELDS, "encounter_id",
    flatten.flatten_encounters, normalize.normalize_encounters,
)

# Load order of a run.
RESOURCES: tuple[ResourceSpec, ...] = (PATIENTS, OBSERVATIONS, MEDICATIONS, ENCOUNTERS)
BY_NAME = {r.name: r for r in RESOURCES}
BY_TYPE = {r.resource_type: r for r in RESOURCES}
SUPPORTED_TYPES = tuple(r.resource_type for r in RESOURCES)
