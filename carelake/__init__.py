"""carelake: a Spark-native clinical data lake for HL7 FHIR R4 resources.

Reads landed Patient, Observation, MedicationRequest and Encounter resources
(Parquet landing tables, search Bundle pages, bulk-export NDJSON lines or a live
FHIR server), flattens and cleans them with built-in column expressions, loads
each id's first version into Parquet store tables, and computes the demographic,
lab, medication, encounter and pipeline-health reports of a clinical dashboard.
"""

__version__ = "0.1.0"
