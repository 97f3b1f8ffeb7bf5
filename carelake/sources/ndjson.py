"""Bulk-export NDJSON lines: accept resources of the supported types, quarantine the rest.

A line is accepted if, stripped of white space, it is one JSON object whose
``resourceType`` is Patient, Observation, MedicationRequest or Encounter. Its
type comes from ``resourceType``, not from the file name. Other lines are set
aside with a reason: ``empty``, ``unparseable`` or ``unsupported_type``.
Arrival order is (export_id, file_name, line_no); a file delivered twice
repeats its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import strip
from carelake.resources import SUPPORTED_TYPES
from carelake.schemas import STRICT_JSON_OPTIONS
from carelake.sources.bundles import HEAD_FIELDS, single_object

C = F.col
ARRIVAL = ("export_id", "file_name", "line_no")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Export lines with ``resource`` (JSON text), resourceType, id and a quarantine reason (NULL if accepted)."""
    text = strip(C("line"))
    parsed = lines.withColumn("resource", F.when(text != "", single_object(text)))
    parsed = parsed.withColumn("h", F.from_json("resource", HEAD_FIELDS, STRICT_JSON_OPTIONS))
    reason = (
        F.when(F.coalesce(text, F.lit("")) == "", F.lit("empty"))
        .when(C("resource").isNull(), F.lit("unparseable"))
        .when(~F.coalesce(C("h.resourceType").isin(*SUPPORTED_TYPES), F.lit(False)),
              F.lit("unsupported_type"))
    )
    return parsed.select(*lines.columns, "resource", "h.*", reason.alias("reason"))


def accepted_resources(lines: DataFrame) -> DataFrame:
    """Accepted lines: arrival columns, resource (JSON text), resourceType and id."""
    return classify_lines(lines).where(C("reason").isNull()).select(*ARRIVAL, "resource", "resourceType", "id")


def resource_type_scan(lines: DataFrame) -> DataFrame:
    """(export_id, file_name, line_no, resource_type, resource_id) of every accepted line."""
    return accepted_resources(lines).select(
        *ARRIVAL, C("resourceType").alias("resource_type"), C("id").alias("resource_id")
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """(export_id, file_name, line_no, reason) of every line not accepted, repeats kept."""
    return classify_lines(lines).where(C("reason").isNotNull()).select(*ARRIVAL, "reason")
