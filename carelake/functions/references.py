"""Patient references of event resources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import strip


def subject_id(reference: Column) -> Column:
    """``subject.reference`` with every 'Patient/' removed; NULL if NULL or ''."""
    return F.when(reference != "", F.replace(reference, F.lit("Patient/"), F.lit("")))


def clean_reference(reference: Column) -> Column:
    """Stored patient id of a subject reference.

    Every 'Patient/' is removed; the result is NULL if it is '' or starts with
    'http' (absolute URLs are not resolved), otherwise it is stripped. Forms such
    as 'urn:uuid:..', 'Group/7' and '12/_history/2' are kept.
    """
    return checked_reference(F.replace(reference, F.lit("Patient/"), F.lit("")))


def checked_reference(rest: Column) -> Column:
    """The cleaning step on a reference whose 'Patient/' parts are already removed."""
    return F.when((rest != "") & ~rest.startswith("http"), strip(rest))
