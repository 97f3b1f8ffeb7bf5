"""Load and report jobs against plain-Python counts over the landed rows."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from carelake.plans import jobs
from compare import data_dir

TABLES = {
    "patients": ("patient_resources", "Patient"), "observations": ("observation_resources", "Observation"),
    "medications": ("medication_request_resources", "MedicationRequest"), "encounters": ("encounter_resources", "Encounter"),
}


def landed(base, name, first=None):
    """Landed rows of a type in arrival order, with ids as the store keeps them; only among the first rows of the table, if given."""
    table, kind = TABLES[name]
    rows = pq.read_table(f"{base}/{table}.parquet", columns=["record_seq", "id", "resourceType", "landed_at"]).to_pylist()
    rows = [r for r in sorted(rows, key=lambda r: r["record_seq"])[:first] if r["resourceType"] == kind]
    return [r | {"id": None if name == "patients" and r["id"] == "" else r["id"]} for r in rows]


def loaded(rows):
    """How many of the rows a load into an empty store keeps: one of each id, and all without one."""
    ids = [r["id"] for r in rows]
    return len(set(ids) - {None}) + ids.count(None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_batch_rows(spark, scale):
    base, want = data_dir(scale), Counter()
    for name in TABLES:
        rows = landed(base, name)
        new = [r["landed_at"].replace(tzinfo=None) >= dt.datetime(2026, 7, 1) for r in rows]
        stored = {r["id"] for r, is_new in zip(rows, new) if not is_new} - {None}
        want.update((name, r["record_seq"], r["id"]) for r, is_new in zip(rows, new) if is_new and r["id"] not in stored)
    assert Counter(map(tuple, jobs.new_batch_rows(spark, base).collect())) == want and want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_capped_run_loads_the_first_rows_of_each_type(spark, scale):
    base = data_dir(scale)
    got = {r.resource: (r.records_extracted, r.records_loaded, r.status) for r in jobs.capped_etl_run(spark, base).collect()}
    assert got == {name: (len(rows := landed(base, name, 100)), loaded(rows), "success") for name in TABLES}


def test_a_run_is_logged_after_the_existing_ones(spark):
    base = data_dir("odd")
    last = max(pq.read_table(f"{base}/etl_runs.parquet")["run_id"].to_pylist())
    got = [(r.run_id, r.resource, r.records_extracted, r.records_loaded, r.status) for r in jobs.append_run_log(spark, base).collect()]
    assert sorted(got) == [(last + i, name, len(rows := landed(base, name)), loaded(rows), "success") for i, name in enumerate(TABLES, 1)]


def test_short_lists_and_classes_follow_their_reports(spark):
    base = data_dir("sf0.01")
    assert jobs.top_lab_tests(spark, base).collect() == jobs.lab_result_summary(spark, base).collect()[:10]
    assert jobs.top_medications(spark, base).collect() == jobs.medication_summary(spark, base).collect()[:15]
    months = jobs.encounter_trends(spark, base).collect()
    want = sorted((r["month"], name, r[name]) for r in months for name in ("ambulatory", "inpatient", "emergency"))
    assert sorted(map(tuple, jobs.encounter_class_breakdown(spark, base).collect())) == want and len(want) == 3 * len(months)
