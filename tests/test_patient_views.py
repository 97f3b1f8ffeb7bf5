"""Patient views and missed corrections equal a brute force over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest

from carelake.operators import patient_views
from carelake.operators.corrections import missed_corrections
from carelake.plans import jobs
from carelake.resources import RESOURCES
from compare import assert_same, data_dir

SCALES = ["sf0.01", "odd"]


def day(text):
    """The date of a text written as yyyy-MM-dd, or None."""
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 and text[4] == text[7] == "-" else None
    except ValueError:
        return None


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=[*SCALES, "made"])
def stored(spark, request):
    """The rows of the four store tables; 'made' has small ones made up for odd cases."""
    if request.param != "made":
        return {s.name: jobs._planned(spark, data_dir(request.param), s).checkpoint() for s in RESOURCES}
    made = {
        "patients": ("patient_id string, full_name string", [("a", "Ann"), (None, "No Id"), ("z", None)]),
        "observations": (
            "observation_id string, patient_id string, display string, unit string, value double, is_abnormal boolean, effective_date string",
            [("1", "a", "HR", None, 1.0, True, "2024-01-01"), ("2", "a", "HR", None, 2.0, False, "2024-01-01"),
             ("3", "a", "HR", "", 3.0, False, "2024-02-30"), ("4", "a", "HR", "", 4.0, None, "2024-01-05"),
             (None, "a", "HR", "", 5.0, True, "2024-01-05"), ("6", None, "HR", "", 6.0, True, "2024-01-05"),
             ("7", "b", None, "", 7.0, True, "2024-01"), ("8", "b", "HR", "", None, False, None)]),
        "medications": ("patient_id string, status string", [("c", "active"), ("c", "Active"), (None, "active"), ("a", None)]),
        "encounters": (
            "encounter_id string, patient_id string, class string, start string, end string",
            [("e1", "a", "AMB", "2024-01-01", "2024-01-05"), ("e2", "a", None, "2024-01-05", "2024-01-01"),
             ("e3", "a", "IMP", "2024-01-05", "2024-01-05"), ("e4", None, "IMP", "2024-01-01", "2024-01-09"),
             ("e5", "q", "IMP", "2024-01-01", "2024-01-09"), ("e6", "a", "IMP", "2024-01", "2024-01-09"),
             (None, "a", "IMP", "2024-01-01", "2024-01-09"), ("e7", "a", "AMB", "2024-01-06", "2024-01-05")]),
    }
    return {name: spark.createDataFrame(rows, ddl) for name, (ddl, rows) in made.items()}


def test_latest_lab_results(stored):
    groups = defaultdict(list)
    for r in rows_of(stored["observations"]):
        needed = (r["observation_id"], r["patient_id"], r["display"], r["value"], day(r["effective_date"]))
        if None not in needed:
            groups[r["patient_id"], r["display"], r["unit"]].append(r)
    want = []
    for (patient, test, unit), found in groups.items():
        found.sort(key=lambda r: (r["effective_date"], r["observation_id"]), reverse=True)
        new = found[0]
        want.append((patient, test, unit, new["observation_id"], new["effective_date"], new["value"], new["is_abnormal"],
                     found[1]["value"] if len(found) > 1 else None, len(found)))
    got = patient_views.latest_lab_results(stored["observations"])
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_patient_overview(stored):
    tables = {name: [r for r in rows_of(df) if r["patient_id"] is not None] for name, df in stored.items()}
    names = {r["patient_id"]: r["full_name"] for r in tables["patients"]}
    count = {name: Counter(r["patient_id"] for r in rows) for name, rows in tables.items()}
    abnormal = Counter(r["patient_id"] for r in tables["observations"] if r["is_abnormal"])
    active = Counter(r["patient_id"] for r in tables["medications"] if r["status"] == "active")
    starts = defaultdict(list)
    for r in tables["encounters"]:
        if day(r["start"]):
            starts[r["patient_id"]].append(r["start"])
    want = [(p, p in names, names.get(p), count["observations"][p], abnormal[p], count["medications"][p], active[p],
             count["encounters"][p], max(starts[p], default=None)) for p in set().union(*count.values())]
    got = patient_views.patient_overview(*(stored[s.name] for s in RESOURCES))
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_observations_per_encounter(stored):
    taken = defaultdict(list)
    for r in rows_of(stored["observations"]):
        if r["patient_id"] is not None and day(r["effective_date"]):
            taken[r["patient_id"]].append((r["effective_date"], bool(r["is_abnormal"])))
    want = []
    for r in rows_of(stored["encounters"]):
        if r["encounter_id"] is not None and day(r["start"]) and day(r["end"]):
            inside = [bad for at, bad in taken.get(r["patient_id"], []) if r["start"] <= at <= r["end"]]
            want.append((r["encounter_id"], r["patient_id"], r["class"], r["start"], r["end"], len(inside), sum(inside)))
    got = patient_views.observations_per_encounter(stored["encounters"], stored["observations"])
    assert_same(got, pd.DataFrame(want, columns=got.columns))


@pytest.mark.parametrize("scale", SCALES)
def test_missed_corrections(spark, scale):
    want = []
    for s in RESOURCES:
        versions = defaultdict(list)
        found = s.candidates(jobs._landed(spark, data_dir(scale), s))
        for r in rows_of(found):
            if r[s.key] is not None:
                versions[r[s.key]].append(r)
        for record_id, rows in versions.items():
            rows.sort(key=lambda r: r["record_seq"])
            changed = [c for c in found.columns if c != "record_seq" and rows[0][c] != rows[-1][c]]
            if changed:
                want.append((s.name, record_id, rows[0]["record_seq"], rows[-1]["record_seq"], len(rows), ",".join(changed)))
    got = jobs.missed_corrections(spark, data_dir(scale))
    assert_same(got, pd.DataFrame(want, columns=got.columns))


def test_equal_numbers_and_nulls_are_no_correction(spark):
    rows = [("a", 1, 0.0, None), ("a", 2, 9.0, "x"), ("a", 3, -0.0, None), ("b", 4, 1.0, None), ("b", 5, 1.0, ""), ("c", 6, 1.0, "x"), (None, 7, 1.0, "x"), (None, 8, 2.0, "x")]
    found = missed_corrections(spark.createDataFrame(rows, "id string, record_seq long, value double, unit string"), "id")
    assert [tuple(r) for r in found.collect()] == [("b", 4, 5, 2, "unit")]


def test_loads_into_one_store_add_only_new_ids(spark):
    base = data_dir("odd")
    got = rows_of(jobs.shared_store_load(spark, base))
    assert all(r["source"] for r in got)
    ids = Counter((r["table_name"], r["record_id"]) for r in got if r["record_id"] is not None)
    assert max(ids.values()) == 1
    landed = {(s.name, r[0]) for s in RESOURCES for r in s.candidates(jobs._landed(spark, base, s)).select(s.key).collect() if r[0] is not None}
    assert landed <= set(ids)
    first = {r["resource"]: r["records_loaded"] for r in jobs.ingest_export_lines(spark, base).collect()}
    assert {s.name: sum(r["source"] == "export_lines" and r["table_name"] == s.name for r in got) for s in RESOURCES} == first
