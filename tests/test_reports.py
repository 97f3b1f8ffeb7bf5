"""Reports over a stored load equal a pandas brute force over the same stored rows."""

import csv
import datetime as dt
import itertools
import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelake.operators import reports
from carelake.plans import etl, jobs
from carelake.plans.dashboard import dashboard_figures
from carelake.plans.export import export_reports
from carelake.plans.warehouse import Warehouse
from compare import assert_same, data_dir

T1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def r_up(x, digits):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def stored(spark):
    import tempfile

    store = Warehouse(spark, os.path.join(tempfile.mkdtemp(prefix="carelake-reports-"), "store"))
    etl.run_etl(store, etl.landing_sources(spark, data_dir("sf0.01")), T1)
    return store


def test_lab_result_summary(stored):
    obs = stored.read("observations").toPandas()
    obs = obs[obs.value.notna() & obs.display.notna()]
    rows = []
    for (name, unit), g in obs.groupby(["display", obs.unit.fillna("￿")], dropna=False):
        unit = None if unit == "￿" else unit
        n, ab = len(g), int(g.is_abnormal.sum())
        rows.append((name, n, r_up(g.value.mean(), 2), r_up(g.value.min(), 2), r_up(g.value.max(), 2),
                     unit, ab, r_up(100.0 * ab / n, 1)))
    want = pd.DataFrame(rows, columns=["test_name", "total_results", "avg_value", "min_value",
                                       "max_value", "unit", "abnormal_count", "abnormal_rate"])
    want = want.assign(_u=want.unit.isna()).sort_values(
        ["total_results", "test_name", "_u", "unit"], ascending=[False, True, True, True]
    ).drop(columns="_u").head(20)
    assert_same(reports.lab_result_summary(stored.read("observations")), want, ordered=True)


def test_medication_reports(stored):
    meds = stored.read("medications").toPandas()
    meds = meds[meds.medication_name.notna()]
    g = meds.groupby("medication_name").status
    want = pd.DataFrame({
        "total_prescriptions": g.size(),
        "active": g.apply(lambda s: int((s == "active").sum())),
        "cancelled": g.apply(lambda s: int((s == "cancelled").sum())),
        "completed": g.apply(lambda s: int((s == "completed").sum())),
    }).reset_index().sort_values(["total_prescriptions", "medication_name"], ascending=[False, True]).head(20)
    got = reports.medication_summary(stored.read("medications"))
    assert_same(got, want, ordered=True)
    breakdown = reports.medication_status_breakdown(got)
    sums = {"Active": want.active.sum(), "Cancelled": want.cancelled.sum(), "Completed": want.completed.sum()}
    assert {r["Status"]: r["Count"] for r in breakdown.collect()} == sums


def test_encounter_trends_and_demographics(stored):
    enc = stored.read("encounters").toPandas()
    enc = enc[enc.start.notna()].assign(month=lambda d: d.start.str[:7])
    g = enc.groupby("month")["class"]
    want = pd.DataFrame({
        "total_encounters": g.size(),
        "ambulatory": g.apply(lambda s: int((s == "AMB").sum())),
        "inpatient": g.apply(lambda s: int((s == "IMP").sum())),
        "emergency": g.apply(lambda s: int((s == "EMER").sum())),
    }).reset_index().sort_values("month", ascending=False).head(12)
    assert_same(reports.encounter_trends(stored.read("encounters")), want, ordered=True)
    pats = stored.read("patients").toPandas()
    counts = pats.gender.value_counts()
    demo = pd.DataFrame({"gender": counts.index, "total_patients": counts.values})
    demo["percentage"] = [r_up(100.0 * n / counts.sum(), 1) for n in demo.total_patients]
    demo = demo.sort_values(["total_patients", "gender"], ascending=[False, True])
    assert_same(reports.patient_demographics(stored.read("patients")), demo, ordered=True)


def test_planned_store_reports_equal_stored_reports(spark, stored):
    base = data_dir("sf0.01")
    assert_same(jobs.lab_result_summary(spark, base),
                reports.lab_result_summary(stored.read("observations")).toPandas(), ordered=True)
    assert_same(jobs.abnormal_results(spark, base),
                reports.abnormal_results(stored.read("observations")).toPandas(), ordered=False)
    assert_same(jobs.age_distribution(spark, base),
                reports.age_distribution(stored.read("patients"), 2025).toPandas(), ordered=True)


def test_abnormal_results_are_listed_newest_first(stored):
    rows = [r for r in stored.read("observations").collect() if r["is_abnormal"]]
    rows.sort(key=lambda r: (r["observation_id"] is None, r["observation_id"] or ""))
    rows.sort(key=lambda r: r["effective_date"] or "", reverse=True)
    got = reports.abnormal_results(stored.read("observations")).collect()
    assert [tuple(r) for r in got] == [
        (r["observation_id"], r["patient_id"], r["display"], r["value"], r["unit"], r["reference_low"], r["reference_high"], r["effective_date"])
        for r in rows]
    assert reports.abnormal_count(stored.read("observations")).first()[0] == len(rows)


def test_age_distribution(stored):
    def band(birth_date, year):
        if birth_date is None:
            return "Unknown"
        digits = "".join(itertools.takewhile(str.isdigit, birth_date[:4]))
        age = year - int(digits or 0)
        return "Under 18" if age < 18 else "18-35" if age <= 35 else "36-55" if age <= 55 else "Over 55"

    births = [r["birth_date"] for r in stored.read("patients").collect()]
    for year in (2025, None):
        want = Counter(band(b, year or dt.datetime.now(dt.timezone.utc).year) for b in births)
        got = [tuple(r) for r in reports.age_distribution(stored.read("patients"), year).collect()]
        assert got == sorted(want.items(), key=lambda x: (-x[1], x[0]))


def test_dashboard_has_every_number_of_its_reports(stored):
    got = dashboard_figures(stored, 2025).collect()
    found = {(r["page"], r["figure"], r["label"]): r["value"] for r in got}
    assert {r["label"]: r["value"] for r in got if r["figure"] == "record_count"} == {
        name: stored.read(name).count() for name in ("patients", "observations", "medications", "encounters")}
    labs = reports.lab_result_summary(stored.read("observations"), 20).collect()
    for r in labs:
        label = f"{r['test_name']} | {'none' if r['unit'] is None else r['unit']}"
        for figure in ("total_results", "avg_value", "min_value", "max_value", "abnormal_count", "abnormal_rate"):
            assert found["lab_results", figure, label] == r[figure]
    abnormal = sum(r["page"] == "abnormal_results" and r["figure"] == "value" for r in got)
    assert abnormal == found["abnormal_results", "abnormal_count", None] > 0
    assert found["pipeline", "success_rate", None] == 100.0
    assert sum(r["figure"] == "records_loaded" for r in got) == 4


def test_csv_files_hold_the_reports(spark, workdir):
    """Names with commas, quotes and line breaks are made up for the test."""
    store = Warehouse(spark, os.path.join(workdir, "store"))
    store.create_tables()
    names = ['a,b', 'say "x"', "two\nlines", "plain"]
    rows = spark.createDataFrame([(n, "active") for n in names], "medication_name string, status string")
    columns = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in store.read("medications").dtypes]
    rows.select(*columns, F.lit("made").alias("load_id")).write.mode("append").partitionBy("load_id").parquet(store.path("medications"))
    folder = os.path.join(workdir, "reports")
    counts = {r["file_name"]: r["data_rows"] for r in export_reports(store, folder).collect()}
    assert counts == {"patient_demographics.csv": 0, "lab_results.csv": 0, "medication_summary.csv": 4, "encounter_trends.csv": 0}
    with open(os.path.join(folder, "medication_summary.csv"), newline="") as file:
        lines = list(csv.reader(file))
    assert lines[0] == ["medication_name", "total_prescriptions", "active", "cancelled", "completed"]
    assert lines[1:] == [[n, "1", "1", "0", "0"] for n in sorted(names)]
