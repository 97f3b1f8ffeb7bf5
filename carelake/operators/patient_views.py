"""Views that bring a patient's stored records together.

Each takes store tables as DataFrames. A single patient may hold a large share of all records, so every
view reduces its rows before they meet by patient, and none pairs a patient's records with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import full_date

C = F.col


def latest_lab_results(observations: DataFrame) -> DataFrame:
    """Per patient, test and unit: the newest result, the value before it and the number of results.

    Newest is the greatest effective date, then the greatest observation id. A NULL unit is a group of its
    own. Results without an id, patient, test name, value or full effective date are left out.
    """
    results = observations.where(
        C("observation_id").isNotNull() & C("patient_id").isNotNull() & C("display").isNotNull()
        & C("value").isNotNull() & full_date(C("effective_date")).isNotNull()
    ).withColumn("_test", F.struct("patient_id", "display", "unit"))
    # Each task keeps its two newest rows per test before the shuffle; the counts are combined likewise.
    newest_first = Window.partitionBy("_test").orderBy(C("effective_date").desc(), C("observation_id").desc())
    two = results.withColumn("_rank", F.row_number().over(newest_first)).where(C("_rank") <= 2)
    latest = two.groupBy("_test").agg(
        F.max(F.when(C("_rank") == 1, F.struct("observation_id", "effective_date", "value", "is_abnormal"))).alias("_new"),
        F.max(F.when(C("_rank") == 2, C("value"))).alias("previous_value"),
    )
    counts = results.groupBy("_test").agg(F.count(F.lit(1)).alias("results"))
    return latest.join(counts, "_test").select(
        "_test.patient_id", C("_test.display").alias("test_name"), "_test.unit", "_new.*", "previous_value", "results")


def patient_overview(patients: DataFrame, observations: DataFrame, medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """One row per patient id that any table holds, with the numbers of their records.

    ``in_store`` tells whether the patients table holds the id. ``last_encounter`` is the latest start that
    is a full date. Records without a patient id are left out.
    """
    measures = {
        "observations": (observations, F.lit(1)),
        "abnormal_results": (observations, F.coalesce(C("is_abnormal"), F.lit(False)).cast("int")),
        "medications": (medications, F.lit(1)),
        "active_medications": (medications, F.coalesce(C("status") == "active", F.lit(False)).cast("int")),
        "encounters": (encounters, F.lit(1)),
    }
    records = None
    for table in (observations, medications, encounters):
        part = table.where(C("patient_id").isNotNull()).select(
            "patient_id",
            *[(x if source is table else F.lit(0)).alias(name) for name, (source, x) in measures.items()],
            (full_date(C("start")) if table is encounters else F.lit(None).cast("date")).alias("last_encounter"),
        )
        records = part if records is None else records.unionByName(part)
    totals = records.groupBy("patient_id").agg(
        *[F.sum(name).alias(name) for name in measures], F.max("last_encounter").alias("last_encounter"))
    known = patients.where(C("patient_id").isNotNull()).select("patient_id", "full_name", F.lit(True).alias("in_store"))
    return known.join(totals, "patient_id", "full_outer").select(
        "patient_id", F.coalesce("in_store", F.lit(False)).alias("in_store"), "full_name",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in measures],
        F.date_format("last_encounter", "yyyy-MM-dd").alias("last_encounter"))


def observations_per_encounter(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Per encounter with full start and end dates: its patient's observations on those days, and the abnormal ones.

    An observation counts in every encounter that spans its day. The number within a span is the difference
    of two running totals by day, so encounters and observations are never paired. The totals have at most
    one row per patient and day, however many records a patient has.
    """
    spans = encounters.select(
        "encounter_id", "patient_id", "class", "start", "end",
        F.date_sub(full_date(C("start")), 1).alias("_before"), full_date(C("end")).alias("_last"),
    ).where(C("encounter_id").isNotNull() & C("_before").isNotNull() & C("_last").isNotNull())
    taken = observations.select("patient_id", full_date(C("effective_date")).alias("day"), F.lit(1).alias("n"),
                                F.coalesce(C("is_abnormal"), F.lit(False)).cast("int").alias("abnormal"))
    asked = spans.select("patient_id", F.explode(F.array("_before", "_last")).alias("day"), F.lit(0).alias("n"), F.lit(0).alias("abnormal"))
    days = taken.unionByName(asked).where(C("patient_id").isNotNull() & C("day").isNotNull()).groupBy("patient_id", "day").agg(
        F.sum("n").alias("n"), F.sum("abnormal").alias("abnormal"))
    so_far = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select("patient_id", "day", F.sum("n").over(so_far).alias("n"), F.sum("abnormal").over(so_far).alias("abnormal"))

    def until(day: str, prefix: str) -> DataFrame:
        return totals.select("patient_id", C("day").alias(day), C("n").alias(f"{prefix}_n"), C("abnormal").alias(f"{prefix}_abnormal"))

    found = spans.join(until("_before", "_from"), ["patient_id", "_before"], "left").join(
        until("_last", "_to"), ["patient_id", "_last"], "left")

    def within(name: str) -> F.Column:
        return F.when(C("_last") > C("_before"), F.coalesce(C(f"_to_{name}") - C(f"_from_{name}"), F.lit(0))).otherwise(0).cast("bigint")

    return found.select("encounter_id", "patient_id", "class", "start", "end",
                        within("n").alias("observations"), within("abnormal").alias("abnormal_results"))
