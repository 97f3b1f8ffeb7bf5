"""CSV export of the four downloadable reports.

Each report is bounded (a top-k or one row per gender), so it is written as a
single CSV file: a header line, comma separators, fields quoted only when they
hold a comma, quote or line break (quotes doubled), NULL and '' as empty fields,
white space kept. Spark writes one part file into a scratch folder of the run;
it is then renamed to ``<name>.csv`` and the scratch folder removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import reports
from carelake.plans.warehouse import Warehouse

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a bounded report as one CSV file ``folder/file_name``; return its path."""
    spark = df.sparkSession
    scratch = os.path.join(folder, f"_{file_name}.parts")
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(scratch)
    fs, scratch_path = _fs(spark, scratch)
    parts = [s.getPath() for s in fs.listStatus(scratch_path) if s.getPath().getName().startswith("part-")]
    target = os.path.join(folder, file_name)
    _, target_path = _fs(spark, target)
    fs.rename(parts[0], target_path)
    fs.delete(scratch_path, True)
    return target


def export_reports(store: Warehouse, folder: str) -> DataFrame:
    """Write the four downloadable reports; return (file_name, data_rows) read back from the files."""
    spark = store.spark
    files = {
        "patient_demographics.csv": reports.patient_demographics(store.read("patients")),
        "lab_results.csv": reports.lab_result_summary(store.read("observations"), 20),
        "medication_summary.csv": reports.medication_summary(store.read("medications"), 20),
        "encounter_trends.csv": reports.encounter_trends(store.read("encounters"), 12),
    }
    counted = []
    for name, df in files.items():
        path = write_single_csv(df, folder, name)
        back = spark.read.options(**CSV_OPTIONS, multiLine="true").schema(df.schema).csv(path)
        counted.append(back.agg(F.count(F.lit(1)).alias("data_rows")).select(
            F.lit(name).alias("file_name"), "data_rows"))
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out
