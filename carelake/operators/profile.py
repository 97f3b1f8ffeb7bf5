"""What the columns of a table hold: missing, blank and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import strip

C = F.col


def column_profile(table: DataFrame) -> DataFrame:
    """Per column: column_name, position (from 1), row_count, nulls, blanks and distinct_values.

    A blank is a text that is empty or holds only white space. distinct_values is exact; text compares as it
    is, numbers by value. A table without rows gives its columns with 0 everywhere. Each value is counted before
    the shuffle, so a value that most rows share costs no task more than others.
    """
    spark, fields = table.sparkSession, table.schema.fields
    numbers = (T.DoubleType, T.FloatType)
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), (C(f.name) + 0.0 if isinstance(f.dataType, numbers) else C(f.name)).cast("string").alias("value"))
        for i, f in enumerate(fields, 1)])  # adding 0.0 turns -0.0 into 0.0
    columns = spark.createDataFrame(
        [(f.name, i, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields, 1)], "column_name string, position int, is_text boolean")
    values = table.select(F.inline(cells)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(C("value").isNull(), C("n"))).alias("nulls"),
        F.sum(F.when(strip(C("value")) == "", C("n"))).alias("blanks"), F.count("value").alias("distinct_values"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return F.broadcast(columns).join(counts, "position", "left").select(
        "column_name", "position", number("row_count").alias("row_count"), number("nulls").alias("nulls"),
        number(F.when(C("is_text"), C("blanks"))).alias("blanks"), number("distinct_values").alias("distinct_values"))
