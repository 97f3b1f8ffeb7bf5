"""Column rules on hand-built values, including odd and dirty text."""

from pyspark.sql import functions as F

from carelake.functions import (
    abnormal_flag,
    age_group,
    clean_reference,
    fix_encoding,
    normalize_date,
    round_half_even,
    round_half_up,
    safe_float,
    strip,
)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_date(spark):
    cases = {
        "2024-01-31T23:30:00-05:00": "2024-01-31",
        "2024-3-5": "2024-03-05",
        "2024-03-05T10:00": "2024-03-05",
        "2024-03-05T10:00:00.123Z": "2024-03-05",
        "2024-03-05T10:00:00Z": "2024-03-05",
        "15.03.1990": "15",
        "1990-05": "1990-05",
        "2024-02-30": "2024-02-30",
        "unknown": "unknown",
        "1990": "1990",
        "": None,
        None: None,
        "2024-02-29": "2024-02-29",
        "2023-02-29T00:00:00": "2023-02-29",
        "2024-3-5\n": "2024-3-5\n",
        "2024-3-5t10:00": "2024-3-5t1",
    }
    got = _apply(spark, list(cases), normalize_date)
    assert got == list(cases.values())


def test_safe_float(spark):
    cases = {
        "5": 5.0, " 5.2 ": 5.2, "1e3": 1000.0, "-0": -0.0, ".5": 0.5, "1.": 1.0, "+2.5E-1": 0.25,
        "NaN": None, "Infinity": None, "true": None, "1d": None, "1,5": None, "<5": None,
        "abc": None, "": None, None: None, " 5\t": 5.0,
    }
    got = _apply(spark, list(cases), safe_float)
    assert got == list(cases.values())


def test_clean_reference(spark):
    cases = {
        "Patient/12": "12", "Patient/": None, "https://h/Patient/12": None,
        "Patient/12/_history/2": "12/_history/2", "urn:uuid:a": "urn:uuid:a",
        "Group/7": "Group/7", "patient/12": "patient/12", " Patient/12 ": "12", "": None,
    }
    assert _apply(spark, list(cases), clean_reference) == list(cases.values())


def test_fix_encoding(spark):
    # Mojibake samples made up for the test.
    cases = {"JosÃ©": "José", "José": "José", "李": "李", "donâ€™t": "donâ€™t",
             "JosÃ© 李": "JosÃ© 李", "": "", "plain": "plain", None: None}
    assert _apply(spark, list(cases), fix_encoding) == list(cases.values())


def test_strip_unicode_whitespace(spark):
    cases = {" Female ": "Female", "MALE\t": "MALE", " x　": "x", "\n": ""}
    assert _apply(spark, list(cases), strip) == list(cases.values())


def test_age_group_as_of_2025(spark):
    cases = {"2008": "Under 18", "2030-01-01": "Under 18", "2007": "18-35", "1990": "18-35",
             "1989": "36-55", "1970": "36-55", "1969": "Over 55", "unknown": "Over 55",
             "15": "Over 55", None: "Unknown"}
    got = _apply(spark, list(cases), lambda c: age_group(c, 2025))
    assert got == list(cases.values())


def test_abnormal_flag(spark):
    rows = [(5.0, 1.0, 4.0, True), (0.5, 1.0, None, True), (1.0, 1.0, 4.0, False),
            (4.0, 1.0, 4.0, False), (None, 1.0, 4.0, False), (9.0, None, None, False)]
    df = spark.createDataFrame(rows, "v double, lo double, hi double, want boolean")
    got = df.select(abnormal_flag(F.col("v"), F.col("lo"), F.col("hi")), "want").collect()
    assert all(r[0] == r[1] for r in got)


def test_rounding_on_exact_binary_value(spark):
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

    values = [1.005, 0.15, 2.5, 0.25, 6.25, -0.15, 1.125, 2.675, -2.5, 33.333333333333336, 0.045]
    for digits in (1, 2):
        q = Decimal(1).scaleb(-digits)
        up = _apply(spark, values, lambda c: round_half_up(c, digits), "double")
        even = _apply(spark, values, lambda c: round_half_even(c, digits), "double")
        assert up == [float(Decimal(v).quantize(q, ROUND_HALF_UP)) for v in values]
        assert even == [float(Decimal(v).quantize(q, ROUND_HALF_EVEN)) for v in values]


def test_odd_endings_and_infinite_values(spark):
    assert _apply(spark, ["caf\u00c3\u00a9\u2028", "x\u2029"], fix_encoding) == ["caf\u00c3\u00a9\u2028", "x\u2029"]
    inf = float("inf")
    assert _apply(spark, [inf, -inf, None, 1.25], lambda c: round_half_up(c, 1), "double") == [inf, -inf, None, 1.3]


def test_rules_search_a_text_once(spark):
    rows = spark.createDataFrame([("2024-3-5", " 1.5 ")], "day string, number string")
    found = rows.select(normalize_date(F.col("day")).alias("day"), safe_float(F.col("number")).alias("number"))
    assert tuple(found.first()) == ("2024-03-05", 1.5)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 2 and "RLIKE" not in plan
