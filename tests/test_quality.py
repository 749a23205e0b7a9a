"""Schema, rule and duplicate checks on rows made up with planted defects."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from admitflow.operators.profiling import handle_missing, null_check, table_profile
from admitflow.operators.quality import duplicate_keys, quality_rules, schema_check
from admitflow.presets import BRONZE_DDL

ROW = (1, "Ana", 20, 7.0, "Ciencias", "Murcia", False, "Online", "Grado", 2024, 60, 1)


def test_schema_check_counts_lossy_values(spark):
    # edad arrives as text and dni as double; one extra column is present.
    rows = [
        (1.0, "22", "x"),
        (2.5, "22.5", "y"),
        (None, "abc", None),
        (4.0, None, "z"),
    ]
    df = spark.createDataFrame(rows, "dni double, edad string, extra string")
    out = {r["column"]: r for r in schema_check(df).collect()}
    assert (out["dni"]["expected"], out["dni"]["actual"], out["dni"]["matches"]) == ("bigint", "double", False)
    assert out["dni"]["bad_values"] == 1
    assert out["edad"]["bad_values"] == 2
    assert out["nombre"]["actual"] is None and out["nombre"]["matches"] is False
    assert out["extra"]["expected"] is None
    assert len(out) == 13


def test_schema_check_matching_table(spark):
    df = spark.createDataFrame([ROW], BRONZE_DDL)
    rows = schema_check(df).collect()
    assert all(r["matches"] and r["bad_values"] == 0 for r in rows)
    assert [r["column"] for r in rows] == df.columns


def test_quality_rules(spark):
    rows = [
        ROW,
        ROW,
        (None,) + ROW[1:],
        (2, "B", 15, float("nan"), None, None, None, None, None, None, -1, 2),
        (3, "C", 81, 10.5, None, None, None, None, None, None, None, None),
        (4, "D", None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    got = {r["rule"]: (r["failed"], r["total"]) for r in quality_rules(df).collect()}
    assert got == {
        "dni_not_null": (1, 6),
        "dni_unique": (2, 6),
        "nota_acceso_range": (2, 6),
        "edad_range": (2, 6),
        "label_binary": (1, 6),
        "creditos_non_negative": (1, 6),
    }


def test_duplicate_keys(spark):
    other = (1, "Ana María") + ROW[2:]
    rows = [ROW, ROW, other, (2,) + ROW[1:], (None,) + ROW[1:], (None,) + ROW[1:]]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    got = [tuple(r) for r in duplicate_keys(df).collect()]
    assert got == [(1, 3, 2, 2)]


def test_null_check_and_missing_handling(spark):
    rows = [ROW, (None, "", None, float("nan")) + ROW[4:], (3, None, 30, None) + ROW[4:]]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    got = {r["column"]: (r["rows"], r["nulls"]) for r in null_check(df).collect()}
    assert got["dni"] == (3, 1) and got["nota_acceso"] == (3, 2) and got["nombre"] == (3, 1)
    assert handle_missing(df, ["dni", "nota_acceso"]).count() == 3
    assert handle_missing(df, ["dni", "nota_acceso"], mode="drop").count() == 1
    filled = handle_missing(df, ["dni", "nota_acceso"], mode="fill", fill={"nota_acceso": 0.0})
    assert filled.filter(F.col("nota_acceso") == 0.0).count() == 2


def test_table_profile_one_scan(spark):
    rows = [ROW, ROW, (None,) * 12]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    profile = table_profile(df, "bronze")
    scans = profile._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD")
    assert scans == 1
    out = {r["column"]: r for r in profile.collect()}
    assert out["dni"]["distinct_values"] == 1 and out["dni"]["nulls"] == 1
    assert out["es_extranjero"]["mean"] == 0.0 and out["nombre"]["mean"] is None
    assert out["edad"]["type"] == "int" and out["dni"]["type"] == "bigint"


def test_table_profile_of_odd_values(spark):
    """Rows come twice; nulls, NaN, both zeros, empty texts and types without a mean."""
    rows = [
        (1, 0.0, "", Decimal("1.5"), dt.date(2026, 1, 1), [1, None], 7, None),
        (2**60, -0.0, "null", Decimal("2.5"), dt.date(2026, 1, 2), [None], 7, None),
        (None, None, None, None, None, None, None, None),
        (2**60 + 1, 3.0, "NULL", Decimal("1.5"), dt.date(2026, 1, 2), [1, None], 7, None),
    ] * 2
    ddl = "id bigint, `a.b` double, position string, price decimal(5,2), day date, list array<int>, same int, none int"
    out = [r.asDict() for r in table_profile(spark.createDataFrame(rows, ddl), "t").collect()]
    assert [r["distinct_values"] for r in out] == [3, 2, 3, 2, 2, 2, 1, 0]
    assert [r["nulls"] for r in out] == [2] * 7 + [8] and {(r["title"], r["rows"]) for r in out} == {("t", 8)}
    for k, r in enumerate(out):
        numbers = [float(row[k]) for row in rows if k in (0, 1, 3, 6) and row[k] is not None]
        assert (r["position"], r["mean"] is None, r["stddev"] is None) == (k + 1, not numbers, not numbers)
        if numbers:
            assert math.isclose(r["mean"], statistics.mean(numbers))
            assert math.isclose(r["stddev"], statistics.stdev(numbers), abs_tol=1e-12)
    with_nan = table_profile(spark.createDataFrame([(math.nan,), (math.nan,), (1.0,)], "x double")).first()
    assert (with_nan["distinct_values"], with_nan["nulls"], math.isnan(with_nan["mean"])) == (2, 0, True)


def test_table_profile_without_rows(spark):
    out = table_profile(spark.createDataFrame([], BRONZE_DDL)).collect()
    assert len(out) == 12
    assert {(r["rows"], r["nulls"], r["mean"], r["stddev"], r["distinct_values"]) for r in out} == {(0, 0, None, None, 0)}


def test_table_profile_keeps_little_for_each_distinct_value(spark):
    """Spark's own plan for several distinct counts keeps a row as wide as the table, and all sums, for each value."""
    df = spark.createDataFrame([ROW], BRONZE_DDL)
    assert "Expand" not in table_profile(df)._jdf.queryExecution().executedPlan().toString()
