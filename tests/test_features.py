"""Feature, contract and decision rules on edge rows made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from admitflow.functions.contract import violations
from admitflow.functions.features import credit_ratio, exact_flag, grade_scale, silver_features
from admitflow.presets import BRONZE_DDL

NAN = float("nan")


def test_grade_scale(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (5.0,), (8.5,), (10.0,), (12.0,), (None,), (NAN,)], "g double")
    got = [r[0] for r in df.select(grade_scale(F.col("g"))).collect()]
    assert got[:6] == [-1.0, -0.5, 0.0, 0.7, 1.0, 1.4]
    assert got[6] is None and math.isnan(got[7])


def test_credit_ratio(spark):
    df = spark.createDataFrame([(0,), (30,), (60,), (72,), (None,)], "c int")
    assert [r[0] for r in df.select(credit_ratio(F.col("c"))).collect()] == [0.0, 0.5, 1.0, 1.2, None]


@pytest.mark.parametrize(
    "value,flags",
    [
        ("Ciencias", (1, 0, 0)),
        ("Ciencias Sociales", (0, 1, 0)),
        ("Ingenier\u00eda", (0, 0, 1)),
        ("Ingenieri\u0301a", (0, 0, 0)),
        ("Ingenieria", (0, 0, 0)),
        ("ciencias", (0, 0, 0)),
        ("Ciencias ", (0, 0, 0)),
        ("Artes", (0, 0, 0)),
        (None, (0, 0, 0)),
    ],
)
def test_track_flags(spark, value, flags):
    df = spark.createDataFrame([(value,)], "t string")
    row = df.select(
        exact_flag(F.col("t"), "Ciencias"),
        exact_flag(F.col("t"), "Ciencias Sociales"),
        exact_flag(F.col("t"), "Ingeniería"),
    ).first()
    assert tuple(row) == flags


def test_silver_keeps_rows_and_columns(spark):
    row = (1, "A", 20, None, None, None, None, None, None, None, None, None)
    df = spark.createDataFrame([row, row], BRONZE_DDL)
    silver = silver_features(df)
    assert silver.count() == 2
    assert silver.columns[:12] == df.columns
    assert silver.columns[12:] == [
        "nota_normalizada",
        "rama_ciencias",
        "rama_sociales",
        "rama_ingenieria",
        "es_murcia",
        "es_online",
        "creditos_ratio",
    ]
    out = silver.first()
    assert (out.rama_ciencias, out.es_murcia, out.es_online) == (0, 0, 0)
    assert out.nota_normalizada is None and out.creditos_ratio is None


DECISIONS = [
    (0.0, "rechazado", "high", 0.0),
    (0.0625, "rechazado", "high", 0.062),
    (0.1235, "rechazado", "high", 0.123),
    (0.2, "rechazado", "high", 0.2),
    (0.2001, "rechazado", "medium", 0.2),
    (0.35, "rechazado", "medium", 0.35),
    (0.3501, "rechazado", "low", 0.35),
    (0.4996, "rechazado", "low", 0.5),
    (0.5, "admitido", "low", 0.5),
    (0.6125, "admitido", "low", 0.613),
    (0.6499, "admitido", "low", 0.65),
    (0.65, "admitido", "medium", 0.65),
    (0.7999, "admitido", "medium", 0.8),
    (0.8, "admitido", "high", 0.8),
    (1.0, "admitido", "high", 1.0),
]


VALID = dict(
    nota_normalizada=0.7,
    edad=22.0,
    creditos_ratio=1.0,
    rama_ciencias=1,
    rama_sociales=0,
    rama_ingenieria=0,
    es_murcia=1,
    es_extranjero=0,
    es_online=0,
)
SCHEMA = (
    "nota_normalizada double, edad double, creditos_ratio double, rama_ciencias int, "
    "rama_sociales int, rama_ingenieria int, es_murcia int, es_extranjero int, es_online int"
)
CASES = [
    ({}, []),
    ({"nota_normalizada": 0.0}, []),
    ({"nota_normalizada": 1.0}, []),
    ({"nota_normalizada": 1.5}, ["nota_normalizada"]),
    ({"nota_normalizada": -0.002}, ["nota_normalizada"]),
    ({"nota_normalizada": 1.002}, ["nota_normalizada"]),
    ({"nota_normalizada": None}, ["nota_normalizada"]),
    ({"nota_normalizada": NAN}, ["nota_normalizada"]),
    ({"edad": 16.0}, []),
    ({"edad": 80.0}, []),
    ({"edad": 15.0}, ["edad"]),
    ({"edad": 81.0}, ["edad"]),
    ({"edad": 22.5}, ["edad"]),
    ({"edad": None}, ["edad"]),
    ({"creditos_ratio": 0.0}, []),
    ({"creditos_ratio": 5.0}, []),
    ({"creditos_ratio": -0.1}, ["creditos_ratio"]),
    ({"creditos_ratio": float("inf")}, ["creditos_ratio"]),
    ({"creditos_ratio": NAN}, ["creditos_ratio"]),
    ({"rama_ciencias": 2}, ["rama_ciencias"]),
    ({"rama_ciencias": -1}, ["rama_ciencias"]),
    ({"rama_sociales": 1, "rama_ingenieria": 1}, []),
    ({"es_online": None}, ["es_online"]),
    ({"rama_ciencias": 2, "es_online": 2}, ["rama_ciencias", "es_online"]),
]


def test_contract(spark):
    rows = [tuple({**VALID, **change}[k] for k in VALID) for change, _ in CASES]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r[0] for r in df.select(violations()).collect()]
    assert got == [want for _, want in CASES]
