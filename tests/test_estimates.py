"""Estimates against exact counts, and the model input against plain values."""

from __future__ import annotations

from admitflow.operators.profiling import approx_distinct, approx_quartiles
from admitflow.operators.training import assemble_features
from admitflow.presets import DEFAULT_FOREST


def test_distinct_estimate_is_within_five_percent(spark):
    row = approx_distinct(spark.range(60_000).selectExpr("nullif(id % 20000, 0) AS dni"), "dni").first()
    assert row.rows == 60_000 and abs(row.distinct_dni - 19_999) < 0.05 * 19_999


def test_quartile_estimates_have_small_rank_errors(spark):
    row = approx_quartiles(spark.range(50_000).selectExpr("(id * 7919) % 50000 AS x"), ["x"]).first()
    assert row["count"] == 50_000
    for share, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        assert abs(value - share * 50_000) <= 0.01 * 50_000


def test_assembled_features_keep_model_order(spark):
    names = DEFAULT_FOREST.features
    columns = ", ".join(["dni long", f"{DEFAULT_FOREST.label} int", *(f"{name} double" for name in names)])
    values = [float(i) for i in range(len(names))]
    rows = [(1, 1, *values), (2, None, *values[::-1]), (3, 0, None, *values[1:])]
    complete, incomplete = assemble_features(spark.createDataFrame(rows, columns))
    found = {row.dni: row.features for row in complete.collect()}
    assert found == {1: values, 2: values[::-1]}
    assert [row.dni for row in incomplete.collect()] == [3]
