"""Alerts for bad deliveries, on made-up counts."""

from __future__ import annotations

import datetime as dt

from admitflow.operators.deliveries import delivery_alerts


def test_a_bad_delivery_does_not_hide_the_next(spark):
    hits = [2, 1, 60, 3, 60, 0]
    rows = [(f"f{i}", dt.datetime(2026, 1, 1 + i), "malformed", 100, n) for i, n in enumerate(hits)]
    # Equal times count in the order of names; a file without lines is no alert.
    rows += [(name, dt.datetime(2026, 1, 1), "edad", total, n) for name, total, n in (("b", 100, 50), ("a", 100, 0), ("c", 0, 0))]
    faults = spark.createDataFrame(rows, "file_name string, landed_at timestamp, measure string, total long, hits long")
    found = {(r.measure, r.file_name): r for r in delivery_alerts(faults.repartition(3)).collect()}
    assert {key for key, r in found.items() if r.alert} == {("malformed", "f2"), ("malformed", "f4"), ("edad", "b")}
    assert found["malformed", "f5"].expected == (2 + 1 + 3 + 1) / 301
    assert found["edad", "a"].expected == 1.0 and len(found) == 9
    assert delivery_alerts(faults.limit(0)).count() == 0
