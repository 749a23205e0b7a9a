"""Matching records without an id by name, on made-up applicants."""

from __future__ import annotations

from admitflow.operators.quality import unknown_id_matches


def test_unknown_id_matches(spark):
    rows = [
        (1, "Ana  Ruiz"), (1, "ANA RUÍZ"), (2, "Luis Gil"), (3, "luis gil"), (4, None), (5, " "),
        (None, "\u00a0ana rui\u0301z "), (99999999, "Ana Ruiz"), (99999999, "Ana Ruiz"), (None, "Luis Gil"),
        (None, None), (99999999, "  "), (99999999, "Eva Sol"),
    ]
    found = unknown_id_matches(spark.createDataFrame(rows, "dni long, nombre string"), ["dni", "nombre"]).collect()
    expected = [(*row, 1, 1) for row in rows[6:9]] + [(*rows[9], 2, None)] + [(*row, 0, None) for row in rows[10:]]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    empty = spark.createDataFrame([], "dni long, nombre string")
    assert unknown_id_matches(empty, ["dni", "nombre"]).count() == 0
