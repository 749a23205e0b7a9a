"""The Spark landing-line parser against a plain-Python parser, on lines
made up for the test (every malformation the landing files can carry) and on
all lines of the sf0.01 landing log."""

from __future__ import annotations

import math
import posixpath

from admitflow.sources.landing import file_manifest, parse_landing_lines
from admitflow.sources.tables import read_table
from tests.brute_csv import COLUMNS, classify

HEADER = ",".join(name for name, _ in COLUMNS)
GOOD = "2100000001,Ana Pérez,22,7.50,Ciencias,Murcia,true,Online,Grado en Derecho,2024,60,1"

# Invented lines: quoted commas, doubled quotes, CR endings, wrong counts and types.
MADE_UP = [
    "﻿" + HEADER,
    GOOD,
    GOOD + "\r",
    "",
    "\r",
    " ",
    '2100000002,"Pérez, Ana",22,7.5,Ciencias,Murcia,FALSE,Online,"Grado, doble",2024,60,',
    '2100000003,"Ana ""la"" Pérez",22,7.5,,,,,,,,',
    '2100000004,"Ana Pérez,22,7.5,Ciencias,Murcia,true,Online,Grado,2024,60,1',
    "2100000005,Ana,22,N/A,Ciencias,Murcia,true,Online,Grado,2024,60,1",
    '2100000006,Ana,22,"7,5",Ciencias,Murcia,true,Online,Grado,2024,60,1',
    "2100000007,Ana,22.0,7.5,Ciencias,Murcia,true,Online,Grado,2024,60,1",
    "2100000008,Ana,22.5,7.5,Ciencias,Murcia,si,Online,Grado,2024,60,1",
    "2100000009,Ana,22,7.5,Ciencias,Murcia,no,Online,Grado,2024,60,1",
    "2100000010,Ana,22,7.5,Ciencias",
    GOOD + ",extra",
    "99999999999999999999,Ana,22,7.5,Ciencias,Murcia,true,Online,Grado,2024,60,1",
    "2100000011,Ana,-3,.5,Ciencias,Murcia,True,Online,Grado,2024,60,0",
    "2100000012, Ana ,22, 7.5,Ciencias,Murcia,true,Online,Grado,2024,60,0",
    "2100000013,Ana,22,7.,Ciencias,Murcia,true,Online,Grado,2024,3000000000,0",
    ",,,,,,,,,,,",
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _check(rows) -> None:
    names = [name for name, _ in COLUMNS]
    for r in rows:
        kind, reason, bad, values = classify(r["line_no"], r["raw"])
        assert (r["kind"], r["reason"], r["bad_column"]) == (kind, reason, bad), (r["raw"], kind, reason, bad)
        if kind == "good":
            got = tuple(r[n] for n in names)
            assert all(_same(x, y) for x, y in zip(got, values)), (got, values)


def test_made_up_lines(spark):
    data = [("f.csv", i + 1, line) for i, line in enumerate(MADE_UP)]
    lines = spark.createDataFrame(data, "file_name string, line_no int, line string")
    parsed = parse_landing_lines(lines.withColumn("raw", lines["line"]))
    _check(parsed.collect())


def test_landing_log(spark, sf001):
    lines = read_table(spark, sf001, "applicant_lines")
    parsed = parse_landing_lines(lines.withColumn("raw", lines["line"]))
    _check(parsed.collect())


def test_manifest_adds_up(spark, sf001):
    lines = read_table(spark, sf001, "applicant_lines")
    manifest = file_manifest(parse_landing_lines(lines)).collect()
    assert len(manifest) == lines.select("file_name").distinct().count()
    for m in manifest:
        assert m["lines"] == 1 + m["blank_lines"] + m["good_lines"] + m["malformed_lines"]
        assert m["resent"] == m["file_name"].endswith("_reenvio.csv")
    assert sum(m["lines"] for m in manifest) == lines.count()


def test_paths_are_relative(spark, tmp_path):
    root = str(tmp_path / "landing")
    folder = posixpath.join(root, "a", "b")
    import os

    os.makedirs(folder)
    with open(posixpath.join(folder, "x.csv"), "w", encoding="utf-8") as out:
        out.write(HEADER + "\n" + GOOD + "\n")
    from admitflow.sources.landing import read_landing_lines

    rows = read_landing_lines(spark, root).collect()
    assert {r["file_name"] for r in rows} == {"a/b/x.csv"}
    assert [r["line_no"] for r in sorted(rows, key=lambda r: r["line_no"])] == [1, 2, 3]
