"""Landing files read in several splits: exact line numbers, odd file names."""

from __future__ import annotations

import os

import pytest

from admitflow.sources.landing import landing_file_list, landing_text, read_landing_lines


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


# Made-up files; the names hold characters that paths and patterns use otherwise.
FILES = {
    "a/large.csv": "\n".join(f"línea {i}" + "x" * (i % 90) for i in range(1500)),
    "a/b/marked + 100%.csv": "\ufeff" + "one\r\ntwo\r\n",
    "odd [1]{x}.csv": "\n\nthree\n\n",
    "one long line.csv": "y" * 9000,
}


def test_numbers_are_exact_over_splits(spark, tmp_path, small_splits):
    for name, text in FILES.items():
        path = tmp_path / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(text.encode())
    wanted = {(n, i + 1): line.lstrip("\ufeff") for n, t in FILES.items() for i, line in enumerate(t.split("\n"))}
    root = str(tmp_path)
    assert landing_text(spark.read, root).rdd.getNumPartitions() > 10
    rows = read_landing_lines(spark, root).collect()
    assert len(rows) == len(wanted) and {(r.file_name, r.line_no): r.line for r in rows} == wanted
    listed = {r.file_name: r.path for r in landing_file_list(spark, root).collect()}
    assert listed.keys() == FILES.keys()
    for name, path in listed.items():
        some = read_landing_lines(spark, root, [path]).collect()
        assert {(r.file_name, r.line_no): r.line for r in some} == {k: v for k, v in wanted.items() if k[0] == name}
