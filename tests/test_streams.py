"""Restart behaviour of the streaming jobs on small files made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import posixpath

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from admitflow.operators import training
from admitflow.streaming import landing_stream, request_stream
from tests.brute_csv import COLUMNS

HEADER = ",".join(name for name, _ in COLUMNS)


def _landing_file(root: str, name: str, lines: list[str], stamp: float) -> None:
    path = posixpath.join(root, name)
    os.makedirs(posixpath.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines))
    os.utime(path, (stamp, stamp))


def _applicant(i: int) -> str:
    # Invented applicant rows.
    return f"{2100000000 + i},Persona {i},{18 + i % 10},{5 + i % 5}.25,Ciencias,Murcia,false,Online,Grado,2024,60,{i % 2}"


def test_incremental_gold_restarts(spark, tmp_path):
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _landing_file(root, "a/lote_1.csv", [HEADER] + [_applicant(i) for i in range(3)], 1_780_000_000)
    _landing_file(root, "a/lote_2.csv", [HEADER, _applicant(3), "broken,line"], 1_780_000_100)

    def run():
        landing_stream.start_incremental_gold(spark, root, out, ckpt, 1).awaitTermination()
        return landing_stream.appended_gold(spark, out)

    assert run().count() == 4
    assert run().count() == 4  # no new file: nothing appended
    _landing_file(root, "b/lote_3.csv", [HEADER, _applicant(4), _applicant(5)], 1_780_000_200)
    gold = run()
    assert gold.count() == 6
    assert sorted(r[0] for r in gold.select("dni").collect()) == [2100000000 + i for i in range(6)]
    quarantined = spark.read.parquet(posixpath.join(out, "quarantine"))
    assert quarantined.count() == 1


def test_a_backlog_of_small_files_takes_few_batches(spark, tmp_path):
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(12):
        _landing_file(root, f"a/lote_{i}.csv", [HEADER, _applicant(i)], 1_780_000_000 + i)
    size = os.path.getsize(posixpath.join(root, "a/lote_11.csv"))

    def run(limit):
        landing_stream.start_incremental_gold(spark, root, out, ckpt, max_bytes_per_trigger=limit).awaitTermination()
        return len(os.listdir(posixpath.join(out, "gold"))), landing_stream.appended_gold(spark, out).count()

    assert run(100 * size) == (1, 12)
    for i in range(12, 16):
        _landing_file(root, f"a/lote_{i}.csv", [HEADER, _applicant(i)], 1_780_000_000 + i)
    assert run(2 * size + 8) == (3, 16)


REQUEST_SCHEMA = pa.schema(
    [
        ("request_id", pa.string()),
        ("sent_at", pa.timestamp("us")),
        ("received_at", pa.timestamp("us")),
        ("nota_normalizada", pa.float64()),
        ("edad", pa.float64()),
        ("creditos_ratio", pa.float64()),
        ("rama_ciencias", pa.int32()),
        ("rama_sociales", pa.int32()),
        ("rama_ingenieria", pa.int32()),
        ("es_murcia", pa.int32()),
        ("es_extranjero", pa.int32()),
        ("es_online", pa.int32()),
    ]
)


def _requests_file(root: str, name: str, rows: list[tuple], stamp: float) -> None:
    os.makedirs(root, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, type=f.type) for f, c in zip(REQUEST_SCHEMA, cols)})
    path = posixpath.join(root, name)
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def _request(rid: str, minute: int, grade: float = 0.7):
    # Invented scoring requests.
    t = dt.datetime(2026, 6, 1, 10, 0) + dt.timedelta(minutes=minute)
    return (rid, t, t, grade, 22.0, 1.0, 1, 0, 0, 1, 0, 0)


def test_scoring_stream_scores_each_id_once(spark, tmp_path):
    rows = [(0.2 + 0.6 * (i % 2), 20.0 + i % 5, 1.0, 1, 0, 0, i % 2, 0, 0, i % 2) for i in range(40)]
    train = spark.createDataFrame(
        rows,
        "nota_normalizada double, edad double, creditos_ratio double, rama_ciencias int, "
        "rama_sociales int, rama_ingenieria int, es_murcia int, es_extranjero int, "
        "es_online int, exito_academico int",
    )
    model = training.fit_forest(train)
    source, out, ckpt = str(tmp_path / "req"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], "request_id string, sent_at timestamp_ntz, "
                                   "received_at timestamp_ntz, nota_normalizada double, edad double, "
                                   "creditos_ratio double, rama_ciencias int, rama_sociales int, "
                                   "rama_ingenieria int, es_murcia int, es_extranjero int, es_online int").schema
    _requests_file(source, "d1.parquet", [_request("a", 0), _request("b", 1), _request("a", 2)], 1_780_000_000)

    def run():
        request_stream.start_scoring(spark, source, schema, model, out, ckpt, max_files_per_trigger=1).awaitTermination()
        return request_stream.scored_requests(spark, out)

    first = run()
    assert sorted(r[0] for r in first.select("request_id").collect()) == ["a", "b"]
    received_a = first.filter(F.col("request_id") == "a").first()["received_at"]
    assert received_a == dt.datetime(2026, 6, 1, 10, 0)
    # A retry of "b" lands in the next file, with a new id and an invalid one.
    _requests_file(
        source,
        "d2.parquet",
        [_request("b", 3), _request("c", 4), _request("d", 5, grade=1.5)],
        1_780_000_100,
    )
    second = run()
    assert sorted(r[0] for r in second.select("request_id").collect()) == ["a", "b", "c"]
    rejected = spark.read.parquet(posixpath.join(out, "rejected"))
    assert [r[0] for r in rejected.select("request_id").collect()] == ["d"]
    assert run().count() == 3  # rerun without new files changes nothing


def test_hourly_counts_include_late_requests(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "req"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _requests_file(source, "d1.parquet", [_request("a", 0), _request("b", 1)], 1_780_000_000)
    _requests_file(source, "d2.parquet", [_request("c", 300)], 1_780_000_100)
    _requests_file(source, "d3.parquet", [_request("d", 600)], 1_780_000_200)
    _requests_file(source, "d4.parquet", [_request("a", 2), _request("e", 3, grade=1.5)], 1_780_000_300)
    schema = spark.read.parquet(source).schema
    request_stream.start_hourly_counts(spark, source, schema, out, ckpt, max_files_per_trigger=1).awaitTermination()
    hours = request_stream.hourly_report(spark, out).orderBy("window_start").collect()
    assert [tuple(hour)[1:] for hour in hours] == [(4, 3, 3, 1), (1, 1, 1, 0), (1, 1, 1, 0)]
    complete = request_stream.hourly_report(spark, out, complete_only=True)
    assert sorted(complete.collect()) == hours[:2]
