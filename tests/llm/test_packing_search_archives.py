"""Packing, nearest codes and web archives against brute force and round trips."""

import io
import random
import zipfile

import pytest

from admitflow.llm.hamming_search import nearest_codes
from admitflow.llm.web_archives import INDEX, RECORDS, parse_record, read_records, record_ranges, stored_start, write_archives, zip_members


def test_nearest_codes_match_brute_force(spark):
    rng = random.Random(4)
    codes = [(i, [rng.getrandbits(16) & rng.getrandbits(16) for _ in range(2)]) for i in range(120)]
    codes += [(200 + i, codes[0][1]) for i in range(9)] + [(None, codes[1][1]), (500, None)]
    rows = spark.createDataFrame(codes, "id long, code array<int>")
    found = nearest_codes(rows, rows.filter("id % 20 = 0"), 4, 2).collect()
    whole = [(i, c) for i, c in codes if i is not None and c]
    for query, code in whole:
        if query % 20 == 0:
            ranked = sorted((sum((a ^ b).bit_count() for a, b in zip(code, c)), i) for i, c in whole if i != query)
            assert sorted((r.distance, r.neighbour_id) for r in found if r.query_id == query) == ranked[:4]


def test_repeated_rows_have_whole_neighbours(spark):
    codes = [(0, [5])] * 12 + [(i, [i]) for i in range(1, 9)] + [(9, [5]), (9, [5])]
    rows = spark.createDataFrame(codes, "id long, code array<int>")
    found = nearest_codes(rows, rows.filter("id = 0"), 4, 1).collect()
    assert sorted((r.distance, r.neighbour_id) for r in found) == [(0, 5), (0, 9), (1, 1), (1, 4)]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é x", "<p>ñ</p>"), (2, None, "<p>ñ</p>"), (3, "http://b", None), (4, "http://c\r\nX: y", ""), (None, "u", "z")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = write_archives(rows, str(tmp_path / "archives"))
    found = {r.page: r for r in read_records(record_ranges(archives)).collect()}
    kinds = {page: (r.record_type, r.refers_to, r.payload_bytes) for page, r in found.items()}
    assert kinds == {
        "1": ("revisit", "2", 9),
        "2": ("response", None, 9),
        "3": ("revisit", "4", 0),
        "4": ("response", None, 0),
        None: ("response", None, 1),
    }
    assert found["2"].payload.decode() == "<p>ñ</p>"
    for row in archives.collect():
        with zipfile.ZipFile(row.archive) as archive:
            assert archive.testzip() is None and archive.namelist() == [RECORDS, INDEX]
    assert read_records(record_ranges(write_archives(rows.limit(0), str(tmp_path / "none")))).count() == 0


class Sized(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_directory_with_many_members_uses_64_bit_records():
    file = Sized()
    with zipfile.ZipFile(file, "w") as archive:
        for i in range(66_000):
            archive.writestr(str(i), b"")
        archive.writestr("last", b"payload")
    members = zip_members(file)
    assert len(members) == 66_001
    file.seek(stored_start(file, members["last"]))
    assert file.read(members["last"]["size"]) == b"payload"
    with pytest.raises(ValueError):
        zip_members(Sized(b"no archive"))
    with pytest.raises(Exception):
        parse_record(b"no record")
