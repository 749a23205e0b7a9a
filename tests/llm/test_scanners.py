"""Personal data and secrets. All identifiers and credentials here are made up for the tests."""

import re

from admitflow.llm.personal_data import find_personal_data, text_spans
from admitflow.llm.secrets import scan_secrets

KEY = "AKIA" + "Z7" * 8


def found(text):
    return [(s["kind"], text[s["start"] : s["end"]], s["disguised"]) for s in text_spans(text)]


def test_plain_identifiers():
    text = "a@b.c@d.e, 1.2.3.4 1.2.3.999 4111 1111 1111 1111 +34 (600) 123-456 x@y"
    assert found(text) == [
        ("email", "a@b.c", False),
        ("ip", "1.2.3.4", False),
        ("phone", "+34 (600) 123-456", False),
    ]
    assert found("pay 4111 1111-11111111, now") == [("card", "4111 1111-11111111", False)]


def test_disguises_map_back_to_the_source():
    assert ("email", "jo at mail dot example dot org", True) in found("é write jo at mail dot example dot org now")
    assert ("email", "jo [at] example (dot) org", True) in found("to jo [at] example (dot) org.")
    spelled = "plus three four six zero zero one two three four five six"
    assert found(f"call {spelled} today") == [("phone", spelled, True)]
    assert ("ip", "１２.0.0.1", True) in found("host １２.0.0.1 up")
    for plain in ("We met at noon. The dot was red.", "prices grew at 3.5 percent", "we met at noon.Then left", "up at 3 dot 5"):
        assert found(plain) == []


def test_every_way_to_write_at_is_found():
    for said in ("jane {at} example.com", "jane <at> example.com", "jane ( at ) example.com", "jane at example.com"):
        assert found(f"to {said} now") == [("email", said, True)]
    # The second letter is Cyrillic.
    assert ("email", "jаne@example.com", True) in found("to jаne@example.com now")


def test_rows_without_text_or_id(spark):
    rows = spark.createDataFrame([(1, None), (None, ""), (1, "a@b.cd"), (1, "a@b.cd")], "doc_id long, text string")
    counts = sorted(len(r.found) for r in find_personal_data(rows).collect())
    assert counts == [0, 0, 1, 1]
    assert find_personal_data(rows.limit(0)).count() == 0


def test_secret_spans_and_ownership(spark):
    shared, own = "deadbeef" * 4, "0123456789abcdef" * 2
    texts = [f"ñ Token = '{shared}'", f"secret: {shared} x", f"{shared}", f"passwd:short {KEY} {own}"]
    rows = [(i, text, f"owner{i}") for i, text in enumerate(texts)] + [(9, None, None), (None, "", "owner1")]
    scanned = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    result = {r.doc_id: r.found for r in scanned.collect()}
    assert len(result) == 6 and result[9] == [] and result[None] == []
    for i, text in enumerate(texts):
        hexes = [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]
        assert [(s.start, s.end) for s in result[i] if s.kind == "hex"] == hexes
    assert {(s.owners, s.live) for s in result[0]} == {(3, False)}
    assert {s.kind: s.live for s in result[3]} == {"access": True, "hex": True}


def test_many_secrets_in_one_text(spark):
    text = " ".join(f"é {i:016x}" for i in range(20_000))
    row = scan_secrets(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
    assert [(s.start, s.end) for s in row.found] == [m.span() for m in re.finditer("[0-9a-f]{16,}", text)]


def test_values_in_many_repositories_of_several_owners_are_copied(spark):
    # Made-up values: one owner's own in many places, and one that two owners hold in as many.
    own, copied = "0123456789abcdef", "fedcba9876543210"
    rows = [(i, own, "a") for i in range(12)] + [(100 + i, copied, "ab"[i % 2]) for i in range(12)]
    scanned = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id < 100, r.found[0].live) for r in scanned} == {(True, True), (False, False)}
