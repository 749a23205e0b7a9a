"""Fingerprint groups against hashes and links computed one by one."""

import random

import xxhash

from admitflow.llm.similar_fingerprints import fingerprint, fingerprint_groups, linked_fingerprints


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\v\f\r":
        lowered = lowered.replace(gap, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    """The group of every value by repeated search, as the set of its members."""
    groups, left = {}, set(values)
    while left:
        group, open_values = set(), [left.pop()]
        while open_values:
            value = open_values.pop()
            group.add(value)
            close = {v for v in left if ((v ^ value) & (2**64 - 1)).bit_count() <= 3}
            left -= close
            open_values.extend(close)
        groups |= {v: frozenset(group) for v in group}
    return groups


def test_fingerprint():
    rng = random.Random(5)
    words = ["Ab", "ÀB", "x y", "é", "\U0001f600", "a", "zz"]
    texts = [None, "", " \n", "One", "one two", "a b c", "a b c d"]
    texts += ["".join(rng.choice(words) + rng.choice(" \t\n\v\f\r") for _ in range(n)) for n in range(3, 40)]
    texts.append(" ".join(rng.choices(words, k=300_000)))
    for text in texts[:-1]:
        assert fingerprint(text) % 2**64 == plain_fingerprint(text), repr(text)
    assert fingerprint(texts[-1]) % 2**64 == plain_fingerprint(texts[-1])


def test_links_connect_what_is_within_three_bits(spark):
    """Clusters around random centres, with changes inside one block and across blocks."""
    rng, values = random.Random(8), set()
    for centre in (rng.getrandbits(64) for _ in range(60)):
        for places in (range(64), range(21), range(42, 64)):
            for changed in (0, 1, 2, 3, 4, 6):
                values.add(centre ^ sum(1 << b for b in rng.sample(places, changed)))
    signed = [v - 2**64 if v >> 63 else v for v in values]
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 3 for r in links)
    wanted, found = plain_groups(signed), {v: {v} for v in signed}
    for a, b in links:
        if found[a] is not found[b]:
            found[a] |= found[b]
            for v in found[b]:
                found[v] = found[a]
    assert {v: frozenset(g) for v, g in found.items()} == wanted


def test_groups_of_rows(spark):
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    near = [*base[:1500], "changed", *base[1501:]]
    texts = {9: " ".join(base), 4: " ".join(near), 7: None, 8: "", 3: "one two", 5: "ONE  two"}
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, "one two", 1), (None, "apart from all", 1), (9, texts[9], 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, root int")
    found = fingerprint_groups(df)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect())
    assert got == [(0, 0), (0, 3), (3, 3), (4, 4), (5, 3), (7, 7), (8, 7), (9, 4), (9, 4)]
    assert {r.fingerprint for r in found.collect() if r.doc_id == 7} == {"0" * 16}
    assert fingerprint_groups(df.limit(0)).count() == 0
