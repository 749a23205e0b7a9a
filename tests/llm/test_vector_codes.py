"""Vector codes against a plain computation that measures every distance."""

import math
import random

from admitflow.llm.vector_codes import compress_vectors


def plain_codes(vectors, parts, entries, rounds):
    """`vectors` in the order of their ids, as lists of numbers."""
    width = len(vectors[0]) // parts
    whole = [[math.floor(x * 1024) for x in v] for v in vectors]
    cut = [[v[p * width : (p + 1) * width] for v in whole] for p in range(parts)]
    books = [[list(x) for x in cut[p][:entries]] for p in range(parts)]

    def assigned(p):
        measured = [[(sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p])] for x in cut[p]]
        return [min(m) for m in measured]

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for x, (_, entry) in zip(cut[p], assigned(p)):
                members.setdefault(entry, []).append(x)
            for entry, xs in members.items():
                books[p][entry] = [sum(c) // len(xs) for c in zip(*xs)]
    final = [assigned(p) for p in range(parts)]
    return [(bytes(f[i][1] for f in final), sum(f[i][0] for f in final)) for i in range(len(whole))], books


def check(spark, vectors, entries, rounds=4, tasks=3):
    rows = [(len(vectors) - i, v, "kept") for i, v in enumerate(reversed(vectors))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, codes string").repartition(tasks)
    coded, books = compress_vectors(df, entries=entries, rounds=rounds)
    found = sorted((r["row"].vec_id, bytes(r["codes"]), r["error"]) for r in coded.collect())
    given = [r.embedding for r in df.orderBy("vec_id").collect()]
    wanted, wanted_books = plain_codes(given, 4, entries, rounds)
    assert [(code, error) for _, code, error in found] == wanted
    assert books.tolist() == wanted_books


def test_codes_of_clustered_vectors(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(30)]
    check(spark, [[x + rng.gauss(0, 0.2) for x in rng.choice(centres)] for _ in range(600)], 40)


def test_codes_with_many_equal_distances_and_rows(spark):
    rng = random.Random(4)
    check(spark, [[rng.choice([-1, 0, 1]) / 1024 for _ in range(8)] for _ in range(300)], 25)
    check(spark, [[0.5] * 4] * 20, 30, rounds=2)
    check(spark, [[rng.random() for _ in range(4)] for _ in range(9)], 1, rounds=0)


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None, 0.0, 0.0], [nan] * 4, [inf, 0.0, 0.0, 0.0], [1e9, 0.0, 0.0, 0.0], [1.0] * 5]
    rows = [(i, v) for i, v in enumerate(odd)] + [(None, [0.25] * 4), (90, [0.5] * 4), (90, [0.5] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded, books = compress_vectors(df)
    assert sorted((r["row"].vec_id or 0, r["error"]) for r in coded.collect()) == [(0, 0), (90, 0), (90, 0)]
    assert books.shape == (4, 3, 1)
    assert compress_vectors(df.limit(0))[0].count() == 0
