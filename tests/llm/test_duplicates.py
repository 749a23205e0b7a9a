"""Near-duplicates, repeated passages, benchmark items and components."""

import random
import time

import numpy as np

from admitflow.llm.common import likely_rows


def prose(seed, words):
    """Invented words, so texts share nothing by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(words)]


def test_texts_that_no_link_names_are_dropped_before_a_join(spark):
    rows = spark.range(20_000).selectExpr("xxhash64(id) AS node", "id", "string(id) AS text")
    wanted = rows.filter("id % 10 = 0").select("node")
    left = {r.id for r in likely_rows(rows, wanted).collect()}
    assert left >= set(range(0, 20_000, 10)) and len(left) < 2_100
    assert likely_rows(rows, wanted.limit(0)).count() == 0
