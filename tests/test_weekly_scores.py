"""Weekly score distribution against a plain count, on made-up scores."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from admitflow.operators.requests import weekly_scores


def test_weekly_scores(spark):
    rng = random.Random(4)
    start = datetime(2026, 5, 1)
    rows = [(start + timedelta(hours=rng.randrange(900)), rng.randrange(21) / 20) for _ in range(400)]
    rows += [(start + timedelta(days=70), 0.5), (None, 0.5), (start, None)]
    weeks = defaultdict(list)
    for at, p in rows:
        if at is not None and p is not None:
            weeks[(at - timedelta(days=at.weekday())).date()].append(p)
    found = weekly_scores(spark.createDataFrame(rows, "received_at timestamp_ntz, p double"), "p")
    found = found.orderBy("week_start").collect()
    assert [row.week_start for row in found] == sorted(weeks)
    last = None
    for row in found:
        scores = sorted(weeks[row.week_start])
        mean = sum(scores) / len(scores)
        assert row.scored == len(scores) == row.admitido + row.rechazado == row.high + row.medium + row.low
        assert row.admitido == sum(p >= 0.5 for p in scores)
        assert row.high == sum(p >= 0.8 or p <= 0.2 for p in scores)
        assert math.isclose(row.mean_p, mean)
        for share in (10, 25, 50, 75, 90):
            assert row[f"p{share}"] == scores[-(-len(scores) * share // 100) - 1]
        assert row.mean_shift is None if last is None else math.isclose(row.mean_shift, mean - last, abs_tol=1e-12)
        last = mean
