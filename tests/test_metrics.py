"""Evaluation operators against brute-force pair counting on made-up scores."""

from __future__ import annotations

import random

import pytest
from admitflow.operators.metrics import exact_auc, overall_auc, roc_curve, threshold_sweep
from admitflow.operators.ordering import running_totals
from admitflow.operators.profiling import exact_quantiles


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize(
    "labels,scores,auc",
    [
        ([0, 0, 1, 1], [0.1, 0.2, 0.7, 0.9], 1.0),
        ([0, 0, 1, 1], [0.1, 0.6, 0.6, 0.9], 0.875),
        ([0, 0, 1, 1], [0.5, 0.5, 0.5, 0.5], 0.5),
        ([1, 1], [0.3, 0.4], None),
    ],
)
def test_auc_table(spark, labels, scores, auc):
    df = spark.createDataFrame(list(zip(labels, scores)), "y int, s double")
    assert overall_auc(df, "s", "y").first()["auc"] == auc


def test_auc_empty(spark):
    df = spark.createDataFrame([], "y int, s double")
    assert tuple(overall_auc(df, "s", "y").first()) == (0, 0, None)


def test_auc_matches_brute_force_per_group(spark):
    rng = random.Random(7)
    rows = [(rng.choice("abc"), rng.randint(0, 1), round(rng.random(), 2)) for _ in range(600)]
    rows += [(None, 1, 0.5), (None, 0, 0.5), ("d", 1, 0.2)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    got = {r["g"]: r["auc"] for r in exact_auc(df, "s", "y", ["g"]).collect()}
    for g in set(r[0] for r in rows):
        sub = [r for r in rows if r[0] == g]
        want = brute_auc([r[1] for r in sub], [r[2] for r in sub])
        assert got[g] == pytest.approx(want) if want is not None else got[g] is None


def test_roc_curve_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.choice([0.0, 0.1, 0.25, 0.5, 0.9, 1.0])) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = {r["threshold"]: (r["tp"], r["fp"]) for r in roc_curve(df, "s", "y").collect()}
    for t in set(s for _, s in rows):
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y == 0)
        assert got[t] == (tp, fp)


def test_running_totals_across_many_ranges(spark):
    rows = [(i % 3, float(i), 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, x double, n int")
    out = running_totals(df, "x", ["n"], ["g"], buckets=16).collect()
    for r in out:
        assert r["cum_n"] == sum(1 for g, x, _ in rows if g == r["g"] and x <= r["x"])
        assert r["total_n"] == sum(1 for g, _, _ in rows if g == r["g"])


def test_exact_quantiles_match_definition(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 40)) for _ in range(257)] + [float("nan")]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = exact_quantiles(df, ["v"], (0.25, 0.5, 0.75)).first()
    ordered = sorted(values, key=lambda v: (v != v, v))
    for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        want = next(v for i, v in enumerate(ordered) if i + 1 >= p * len(ordered))
        assert got[key] == want


def test_threshold_sweep_counts(spark):
    rows = [(1, 0.9), (0, 0.4), (1, 0.05), (0, 0.95)]
    df = spark.createDataFrame(rows, "y int, s double")
    out = {r["threshold"]: r for r in threshold_sweep(df, "s", "y", [0.05, 0.5]).collect()}
    assert (out[0.05]["tp"], out[0.05]["fp"], out[0.05]["fn"], out[0.05]["tn"]) == (2, 2, 0, 0)
    assert (out[0.5]["tp"], out[0.5]["fp"], out[0.5]["fn"], out[0.5]["tn"]) == (1, 1, 1, 1)
    assert out[0.5]["accuracy"] == 0.5
