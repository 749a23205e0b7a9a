"""Model releases that stop halfway, refits with new records, and yearly backtests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitflow.operators import training
from admitflow.plans import modeling, refresh
from admitflow.sources.models import current_release, load_release, release_model


def test_an_interrupted_release_leaves_the_old_model(spark, sf0001, tmp_path):
    model, folder = modeling.fitted_model(spark, sf0001), str(tmp_path / "models")
    assert current_release(spark, folder) is None
    broken = {"programmes": spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))}
    with pytest.raises(Exception, match="stopped"):
        release_model(spark, model, folder, broken, 1, 1, 0.5)
    assert current_release(spark, folder) is None
    first = release_model(spark, model, folder, {}, 10, 3, 0.75)
    with pytest.raises(Exception, match="stopped"):
        release_model(spark, model, folder, broken, 1, 1, 0.5)
    assert current_release(spark, folder) == first
    loaded, facts = load_release(spark, first)
    assert (facts.train_rows, facts.test_rows, facts.auc) == (10, 3, 0.75)
    assert training.forest_of(loaded).toDebugString == training.forest_of(model).toDebugString


def test_refresh_compares_on_the_same_rows(spark, sf001):
    before = modeling.saved_release(spark, sf001)
    rows = {r.model: r for r in refresh.model_refresh_job(spark, sf001).collect()}
    current, candidate = rows["current"], rows["candidate"]
    usable = modeling.labelled_split(
        refresh.landed_applicants(spark, sf001)
    ).count() + modeling.split_rows(spark, sf001).count()
    assert current.test_rows == candidate.test_rows
    assert candidate.train_rows + candidate.test_rows == usable
    assert current.train_rows < candidate.train_rows and min(current.auc, candidate.auc) >= 0.85
    assert candidate.released == (candidate.auc >= current.auc) != current.released
    assert modeling.saved_release(spark, sf001) == before


def test_backtest_never_trains_on_the_tested_year(spark, sf001, monkeypatch):
    years, real = [], training.fit_forest

    def fit(train, params):
        years.append({r[0] for r in train.select("ano_ingreso").distinct().collect()})
        return real(train, params)

    monkeypatch.setattr(training, "fit_forest", fit)
    rows = sorted(refresh.cohort_backtest_job(spark, sf001).collect())
    assert len(rows) == len(years) > 3
    for row, trained in zip(rows, years):
        assert max(trained) < row.ano_ingreso and 0.7 < row.auc < 1
    assert [r.train_rows + r.test_rows for r in rows[:-1]] == [r.train_rows for r in rows[1:]]


def test_parity_totals(spark, sf001):
    rows = refresh.decision_parity_job(spark, sf001).collect()
    tested = modeling.split_rows(spark, sf001).filter("split = 'test'").count()
    for column in refresh.RATE_COLUMNS:
        own = [r for r in rows if r.attribute == column]
        assert sum(r.rows for r in own) == tested
    assert all(0 <= r.missed_share <= 1 and 0 <= r.wrong_share <= 1 for r in rows)


def test_parity_scores_equal_rows_once(spark, sf001, monkeypatch):
    scored, real = [], refresh.training.class1_probability

    def probability(model, rows, **names):
        scored.append(rows)
        return real(model, rows, **names)

    once = refresh.split_rows(spark, sf001)
    refresh.saved_release(spark, sf001)
    monkeypatch.setattr(refresh.training, "class1_probability", probability)
    monkeypatch.setattr(refresh, "split_rows", lambda *_: once.unionByName(once))
    found = refresh.decision_parity_job(spark, sf001).collect()
    test_rows = once.filter("split = 'test'").count()
    assert sum(r["rows"] for r in found if r["attribute"] == "es_online") == 2 * test_rows
    assert scored[0].count() <= test_rows
