"""Forest training and scoring properties on the sf0.01 applicants."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from admitflow.functions.features import silver_features
from admitflow.operators import metrics, training
from admitflow.plans import modeling
from admitflow.plans.layers import gold_rows


@pytest.fixture(scope="module")
def model(spark, sf001):
    return modeling.fitted_model(spark, sf001)


def test_forest_shape(spark, model):
    trees = training.tree_summary(model).collect()
    assert len(trees) == 100
    assert all(0 <= t["depth"] <= 5 and t["nodes"] <= 63 for t in trees)


def test_importances(spark, model):
    rows = training.importances(model).collect()
    assert len(rows) == 9
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in rows)
    assert rows[0]["feature"] == "nota_normalizada" and rows[0]["rank"] == 1


def test_held_out_auc(spark, sf001, model):
    test = modeling.split_rows(spark, sf001).filter(F.col("split") == "test")
    scored = training.class1_probability(model, test, out="p")
    row = metrics.overall_auc(scored, "p", "exito_academico").first()
    assert row["auc"] >= 0.85
    bounds = scored.agg(F.min("p"), F.max("p")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_split_is_stable_and_sized(spark, sf001):
    split = modeling.split_rows(spark, sf001)
    again = modeling.split_rows(spark, sf001).repartition(13)
    cols = [c for c in split.columns]
    a = sorted((tuple(r) for r in split.select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in again.select(*cols).collect()), key=repr)
    assert a == b
    share = split.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert 0.19 <= share <= 0.21
    values = [c for c in cols if c != "split" and not c.startswith("_source")]
    sides = split.groupBy(*values).agg(F.countDistinct("split").alias("n"))
    assert sides.filter(F.col("n") > 1).count() == 0


def test_refit_is_identical(spark, sf001, model):
    train = modeling.split_rows(spark, sf001).filter(F.col("split") == "train").drop("split")
    refit = training.fit_forest(train.repartition(5))
    # The first line names the model's uid; the trees follow.
    trees = training.forest_of(refit).toDebugString.split("\n", 1)[1]
    assert trees == training.forest_of(model).toDebugString.split("\n", 1)[1]


def test_roundtrip_scores_equal(spark, sf001):
    rows = modeling.model_roundtrip_job(spark, sf001)
    assert rows.filter(F.col("probability_saved") != F.col("probability_loaded")).count() == 0
    complete = gold_rows(spark, sf001).filter(training.complete_features(training.DEFAULT_FOREST.features))
    assert rows.count() == complete.count()


def test_single_class_scores_zero(spark):
    rows = [(0.5, 20.0, 1.0, 1, 0, 0, 1, 0, 0, 0) for _ in range(20)]
    df = spark.createDataFrame(
        rows,
        "nota_normalizada double, edad double, creditos_ratio double, rama_ciencias int, "
        "rama_sociales int, rama_ingenieria int, es_murcia int, es_extranjero int, es_online int, "
        "exito_academico int",
    )
    fitted = training.fit_forest(df)
    assert {r["probability"] for r in training.class1_probability(fitted, df).collect()} == {0.0}


def test_layout_spreads_identical_copies(spark, sf001):
    rows = training.with_source_position(spark.read.parquet(sf001 + "/applicants.parquet"))
    gold = silver_features(rows).filter(F.col("edad").isNotNull())
    # A third of the rows are one repeated row (made up for the test), with distinct positions.
    one = gold.limit(1).collect()[0].asDict()
    n = 3000
    made_up = spark.createDataFrame(
        [dict(one, _source_row=i) for i in range(n)], schema=gold.schema
    ).unionByName(gold.limit(2 * n))
    sizes = (
        training.training_layout(made_up.fillna(0), partitions=8)
        .groupBy(F.spark_partition_id().alias("p"))
        .count()
        .collect()
    )
    assert max(r["count"] for r in sizes) < 2 * (3 * n) / 8


def test_calibration_law(spark, sf001):
    bins = modeling.calibration_bins_job(spark, sf001).collect()
    test_rows = modeling.split_rows(spark, sf001).filter(F.col("split") == "test").count()
    assert sum(b["rows"] for b in bins) == test_rows
    gap = sum(b["rows"] * abs(b["mean_p"] - b["success_rate"]) for b in bins) / test_rows
    assert gap < 0.1
    assert all(0 <= b["bin"] <= 9 for b in bins)


def test_training_summary(spark, sf001):
    row = modeling.train_admission_model_job(spark, sf001).first()
    assert (row["trees"], row["max_depth"]) == (100, 5)
    assert 0.19 <= row["test_rows"] / (row["train_rows"] + row["test_rows"]) <= 0.21
    assert row["auc"] >= 0.85


def test_programme_calibration_covers_test_side(spark, sf001):
    rows = modeling.programme_calibration_job(spark, sf001).collect()
    test_rows = modeling.split_rows(spark, sf001).filter(F.col("split") == "test").count()
    assert sum(r["rows"] for r in rows) == test_rows
    assert all(0.0 <= r["mean_p"] <= 1.0 for r in rows)
    assert all(r["gap"] == pytest.approx(r["mean_p"] - r["success_rate"]) for r in rows)


def test_auc_by_entry_year_matches_pair_counting(spark, sf001, model):
    got = {r["ano_ingreso"]: r for r in modeling.auc_by_entry_year_job(spark, sf001).collect()}
    test = modeling.split_rows(spark, sf001).filter(F.col("split") == "test")
    rows = training.class1_probability(model, test, out="p").select(
        "ano_ingreso", "exito_academico", "p"
    ).collect()
    for year in {r[0] for r in rows}:
        pos = [r[2] for r in rows if r[0] == year and r[1] == 1]
        neg = [r[2] for r in rows if r[0] == year and r[1] == 0]
        assert (got[year]["positives"], got[year]["negatives"]) == (len(pos), len(neg))
        if pos and neg:
            wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
            assert got[year]["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
        else:
            assert got[year]["auc"] is None


def test_large_tables_are_drawn_in_bundles(spark, sf001):
    split = modeling.split_rows(spark, sf001).persist()
    train, test = (split.filter(F.col("split") == side).drop("split") for side in ("train", "test"))
    small = replace(training.DEFAULT_FOREST, num_trees=20, most_draws=4000)
    fitted = training.fit_forest(train, small)
    assert training.forest_of(fitted).toDebugString.split("\n", 1)[1] == (
        training.forest_of(training.fit_forest(train.repartition(5), small)).toDebugString.split("\n", 1)[1]
    )
    whole = training.fit_forest(train, replace(small, most_draws=10**9))
    auc = [
        metrics.overall_auc(training.class1_probability(m, test, out="p"), "p", "exito_academico").first()["auc"]
        for m in (fitted, whole)
    ]
    assert auc[0] == pytest.approx(auc[1], abs=0.01)
    split.unpersist()


def test_bundles_hold_every_row(spark, sf001):
    train = training.numeric_features(modeling.split_rows(spark, sf001))
    features = training.DEFAULT_FOREST.features
    counted = train.groupBy(*features, "exito_academico").agg(F.count(F.lit(1)).alias("_rows")).persist()
    # Thousands of equal rows, made up for the test by raising the counts.
    counted = counted.withColumn("_rows", F.col("_rows") * 1000)
    bundles = training.bundled_rows(counted, training.feature_bins(counted), 500).persist()
    held = bundles.groupBy("_label").agg(F.sum("_weight").alias("rows"), F.max("_weight").alias("most")).collect()
    wanted = {r[0]: r[1] for r in counted.groupBy("exito_academico").agg(F.sum("_rows")).collect()}
    assert {r["_label"]: round(r["rows"]) for r in held} == wanted
    assert max(r["most"] for r in held) <= 500
    assert all(bundles.select(c).distinct().count() <= training.BINS for c in features)


def test_rows_of_one_cell_are_scored_once(spark, sf001, monkeypatch):
    split = modeling.split_rows(spark, sf001)
    fitted = training.fit_forest(split, replace(training.DEFAULT_FOREST, num_trees=20, most_draws=4000))
    scored, real = [], training.forest_scores

    def scores(model, rows, *names):
        scored.append(rows)
        return real(model, rows, *names)

    monkeypatch.setattr(training, "forest_scores", scores)
    rows = split.unionByName(split)
    by_cell = training.class1_probability(fitted, rows, out="p")
    monkeypatch.setattr(training, "MOST_CELLS", 0)
    by_row = training.class1_probability(fitted, rows, out="p")
    assert by_cell.exceptAll(by_row).isEmpty() and by_row.exceptAll(by_cell).isEmpty()
    cells, every = (df.count() for df in scored)
    assert every == rows.count() and cells <= every / 2


def test_bins_are_those_of_the_transformer_without_its_calls(spark):
    splits = [-math.inf, -0.5, 0.0, 0.25, 3.0, math.inf]
    bins = Bucketizer(inputCols=["x"], outputCols=["bin"], splitsArray=[splits])
    rows = spark.createDataFrame([(x / 8,) for x in range(-16, 40)], "x double")
    found = training.with_bins(rows, bins)
    assert found.collect() == bins.transform(rows).collect()
    assert "bucketizer" not in found._jdf.queryExecution().toString()
    missing = spark.createDataFrame([(None,), (math.nan,)], "x double")
    assert [r["bin"] for r in training.with_bins(missing, bins).collect()] == [None, None]


def test_auc_of_counted_rows_is_that_of_all_rows(spark, sf001, model):
    split = modeling.split_rows(spark, sf001)
    split = split.unionByName(split)
    counted = modeling.split_counts(split)
    assert modeling.side_sizes(counted) == {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counted.count() <= split.count() / 2
    scored = training.class1_probability(model, split.filter("split = 'test'"), out="p")
    assert modeling.held_out_auc(model, counted) == metrics.overall_auc(scored, "p", "exito_academico").first()["auc"]
