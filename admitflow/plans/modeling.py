"""Training, evaluation and scoring jobs for the admissions forest.

The training job fits on the train side of a value-hashed 80/20 split,
reports held-out exact AUC, and stores the model (assembler plus forest, so
the feature order travels with it), the programme list and the importance
table under the shared folder. Scoring jobs load that saved model.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators import metrics, training
from admitflow.operators.layout import spread, zoned_timestamps
from admitflow.operators.requests import split_valid, weekly_scores
from admitflow.operators.scoring import score_table
from admitflow.operators.summaries import distinct_values
from admitflow.functions.features import silver_features
from admitflow.plans.layers import applicants, gold_rows
from admitflow.plans.requests import score_requests
from admitflow.presets import DEFAULT_FOREST, DEFAULT_SPEC, ENTRY_YEAR, LABEL, PROGRAMME, ForestParams
from admitflow.sources.models import current_release, load_release, release_model
from admitflow.workspace import job_folder, written

log = logging.getLogger(__name__)

_FITTED: dict[tuple[str, str, ForestParams], PipelineModel] = {}


def model_folder(spark: SparkSession, data_dir: str) -> str:
    return job_folder(spark, data_dir, "model")


def split_rows(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Labelled, complete gold rows with their 'train' / 'test' side.

    The side depends on the gold values only; each row also carries its
    entry year (for per-cohort evaluation) and its source position, which the
    fit uses to spread identical copies.
    """
    return labelled_split(training.with_source_position(applicants(spark, data_dir)), params)


def labelled_split(bronze: DataFrame, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """The rows of `split_rows`, from bronze rows with their source position."""
    gold = silver_features(bronze).select(
        *DEFAULT_SPEC.gold_ids, *DEFAULT_SPEC.features, ENTRY_YEAR, *training.SOURCE_POSITION
    )
    rows = training.training_rows(spread(gold), params)
    side = training.split_side([*DEFAULT_SPEC.gold_ids, *DEFAULT_SPEC.features], params)
    return rows.withColumn("split", side)


def split_counts(split: DataFrame, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """The distinct rows of both sides and how many `_rows` each stands for, stored.

    A fit of a large table, the AUC and the sizes of the sides need no more, so the table
    itself is neither cached nor written again.
    """
    return written(training.row_counts(split, params, beside=("split",)), "split-counts")


def side_sizes(counted: DataFrame) -> dict[str, int]:
    """How many rows each side of the `split_counts` has."""
    return {r["split"]: r["rows"] for r in counted.groupBy("split").agg(F.sum("_rows").alias("rows")).collect()}


def held_out_auc(model: PipelineModel, counted: DataFrame, params: ForestParams = DEFAULT_FOREST) -> float | None:
    """The model's exact AUC over the test side of the `split_counts`."""
    scored = training.class1_probability(model, counted.filter("split = 'test'"), out="p", params=params)
    return metrics.overall_auc(scored, "p", params.label, rows="_rows").first()["auc"]


def fitted_model(
    spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST, counted: DataFrame | None = None
) -> PipelineModel:
    """The forest fitted on the train side (fitted once per session and data).

    Callers that have the `split_counts` can give them as `counted`.
    """
    key = (spark.sparkContext.applicationId, data_dir, params)
    if key not in _FITTED:
        train = split_rows(spark, data_dir, params).filter(F.col("split") == "train")
        known = None if counted is None else counted.filter("split = 'train'").drop("split")
        _FITTED[key] = training.fit_forest(train.drop("split"), params, counted=known)
    return _FITTED[key]


def saved_release(spark: SparkSession, data_dir: str) -> str:
    """The folder of the training job's current model, training it first when absent."""
    folder = posixpath.join(model_folder(spark, data_dir), "releases")
    if current_release(spark, folder) is None:
        train_admission_model_job(spark, data_dir)
    return current_release(spark, folder)


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The current model of the training job, training it first when absent."""
    return load_release(spark, saved_release(spark, data_dir))[0]


def programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct programmes of the whole gold table."""
    return distinct_values(gold_rows(spark, data_dir), PROGRAMME)


def train_admission_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: split, fit, held-out AUC, importances, release."""
    params = DEFAULT_FOREST
    counted = split_counts(split_rows(spark, data_dir, params), params)
    model = fitted_model(spark, data_dir, params, counted)
    auc, sides = held_out_auc(model, counted, params), side_sizes(counted)
    log.warning("held-out AUC: %s", "n/a" if auc is None else f"{auc:.3f}")
    print(f"AUC: {'n/a' if auc is None else format(auc, '.3f')}")
    tables = {"programmes": programmes(spark, data_dir), "importances": training.importances(model, params)}
    train_rows, test_rows = sides.get("train", 0), sides.get("test", 0)
    release_model(spark, model, posixpath.join(model_folder(spark, data_dir), "releases"), tables, train_rows, test_rows, auc)
    summary = [(train_rows, test_rows, params.num_trees, params.max_depth, auc)]
    return spark.createDataFrame(summary, "train_rows bigint, test_rows bigint, trees int, max_depth int, auc double")


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows as (dni, label, features); incomplete rows are counted."""
    complete, incomplete = training.assemble_features(gold_rows(spark, data_dir))
    log.warning("rows set aside for missing features: %d", incomplete.count())
    return complete


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("dni", LABEL, "split")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.tree_summary(fitted_model(spark, data_dir))


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.importances(fitted_model(spark, data_dir))


def score_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability of every gold row with complete features."""
    model = fitted_model(spark, data_dir)
    gold = spread(gold_rows(spark, data_dir))
    complete = gold.filter(training.complete_features(DEFAULT_FOREST.features))
    return training.class1_probability(model, complete).select("dni", LABEL, "probability")


def calibration_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calibration of the forest per probability decile."""
    model = fitted_model(spark, data_dir)
    test = split_rows(spark, data_dir).filter(F.col("split") == "test")
    scored = training.class1_probability(model, test, out="p")
    return metrics.calibration_bins(scored, "p", LABEL)


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model and programme list, load it back, score with both."""
    folder = job_folder(spark, data_dir, "roundtrip")
    model = fitted_model(spark, data_dir)
    path = release_model(spark, model, folder, {"programmes": programmes(spark, data_dir)}, 0, 0, None)
    loaded, _ = load_release(spark, path)
    gold = gold_rows(spark, data_dir)
    complete = gold.filter(training.complete_features(DEFAULT_FOREST.features))
    once = training.class1_probability(model, complete, out="probability_saved")
    both = training.class1_probability(loaded, once, out="probability_loaded")
    return both.select("dni", "probability_saved", "probability_loaded")


def distinct_programmes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct programmes over all gold rows, stored beside the model."""
    path = posixpath.join(model_folder(spark, data_dir), "programmes")
    programmes(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _store_rejected(rejected: DataFrame, spark: SparkSession, data_dir: str, name: str) -> None:
    rejected.write.mode("overwrite").parquet(job_folder(spark, data_dir, "rejected", name))


def score_applicants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid gold row with the saved model beside its true label."""
    model = saved_model(spark, data_dir)
    scored, rejected = score_table(model, spread(gold_rows(spark, data_dir)), keep=["dni", LABEL])
    _store_rejected(rejected, spark, data_dir, "applicants")
    return scored


def predict_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score all requests with the saved model; rejected rows go aside."""
    model = saved_model(spark, data_dir)
    scored, rejected = score_table(
        model, spread(score_requests(spark, data_dir)), keep=["request_id", "received_at"]
    )
    _store_rejected(rejected, spark, data_dir, "requests")
    return zoned_timestamps(scored)


def score_shift_by_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distribution of the saved model's scores over all valid requests, to see drift."""
    model = saved_model(spark, data_dir)
    valid, _ = split_valid(spread(score_requests(spark, data_dir)))
    return weekly_scores(training.class1_probability(model, valid, out="p"), "p")


def programme_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out calibration per programme: rows, mean predicted probability,
    observed success rate and their gap, to spot programmes where the
    forest's probabilities run high or low."""
    model = fitted_model(spark, data_dir)
    test = split_rows(spark, data_dir).filter(F.col("split") == "test")
    scored = training.class1_probability(model, test, out="p")
    return (
        scored.groupBy(PROGRAMME)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("p").alias("mean_p"),
            F.avg(F.col(LABEL).cast("double")).alias("success_rate"),
        )
        .withColumn("gap", F.col("mean_p") - F.col("success_rate"))
    )


def auc_by_entry_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out exact AUC of the forest per entry year, to see whether older
    cohorts rank differently from recent ones."""
    model = fitted_model(spark, data_dir)
    test = split_rows(spark, data_dir).filter(F.col("split") == "test")
    scored = training.class1_probability(model, test, out="p")
    return metrics.exact_auc(scored, "p", LABEL, group_cols=[ENTRY_YEAR])
