"""Keeping the admissions model up to date: refits with new records, and backtests."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.operators import metrics, training
from admitflow.operators.layout import spread
from admitflow.operators.summaries import distinct_values
from admitflow.plans.layers import applicants
from admitflow.plans.modeling import held_out_auc, labelled_split, saved_release, side_sizes, split_counts, split_rows
from admitflow.presets import BRONZE_COLUMNS, DEFAULT_FOREST, DEFAULT_POLICY, ENTRY_YEAR, LABEL, PROGRAMME, ForestParams
from admitflow.sources import landing
from admitflow.sources.models import load_release, release_model
from admitflow.sources.tables import read_table
from admitflow.workspace import job_folder, written

RATE_COLUMNS = ("es_extranjero", "es_murcia", "es_online")


def landed_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed records of the landing log, with their source position."""
    lines = training.with_source_position(read_table(spark, data_dir, "applicant_lines"))
    return landing.good_rows(landing.parse_landing_lines(spread(lines)), origin=training.SOURCE_POSITION)


def model_refresh_job(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Fit a candidate with the newly landed records too, and release the better model.

    The current model is loaded as it was saved. Both models score the same held-out rows
    of both tables, none of which either was fitted on. The candidate is released if its
    AUC is at least the current one's (or if there is none to compare). Releases go to a
    folder of their own; the training job's model stays as it is.
    """
    current, facts = load_release(spark, saved_release(spark, data_dir))
    known = applicants(spark, data_dir)
    landed = written(landed_applicants(spark, data_dir), "landed-applicants")
    split = split_rows(spark, data_dir, params).unionByName(labelled_split(landed, params))
    counted = split_counts(split, params)
    train, distinct = (df.filter("split = 'train'").drop("split") for df in (split, counted))
    candidate = training.fit_forest(train, params, counted=distinct)

    rows = side_sizes(counted)
    compared = {"current": (current, facts["train_rows"]), "candidate": (candidate, rows.get("train", 0))}
    auc = {name: held_out_auc(model, counted, params) for name, (model, _) in compared.items()}
    better = "current" if None not in auc.values() and auc["candidate"] < auc["current"] else "candidate"

    names = [name for name, _ in BRONZE_COLUMNS]
    listed = distinct_values(known.select(names).unionByName(landed.select(names)), PROGRAMME)
    model, train_rows = compared[better]
    tables = {"programmes": listed, "importances": training.importances(model, params)}
    release_model(spark, model, job_folder(spark, data_dir, "refreshed-model"), tables, train_rows, rows.get("test", 0), auc[better])
    result = [(name, n, rows.get("test", 0), auc[name], name == better) for name, (_, n) in compared.items()]
    return spark.createDataFrame(result, "model string, train_rows bigint, test_rows bigint, auc double, released boolean")


def cohort_backtest_job(spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Per entry year, how well a forest fitted on all earlier years ranks its applicants.

    The usable rows are stored once in a folder for each year, and every fit and test
    reads only its own years. Each year costs one fit.
    """
    usable = split_rows(spark, data_dir, params).drop("split").filter(F.col(ENTRY_YEAR).isNotNull())
    rows = written(usable, "backtest-years", partition_by=(ENTRY_YEAR,))
    counts = sorted((r[ENTRY_YEAR], r["count"]) for r in rows.groupBy(ENTRY_YEAR).count().collect())
    sizes, scored, earlier = [], [], 0
    for year, count in counts:
        if earlier:
            model = training.fit_forest(rows.filter(F.col(ENTRY_YEAR) < year), params)
            test = rows.filter(F.col(ENTRY_YEAR) == year)
            scored.append(training.class1_probability(model, test, out="p", params=params).select(ENTRY_YEAR, LABEL, "p"))
            sizes.append((year, earlier, count))
        earlier += count
    columns = f"{ENTRY_YEAR} int, train_rows bigint, test_rows bigint"
    if not sizes:
        return spark.createDataFrame([], f"{columns}, auc double")
    auc = metrics.exact_auc(reduce(DataFrame.union, scored), "p", LABEL, group_cols=[ENTRY_YEAR])
    return spark.createDataFrame(sizes, columns).join(auc.select(ENTRY_YEAR, "auc"), ENTRY_YEAR, "left")


def decision_parity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions and errors of the saved model for international, local and online applicants.

    Counts the held-out rows by each flag's value: how many succeeded, how many would be
    admitted, and the shares of successes missed and of others wrongly admitted. Equal
    rows are scored once.
    """
    model, _ = load_release(spark, saved_release(spark, data_dir))
    test = training.row_counts(split_rows(spark, data_dir).filter("split = 'test'"))
    scored = training.class1_probability(model, test, out="p")
    success, admitted = F.col(LABEL) == 1, F.col("p") >= DEFAULT_POLICY.threshold
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(c).cast("int").alias("value")) for c in RATE_COLUMNS])
    flags = scored.select("_rows", success.alias("success"), admitted.alias("admitted"), F.inline(values))

    def rows_with(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    counts = flags.groupBy("attribute", "value").agg(
        F.sum("_rows").alias("rows"),
        rows_with(F.col("success")).alias("successes"),
        rows_with(F.col("admitted")).alias("admitted"),
        rows_with(F.col("success") & ~F.col("admitted")).alias("_missed"),
        rows_with(~F.col("success") & F.col("admitted")).alias("_wrong"),
    )
    return counts.select(
        "attribute",
        "value",
        "rows",
        "successes",
        "admitted",
        (F.col("admitted") / F.col("rows")).alias("admitted_share"),
        F.try_divide(F.col("_missed"), F.col("successes")).alias("missed_share"),
        F.try_divide(F.col("_wrong"), F.col("rows") - F.col("successes")).alias("wrong_share"),
    )
