"""Released models: a fitted model with its tables, made current in one step.

Every release goes to a new folder. Its facts (rows it was fitted on, its AUC) are
written last and make it current, so a save that stops before leaves the old model in
use, and no reader ever sees half a model. Old releases stay until an operator of the
store removes them.
"""

from __future__ import annotations

import posixpath
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from admitflow.workspace import folder_names, path_exists

FACTS = "facts"
FACT_COLUMNS = "train_rows bigint, test_rows bigint, auc double"


def release_model(
    spark: SparkSession,
    model: PipelineModel,
    folder: str,
    tables: dict[str, DataFrame],
    train_rows: int,
    test_rows: int,
    auc: float | None,
) -> str:
    """Save a model with tables that belong to it and make it the current one."""
    path = posixpath.join(folder, f"v{time.time_ns():020d}")
    model.write().save(posixpath.join(path, "model"))
    for name, table in tables.items():
        table.write.parquet(posixpath.join(path, name))
    facts = spark.createDataFrame([(train_rows, test_rows, auc)], FACT_COLUMNS)
    facts.coalesce(1).write.parquet(posixpath.join(path, FACTS))
    return path


def current_release(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest complete release, if there is one."""
    for version in sorted(folder_names(spark, folder), reverse=True):
        path = posixpath.join(folder, version)
        if path_exists(spark, posixpath.join(path, FACTS, "_SUCCESS")):
            return path
    return None


def load_release(spark: SparkSession, path: str) -> tuple[PipelineModel, Row]:
    """A released model and its facts."""
    facts = spark.read.schema(FACT_COLUMNS).parquet(posixpath.join(path, FACTS)).first()
    return PipelineModel.load(posixpath.join(path, "model")), facts
