"""Physical-plan shape: narrow stages stay narrow and JVM-side, scans prune."""

from __future__ import annotations

import re
from admitflow.plans import layers

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _narrow(df) -> None:
    plan = _plan(df)
    assert "Exchange" not in plan, plan
    assert not any(node in plan for node in PYTHON_NODES), plan


def _read_schema(df) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", _plan(df))


def test_gold_layer_is_one_narrow_stage(spark, sf001):
    _narrow(layers.gold_rows(spark, sf001))


def test_feature_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    schemas = _read_schema(layers.grade_scale_job(spark, sf001))
    assert schemas == ["dni:bigint,nota_acceso:double"]
    gold = _read_schema(layers.gold_rows(spark, sf001))[0]
    assert "nombre" not in gold and "ano_ingreso" not in gold


def test_filters_reach_the_scan(spark, sf001):
    from pyspark.sql import functions as F

    df = layers.applicants(spark, sf001).filter(F.col("ano_ingreso") == 2024).select("dni")
    assert "PushedFilters: [IsNotNull(ano_ingreso), EqualTo(ano_ingreso,2024)]" in _plan(df)
