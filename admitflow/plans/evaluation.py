"""Evaluation jobs for a score against the academic-success label.

They run on a stand-in score derived from the grade, greatest(normalized
grade, 0), over labelled rows with a usable grade, so the evaluation
operators can be checked without a fitted model; the same operators take the
forest's probability in the training job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.features import grade_scale, is_present
from admitflow.operators import metrics
from admitflow.plans.layers import applicants
from admitflow.presets import LABEL, PROGRAMME


def grade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with a usable grade and the stand-in score `s`."""
    raw = applicants(spark, data_dir)
    s = F.greatest(grade_scale(F.col("nota_acceso")), F.lit(0.0))
    return raw.filter(F.col(LABEL).isNotNull() & is_present(F.col("nota_acceso"))).select(
        PROGRAMME, LABEL, s.alias("s")
    )


_SCORED_SQL = """
SELECT programa_elegido, exito_academico,
       greatest((nota_acceso - 5) / 5.0::DOUBLE, 0.0) AS s
FROM applicants
WHERE exito_academico IS NOT NULL AND nota_acceso IS NOT NULL AND NOT isnan(nota_acceso)
"""

# Reference SQL: exact AUC of the stand-in score (ties count half).
GRADE_SCORE_AUC_SQL = f"""
WITH t AS ({_SCORED_SQL}),
c AS (SELECT s, count(*) FILTER (WHERE exito_academico = 1) AS pos,
             count(*) FILTER (WHERE exito_academico = 0) AS neg FROM t GROUP BY s),
r AS (SELECT s, pos, neg, sum(neg) OVER (ORDER BY s ROWS UNBOUNDED PRECEDING) AS cum FROM c)
SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (cum - neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM r
"""

# Reference SQL: exact AUC of the stand-in score per programme.
GRADE_SCORE_AUC_BY_PROGRAMME_SQL = f"""
WITH t AS ({_SCORED_SQL}),
c AS (SELECT programa_elegido, s, count(*) FILTER (WHERE exito_academico = 1) AS pos,
             count(*) FILTER (WHERE exito_academico = 0) AS neg FROM t GROUP BY programa_elegido, s),
r AS (SELECT programa_elegido, s, pos, neg,
             sum(neg) OVER (PARTITION BY programa_elegido ORDER BY s ROWS UNBOUNDED PRECEDING) AS cum FROM c)
SELECT programa_elegido, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (cum - neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM r GROUP BY programa_elegido
"""

# Reference SQL: ROC points of the stand-in score at each distinct value.
GRADE_SCORE_ROC_SQL = f"""
WITH t AS ({_SCORED_SQL}),
c AS (SELECT s, count(*) FILTER (WHERE exito_academico = 1) AS pos,
             count(*) FILTER (WHERE exito_academico = 0) AS neg FROM t GROUP BY s),
r AS (SELECT s, sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM c)
SELECT s AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p > 0 THEN CAST(tp AS DOUBLE) / p END AS tpr,
       CASE WHEN n > 0 THEN CAST(fp AS DOUBLE) / n END AS fpr
FROM r
"""

# Reference SQL: confusion counts of the stand-in score at k / 20.
GRADE_SCORE_THRESHOLDS_SQL = f"""
WITH t AS ({_SCORED_SQL}), k AS (SELECT CAST(i AS DOUBLE) / 20 AS threshold FROM range(1, 20) r(i))
SELECT threshold,
  CAST(count(*) FILTER (WHERE s >= threshold AND exito_academico = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE s >= threshold AND exito_academico = 0) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE s < threshold AND exito_academico = 1) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE s < threshold AND exito_academico = 0) AS BIGINT) AS tn,
  CASE WHEN count(s) = 0 THEN NULL ELSE
    CAST(count(*) FILTER (WHERE (s >= threshold) = (exito_academico = 1)) AS DOUBLE) / count(s) END AS accuracy
FROM k LEFT JOIN t ON true GROUP BY threshold ORDER BY threshold
"""

# Reference SQL: per-class confusion counts of the stand-in score at 0.5.
GRADE_SCORE_CLASSES_SQL = f"""
WITH t AS (SELECT exito_academico AS y, CASE WHEN s >= 0.5 THEN 1 ELSE 0 END AS p FROM ({_SCORED_SQL})),
k AS (SELECT * FROM (VALUES (0), (1)) v(c)),
m AS (SELECT c,
  count(*) FILTER (WHERE y = c AND p = c) AS tp, count(*) FILTER (WHERE y <> c AND p = c) AS fp,
  count(*) FILTER (WHERE y = c AND p <> c) AS fn, count(*) FILTER (WHERE y <> c AND p <> c) AS tn
  FROM k LEFT JOIN t ON true GROUP BY c)
SELECT CAST(c AS INTEGER) AS class, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
  CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1
FROM m ORDER BY c
"""

THRESHOLDS = tuple(k / 20 for k in range(1, 20))


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.overall_auc(grade_scores(spark, data_dir), "s", LABEL)


def auc_by_programme_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.exact_auc(grade_scores(spark, data_dir), "s", LABEL, group_cols=[PROGRAMME])


def roc_curve_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(grade_scores(spark, data_dir), "s", LABEL)


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(grade_scores(spark, data_dir), "s", LABEL, THRESHOLDS)


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = grade_scores(spark, data_dir).withColumn(
        "predicted", (F.col("s") >= F.lit(0.5)).cast("int")
    )
    return metrics.classification_metrics(scored, "predicted", LABEL)
