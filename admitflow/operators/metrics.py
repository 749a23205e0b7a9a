"""Evaluation of a score against a binary label, computed on Spark.

Exact ROC AUC and the ROC curve use per-score counts and distributed running
totals; threshold tables and confusion counts are conditional counts in a
single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.operators.ordering import running_totals


def score_counts(
    df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (), rows: str | None = None
) -> DataFrame:
    """Positives and negatives per (group, distinct score); `rows` names how many rows each one stands for."""
    n = F.lit(1) if rows is None else F.col(rows)
    return df.groupBy(*group_cols, score).agg(
        F.sum(F.when(F.col(label) == 1, n).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, n).otherwise(0)).alias("neg"),
    )


def exact_auc(
    df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (), rows: str | None = None
) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs where
    the positive scores higher, ties counting one half; null when a class is
    missing. Rows must have a non-null, non-NaN score and a 0/1 label. A column
    `rows` may say how many equal rows each one stands for.

    AUC = sum over scores of pos * (negatives below + neg / 2) / (P * N).
    """
    counts = score_counts(df, score, label, group_cols, rows)
    run = running_totals(counts, score, ["neg"], group_cols)
    pairs = F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg") / F.lit(2.0))
    agg = run.groupBy(*group_cols).agg(
        F.sum(pairs).alias("_wins"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return agg.select(
        *group_cols,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        auc.alias("auc"),
    )


def overall_auc(df: DataFrame, score: str, label: str, rows: str | None = None) -> DataFrame:
    """One row (positives, negatives, auc), also for an empty input."""
    return exact_auc(df, score, label, rows=rows).select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        "auc",
    )


def roc_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """True and false positive counts and rates at every distinct score t,
    counting rows with score >= t as predicted positive."""
    counts = score_counts(df, score, label)
    run = running_totals(counts, score, ["pos", "neg"])
    tp = F.col("total_pos") - F.col("cum_pos") + F.col("pos")
    fp = F.col("total_neg") - F.col("cum_neg") + F.col("neg")
    return run.select(
        F.col(score).alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        F.try_divide(tp.cast("double"), F.col("total_pos")).alias("tpr"),
        F.try_divide(fp.cast("double"), F.col("total_neg")).alias("fpr"),
    )


def _confusion_aggs(score: Column, label: Column, t: float, tag: str) -> list[Column]:
    predicted = score >= F.lit(t)
    return [
        F.count_if(predicted & (label == 1)).alias(f"tp{tag}"),
        F.count_if(predicted & (label == 0)).alias(f"fp{tag}"),
        F.count_if(~predicted & (label == 1)).alias(f"fn{tag}"),
        F.count_if(~predicted & (label == 0)).alias(f"tn{tag}"),
    ]


def threshold_sweep(df: DataFrame, score: str, label: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and accuracy at each threshold, all in one pass."""
    s, y = F.col(score), F.col(label)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, t in enumerate(thresholds):
        aggs += _confusion_aggs(s, y, t, str(i))
    rows = [
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tp{i}").alias("tp"),
            F.col(f"fp{i}").alias("fp"),
            F.col(f"fn{i}").alias("fn"),
            F.col(f"tn{i}").alias("tn"),
            F.try_divide((F.col(f"tp{i}") + F.col(f"tn{i}")).cast("double"), F.col("_n")).alias(
                "accuracy"
            ),
        )
        for i, t in enumerate(thresholds)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def classification_metrics(df: DataFrame, predicted: str, label: str) -> DataFrame:
    """Per class 0 and 1: tp, fp, fn, tn, precision, recall and F1."""
    p, y = F.col(predicted), F.col(label)
    aggs = []
    for c in (0, 1):
        aggs += [
            F.count_if((y == c) & (p == c)).alias(f"tp{c}"),
            F.count_if((y != c) & (p == c)).alias(f"fp{c}"),
            F.count_if((y == c) & (p != c)).alias(f"fn{c}"),
            F.count_if((y != c) & (p != c)).alias(f"tn{c}"),
        ]
    rows = []
    for c in (0, 1):
        tp, fp, fn, tn = (F.col(f"{k}{c}") for k in ("tp", "fp", "fn", "tn"))
        rows.append(
            F.struct(
                F.lit(c).alias("class"),
                tp.alias("tp"),
                fp.alias("fp"),
                fn.alias("fn"),
                tn.alias("tn"),
                F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
                F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
                F.try_divide((2 * tp).cast("double"), 2 * tp + fp + fn).alias("f1"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def calibration_bins(df: DataFrame, probability: str, label: str, bins: int = 10) -> DataFrame:
    """Per probability bin [k/bins, (k+1)/bins) (p = 1 in the last bin): rows,
    mean predicted probability and observed success rate."""
    p = F.col(probability)
    b = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_p"),
        F.avg(F.col(label).cast("double")).alias("success_rate"),
    )
