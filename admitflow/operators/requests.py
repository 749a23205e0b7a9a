"""Operators over scoring requests: validation, de-duplication, decisions, drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.contract import field_fails, is_valid, violations
from admitflow.functions.decisions import confidence_band, decision_label
from admitflow.functions.features import is_finite
from admitflow.operators.ordering import running_totals
from admitflow.presets import DEFAULT_CONTRACT, DEFAULT_POLICY, DecisionPolicy, ScoringContract


def validate(df: DataFrame, contract: ScoringContract = DEFAULT_CONTRACT) -> DataFrame:
    """Append `violations` (failing fields in model order) and `valid`."""
    return df.withColumn("violations", violations(contract)).withColumn(
        "valid", F.size("violations") == 0
    )


def split_valid(
    df: DataFrame, contract: ScoringContract = DEFAULT_CONTRACT
) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with `violations`); together they are the input."""
    checked = validate(df, contract)
    return (
        checked.filter(F.col("valid")).drop("violations", "valid"),
        checked.filter(~F.col("valid")).drop("valid"),
    )


def rejected_reason_counts(df: DataFrame, contract: ScoringContract = DEFAULT_CONTRACT) -> DataFrame:
    """Per feature, rows failing it and rows where it is null or NaN (one pass)."""
    aggs, rows = [], []
    for i, name in enumerate(contract.features):
        v = F.col(name).cast("double")
        aggs += [
            F.count_if(field_fails(name, contract)).alias(f"r{i}"),
            F.count_if(v.isNull() | F.isnan(v)).alias(f"m{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("field"),
                F.col(f"r{i}").alias("rejected"),
                F.col(f"m{i}").alias("null_or_nan"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def first_received(
    df: DataFrame, key: str = "request_id", received: str = "received_at", sent: str = "sent_at"
) -> DataFrame:
    """One row per key: the earliest received copy (ties: smallest sent time,
    nulls last) with every column, plus `copies`.

    `min_by` is a partial aggregate, so a key with many retries is reduced
    inside each task before the exchange.
    """
    others = [c for c in df.columns]
    order = F.struct(F.col(received), F.col(sent).isNull(), F.col(sent))
    picked = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"),
        F.count(F.lit(1)).alias("copies"),
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in others], "copies")


def with_decisions(df: DataFrame, p: str, policy: DecisionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Append `prediction` and `confidence` computed from the unrounded score."""
    return df.withColumn("prediction", decision_label(F.col(p), policy)).withColumn(
        "confidence", confidence_band(F.col(p), policy)
    )


def decision_summary(
    df: DataFrame,
    p: str,
    received: str = "received_at",
    policy: DecisionPolicy = DEFAULT_POLICY,
    contract: ScoringContract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Valid requests per (day of receipt, decision, band)."""
    valid = df.filter(is_valid(contract))
    decided = with_decisions(valid, p, policy)
    return decided.groupBy(
        F.to_date(F.col(received)).alias("day"), "prediction", "confidence"
    ).agg(F.count(F.lit(1)).alias("requests"))


def late_arrivals(
    df: DataFrame,
    max_delay_seconds: float = 600.0,
    sent: str = "sent_at",
    received: str = "received_at",
) -> DataFrame:
    """Rows received more than `max_delay_seconds` after they were sent."""
    delay = F.timestamp_diff("MICROSECOND", F.col(sent), F.col(received)) / F.lit(1e6)
    return (
        df.filter(F.col(sent).isNotNull())
        .withColumn("delay_seconds", delay.cast("double"))
        .filter(F.col("delay_seconds") > F.lit(max_delay_seconds))
        .select("request_id", sent, received, "delay_seconds")
    )


def feature_means(df: DataFrame, features: Sequence[str], prefix: str) -> DataFrame:
    """Per feature: mean of the finite values and share of missing ones."""
    aggs, rows = [F.count(F.lit(1)).alias("_n")], []
    for i, name in enumerate(features):
        v = F.col(name).cast("double")
        aggs += [
            F.avg(F.when(is_finite(v), v)).alias(f"m{i}"),
            F.count_if(~is_finite(v)).alias(f"x{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(i).alias("_order"),
                F.col(f"m{i}").alias(f"{prefix}_mean"),
                F.try_divide(F.col(f"x{i}").cast("double"), F.col("_n")).alias(f"{prefix}_missing"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def feature_drift(
    reference: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Means and missing shares per feature in both tables, and the mean shift."""
    gold = feature_means(reference, features, "gold")
    req = feature_means(current, features, "request").drop("_order")
    # One row per feature on each side.
    return (
        gold.join(F.broadcast(req), "feature")
        .orderBy("_order")
        .select(
            "feature",
            "gold_mean",
            "request_mean",
            (F.col("request_mean") - F.col("gold_mean")).alias("mean_shift"),
            "gold_missing",
            "request_missing",
        )
    )


def rejections_by_hour(df: DataFrame, received: str = "received_at") -> DataFrame:
    """Rejected requests per hour of receipt and failing field.

    Each rejected row contributes once per failing field; grouping is a
    partial aggregate over (hour, field), so a burst of bad requests in one
    hour is pre-counted inside each task.
    """
    checked = validate(df).filter(~F.col("valid"))
    return checked.select(
        F.window(F.col(received), "1 hour").start.alias("window_start"),
        F.explode("violations").alias("field"),
    ).groupBy("window_start", "field").agg(F.count(F.lit(1)).alias("rejected"))


def daily_drift(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    received: str = "received_at",
) -> DataFrame:
    """Per day of receipt and feature: the requests' mean of finite values,
    the reference table's mean, and the shift between them."""
    long = current.select(
        F.to_date(F.col(received)).alias("day"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
                    for n in features
                ]
            )
        ),
    )
    per_day = long.groupBy("day", "feature").agg(
        F.avg(F.when(is_finite(F.col("value")), F.col("value"))).alias("request_mean"),
        F.count(F.lit(1)).alias("requests"),
    )
    gold = feature_means(reference, features, "gold").select("feature", "gold_mean")
    # One row per feature on the reference side.
    return per_day.join(F.broadcast(gold), "feature").select(
        "day",
        "feature",
        "requests",
        "request_mean",
        "gold_mean",
        (F.col("request_mean") - F.col("gold_mean")).alias("mean_shift"),
    )


def weekly_scores(
    df: DataFrame,
    p: str,
    received: str = "received_at",
    policy: DecisionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Per week of receipt (from Monday): rows per decision and band, mean and quantiles of `p`.

    A quantile is the smallest score with at least that share of the week's rows
    at or below it. `mean_shift` is the change of the mean since the latest earlier
    week that has rows. Rows without a time or a score are left out.
    """
    week = F.date_trunc("week", received).cast("date").alias("week_start")
    scores = df.select(week, F.col(p).alias("p")).filter("week_start IS NOT NULL AND p IS NOT NULL")
    counts = scores.groupBy("week_start", "p").agg(F.count(F.lit(1)).alias("n"))
    run = running_totals(counts, "p", ["n"], group_cols=["week_start"])

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    label, band = decision_label(F.col("p"), policy), confidence_band(F.col("p"), policy)
    weeks = run.groupBy("week_start").agg(
        F.sum("n").alias("scored"),
        *[rows_where(label == name).alias(name) for name in (policy.positive, policy.negative)],
        *[rows_where(band == name).alias(name) for name in ("high", "medium", "low")],
        (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("mean_p"),
        *[
            F.min(F.when(F.col("cum_n") * 100 >= F.col("total_n") * share, F.col("p"))).alias(f"p{share}")
            for share in (10, 25, 50, 75, 90)
        ],
    )
    # One row per week is left, so ordering them all in one task is cheap.
    earlier = F.lag("mean_p").over(Window.orderBy("week_start"))
    return weeks.withColumn("mean_shift", F.col("mean_p") - earlier)
