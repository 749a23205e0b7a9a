"""Group summaries over the applicant layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.presets import ENTRY_YEAR, GRADE, KEY, LABEL, PROGRAMME, TRACK


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, null as its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def encoding_check(
    silver: DataFrame,
    raw: str = TRACK,
    flags: Sequence[tuple[str, str]] = (
        ("ciencias", "rama_ciencias"),
        ("sociales", "rama_sociales"),
        ("ingenieria", "rama_ingenieria"),
    ),
) -> DataFrame:
    """Per raw value, row count and the sum of each one-hot column; a value
    whose sums are all zero is not encoded."""
    return silver.groupBy(raw).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(col)).cast("bigint").alias(out) for out, col in flags],
    )


def distinct_values(df: DataFrame, column: str = PROGRAMME) -> DataFrame:
    """Distinct values of one column, compared exactly; null is one value."""
    return df.select(column).distinct()


def outcome_rates(df: DataFrame, by: str, label: str = LABEL, grade: str | None = None) -> DataFrame:
    """Per group: rows, labelled rows, successes and success rate (and the
    mean grade when `grade` is given)."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(label)).alias("labelled"),
        F.count_if(F.col(label) == 1).alias("successes"),
    ]
    if grade:
        aggs.append(F.avg(F.col(grade)).alias("mean_grade"))
    out = df.groupBy(by).agg(*aggs).withColumn(
        "success_rate", F.try_divide(F.col("successes").cast("double"), F.col("labelled"))
    )
    cols = [by, "rows", "labelled", "successes", "success_rate"]
    return out.select(*cols, *(["mean_grade"] if grade else []))


def programme_success_rate(df: DataFrame) -> DataFrame:
    return outcome_rates(df, PROGRAMME)


def cohort_success_by_year(df: DataFrame) -> DataFrame:
    return outcome_rates(df, ENTRY_YEAR, grade=GRADE)


def top_values(df: DataFrame, column: str = PROGRAMME, n: int = 10) -> DataFrame:
    """The n most frequent non-null values with rank and share of all rows.

    Counting is a partial aggregate; the top n is a per-task top-n merged on
    the driver side of the final stage (TakeOrderedAndProject), so no task
    sees more than n rows per input partition.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.filter(F.col(column).isNotNull()).orderBy(
        F.col("rows").desc(), F.col(column).asc()
    ).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(column).asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        column,
        "rows",
        (F.col("rows").cast("double") / total).alias("share"),
    )


def preview_rows(df: DataFrame, n: int = 20, key: str = KEY) -> DataFrame:
    """A repeatable first page: ordered by key, then every other column,
    ascending with nulls last; pos numbers the rows from 1."""
    order = [F.col(key).asc_nulls_last()] + [
        F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c != key
    ]
    page = df.orderBy(*order).limit(n)
    return page.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *df.columns)


def layer_counts(layers: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """(layer, rows) for each named layer, in the given order."""
    out = None
    for i, (name, df) in enumerate(layers):
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("layer"), "rows", F.lit(i).alias("_order")
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("_order").drop("_order")
