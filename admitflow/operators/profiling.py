"""Table profiles: counts, summaries, distributions and missing values.

Each profile is one aggregation over the table (a partial aggregate per task
and one tiny exchange), unpivoted into one row per column with `inline`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.operators.ordering import running_totals
from admitflow.workspace import written

_NUMERIC = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.BooleanType,
)


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, _NUMERIC)


def as_number(field: T.StructField) -> Column:
    """A numeric or boolean column as a double (true is 1.0)."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.BooleanType):
        c = c.cast("int")
    return c.cast("double")


def row_count(df: DataFrame) -> DataFrame:
    """One row: rows = number of rows, repeats and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Non-null count, mean, sample stddev, min and max per column, in one pass.

    Numeric and boolean columns get numeric summaries as doubles; other
    columns get text minimum and maximum in code-point order.
    """
    aggs, structs = [], []
    for i, field in enumerate(df.schema.fields):
        name = f"`{field.name}`"
        aggs.append(F.count(F.col(name)).alias(f"n{i}"))
        if is_numeric(field):
            x = as_number(field)
            aggs += [
                F.avg(x).alias(f"m{i}"),
                F.stddev_samp(x).alias(f"s{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
            num = [F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")]
            text = [F.lit(None).cast("string")] * 2
        else:
            x = F.col(name).cast("string")
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
            num = [F.lit(None).cast("double")] * 4
            text = [F.col(f"lo{i}"), F.col(f"hi{i}")]
        structs.append(
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column"),
                F.col(f"n{i}").alias("non_null"),
                num[0].alias("mean"),
                num[1].alias("stddev"),
                num[2].alias("min_num"),
                num[3].alias("max_num"),
                text[0].alias("min_text"),
                text[1].alias("max_text"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def table_profile(df: DataFrame, title: str = "") -> DataFrame:
    """Title, position, name, type, row count, nulls, mean, stddev and exact
    distinct count of every column, all from a single scan.

    Each value becomes a row and equal values of a column are grouped, so that a task
    keeps little for each distinct value. Numbers come once more without their value:
    they meet in their column's group of nulls, which gives the mean and the stddev.
    """
    fields = df.schema.fields
    # Columns of one type share a column of values; whole numbers and booleans are one type.
    kinds = [T.LongType() if isinstance(f.dataType, (T.IntegralType, T.BooleanType)) else f.dataType for f in fields]
    shared = {kind: f"v{k}" for k, kind in enumerate(dict.fromkeys(kinds))}
    null = F.lit(None)

    def entry(position: int, counted: int, value: Column, number: Column) -> Column:
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(counted).alias("counted"),
            number.cast("double").alias("number"),
            *[(value if kind == kinds[position] else null).cast(kind).alias(name) for kind, name in shared.items()],
        )

    entries = [entry(i, 1, F.col(f"`{f.name}`"), null) for i, f in enumerate(fields)]
    entries += [entry(i, 0, null, as_number(f)) for i, f in enumerate(fields) if is_numeric(f)]
    groups = df.select(F.inline(F.array(*entries))).groupBy("position", *shared.values()).agg(
        F.sum("counted").alias("n"), F.sum("number").alias("total"), F.stddev_samp("number").alias("stddev")
    )
    missing = reduce(and_, [F.col(name).isNull() for name in shared.values()])
    columns = groups.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("nulls"),
        F.max("total").alias("total"),
        F.max("stddev").alias("stddev"),
        F.count_if(~missing).alias("distinct_values"),
    )
    # One entry per column; a table without rows has none.
    by_position = F.map_from_entries(F.collect_list(F.struct("position", F.struct(*columns.columns[1:]))))
    found = columns.agg(by_position.alias("found"))
    structs = []
    for i, field in enumerate(fields):
        of = F.col("found")[i]
        structs.append(
            F.struct(
                F.lit(title).alias("title"),
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column"),
                F.lit(field.dataType.simpleString()).alias("type"),
                F.coalesce(of["rows"], F.lit(0)).alias("rows"),
                F.coalesce(of["nulls"], F.lit(0)).alias("nulls"),
                F.try_divide(of["total"], of["rows"] - of["nulls"]).alias("mean"),
                of["stddev"].alias("stddev"),
                F.coalesce(of["distinct_values"], F.lit(0)).alias("distinct_values"),
            )
        )
    return found.select(F.inline(F.array(*structs)))


def null_check(df: DataFrame, nan_as_missing: bool = True) -> DataFrame:
    """Rows, missing values and their share per column; NaN counts as missing
    in floating-point columns. Empty strings are values, not missing."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    structs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if nan_as_missing and isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"n{i}"))
        structs.append(
            F.struct(
                F.lit(field.name).alias("column"),
                F.col("rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.try_divide(F.col(f"n{i}").cast("double"), F.col("rows")).alias("null_share"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def handle_missing(
    df: DataFrame,
    columns: Sequence[str],
    mode: str = "keep",
    fill: dict | None = None,
) -> DataFrame:
    """Opt-in handling of rows missing a key or grade: 'keep' (default),
    'drop' them, or 'fill' them with the given values."""
    if mode == "keep":
        return df
    if mode == "drop":
        cond = F.lit(True)
        for name in columns:
            c = F.col(name)
            present = c.isNotNull()
            if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
                present = present & ~F.isnan(c)
            cond = cond & present
        return df.filter(cond)
    if mode == "fill":
        values = fill or {}
        return df.withColumns(
            {
                name: F.when(
                    F.col(name).isNull()
                    | (
                        F.isnan(F.col(name))
                        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))
                        else F.lit(False)
                    ),
                    F.lit(values[name]),
                ).otherwise(F.col(name))
                for name in columns
                if name in values
            }
        )
    raise ValueError(f"unknown mode {mode!r}")


def _long_format(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value) pairs, one per row and listed column."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        )
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> DataFrame:
    """Per column, the smallest value v with at least p of the non-null values <= v.

    Values are counted per distinct value, running counts come from the
    distributed running-total operator, and each quantile is the minimum value
    whose running count reaches p * n. NaN sorts above every number.
    """
    counts = (
        _long_format(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run = running_totals(counts, "value", ["n"], group_cols=["feature"])
    return run.groupBy("feature").agg(
        *[
            F.min(F.when(F.col("cum_n") >= F.lit(p) * F.col("total_n"), F.col("value"))).alias(
                f"q{round(p * 100)}"
            )
            for p in probs
        ]
    )


def feature_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev, min, exact quartiles and max per column."""
    aggs, structs = [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
        )
    stats = df.agg(*aggs).select(F.inline(F.array(*structs)))
    quartiles = exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    # Both sides hold one row per listed column.
    return stats.join(F.broadcast(quartiles), "feature", "left").select(
        "feature", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"
    )


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and sketch-based quartiles per column in one bounded-memory pass.

    The rank error of each quartile is at most n / accuracy.
    """
    aggs, structs = [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
        structs.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n{i}").alias("count"),
                F.get(F.col(f"q{i}"), 0).alias("q25"),
                F.get(F.col(f"q{i}"), 1).alias("q50"),
                F.get(F.col(f"q{i}"), 2).alias("q75"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-null values."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(column), rsd).cast("double").alias(f"distinct_{column}"),
    )


_MOMENTS = ("n", "mean_x", "mean_y", "square_x", "square_y", "product", "least_x", "most_x", "least_y", "most_y")


def _pair_moments(pairs: Sequence[tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each batch of rows and pair of columns, the moments about the batch's own means."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            present = [~np.isnan(v) for v in values]
            found = []
            for pair, (a, b) in enumerate(pairs):
                both = present[a] & present[b]
                if both.any():
                    x, y = values[a][both], values[b][both]
                    with np.errstate(invalid="ignore"):  # infinite values give NaN
                        dx, dy = x - x.mean(), y - y.mean()
                    squares = (dx @ dx, dy @ dy, dx @ dy)
                    found.append((pair, len(x), x.mean(), y.mean(), *squares, x.min(), x.max(), y.min(), y.max()))
            columns = list(zip(*found)) if found else [()] * (1 + len(_MOMENTS))
            arrays = [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.float64()) for c in columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays, ["pair", *_MOMENTS])

    return moments


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair (a before b) over the rows where both
    are present and not NaN; null below two rows or for a constant side.

    Tasks reduce each batch of rows to one row of moments a pair. Those about the
    batches' means add up to those about the common mean, without the loss of digits
    that plain sums of squares have.
    """
    pairs = [(a, b) for a in range(len(columns)) for b in range(a + 1, len(columns))]
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    schema = "pair int, " + ", ".join(f"{name} double" for name in _MOMENTS)
    batches = written(numbers.mapInArrow(_pair_moments(pairs), schema), "pair-moments")
    total = batches.groupBy("pair").agg(
        F.sum("n").alias("pairs"),
        (F.sum(F.col("n") * F.col("mean_x")) / F.sum("n")).alias("x"),
        (F.sum(F.col("n") * F.col("mean_y")) / F.sum("n")).alias("y"),
        ((F.min("least_x") < F.max("most_x")) & (F.min("least_y") < F.max("most_y"))).alias("varies"),
    )
    dx, dy = F.col("mean_x") - F.col("x"), F.col("mean_y") - F.col("y")
    # One row per pair.
    about_total = batches.join(F.broadcast(total), "pair").groupBy("pair", "pairs", "varies").agg(
        F.sum(F.col("square_x") + F.col("n") * dx * dx).alias("xx"),
        F.sum(F.col("square_y") + F.col("n") * dy * dy).alias("yy"),
        F.sum(F.col("product") + F.col("n") * dx * dy).alias("xy"),
    )
    names = df.sparkSession.createDataFrame(
        [(k, columns[a], columns[b]) for k, (a, b) in enumerate(pairs)], "pair int, a string, b string"
    )
    pearson = F.when((F.col("pairs") >= 2) & F.col("varies"), F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")))
    return (
        names.join(F.broadcast(about_total), "pair", "left")
        .orderBy("pair")
        .select("a", "b", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"), pearson.alias("pearson"))
    )
