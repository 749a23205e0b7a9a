"""Running totals over an ordered column without a single-partition window.

A global `Window.orderBy` moves every row into one task. Instead, rows are
cut into value ranges at approximate quantiles (a sketch of fixed size), each
range gets the totals of all lower ranges as an offset (a table with at most
`buckets` rows per group), and the running sum is finished inside each range
with a window partitioned by (group, range). Every step is distributed and
skew-safe because ranges split the distinct values evenly. The per-value
input is materialized once, so its source is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.workspace import shared_root


def value_ranges(df: DataFrame, order_col: str, buckets: int = 64) -> list[float]:
    """Up to buckets - 1 ascending cut points at approximate quantiles of `order_col`.

    The sketch has a fixed size, so only `buckets` numbers reach the driver.
    """
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000)).first()
    cuts = row[0] if row and row[0] else []
    return sorted({float(c) for c in cuts if c is not None})


def running_totals(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    buckets: int = 64,
) -> DataFrame:
    """Append `cum_<v>` (sum of v over rows with order <= this row, per group)
    and `total_<v>` (sum of v over the group) for each v in `value_cols`.

    `df` must hold at most one row per (group, order value); aggregate first.
    Null order values are not allowed. `df` is read twice (cut points, then
    totals), so it is checkpointed once to the shared checkpoint folder
    rather than recomputed from its source.
    """
    shared_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    cuts = value_ranges(df, order_col, buckets)
    cut_array = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    order = F.col(order_col).cast("double")
    ranged = df.withColumn("_range", F.size(F.filter(cut_array, lambda c: c < order)))
    keys = [*group_cols, "_range"]

    totals = ranged.groupBy(*keys).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    # Keys are renamed so the join has no ambiguous self-reference.
    offsets = totals.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
        *[F.sum(f"_t_{v}").over(whole).alias(f"total_{v}") for v in value_cols],
    )
    if not group_cols:
        # At most `buckets` rows: a proven bound, so broadcasting is safe.
        offsets = F.broadcast(offsets)
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_k{i}"))
        cond = c if cond is None else cond & c
    joined = ranged.join(offsets, cond)
    inside = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        *df.columns,
        *[(F.sum(v).over(inside) + F.col(f"_o_{v}")).alias(f"cum_{v}") for v in value_cols],
        *[F.col(f"total_{v}") for v in value_cols],
    )
