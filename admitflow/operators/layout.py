"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame that arrives in fewer partitions than cores.

    A small file with one row group is read by a single task; CPU-heavy
    per-row work (parsing, scoring) then runs on one core. Inputs that are
    already split (the normal case for large tables) are left untouched, so
    no shuffle is added at scale.
    """
    spark = df.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def computed_columns(df: DataFrame) -> DataFrame:
    """Hand `df`'s columns on as generator output.

    Filters above a projection are rewritten in terms of the projection's
    expressions, so a costly expression (a regex split, a lambda over an
    array) referenced by a filter and by several output columns is evaluated
    once per reference. Passing the rows through a one-element `inline`
    makes later operators refer to the computed values instead.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def zoned_timestamps(df: DataFrame) -> DataFrame:
    """Cast naive (timestamp_ntz) columns to session-zone timestamps.

    Source tables store receipt and arrival times without a zone; reports
    expose them as the session's TIMESTAMP type with the same wall-clock
    reading.
    """
    from pyspark.sql import types as T

    return df.select(
        *[
            F.col(f"`{f.name}`").cast("timestamp").alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
