"""Helpers that the corpus operators share."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.workspace import shared_root

#: Rows of 64 bits that tell which nodes are wanted, whatever the corpus size.
BIT_ROWS = 1 << 18


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to a new folder under the shared root and read it back.

    Cuts the lineage: later steps read files that outlive any executor, and
    several of them can use the rows without computing them again.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_root(spark), "admitflow", "corpus", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def likely_rows(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of `df` whose `node`, a 64-bit hash, is one of `nodes`, and few others.

    A join with `nodes` then needn't shuffle the texts of all rows. Each node sets one bit
    in a table of at most `BIT_ROWS` rows, which every executor gets.
    """
    place = F.shiftrightunsigned("node", 64 - BIT_ROWS.bit_length() + 1).alias("place")
    bit = F.expr("shiftleft(1L, cast(node & 63 AS int))")
    bits = nodes.groupBy(place).agg(F.bit_or(bit).alias("bits"))
    likely = df.select(packed_rows(df).alias("row"), "node", place).join(F.broadcast(bits), "place")
    return likely.filter(F.col("bits").bitwiseAND(bit) != 0).select("row.*")


def packed_rows(df: DataFrame) -> Column:
    """All columns of `df` as one, so that an operator's own columns can't clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that it may name in its own lambdas without computing it again each time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def id_fold(id_column: Column, folds: int) -> Column:
    """A fold from 0 to folds-1 by the CRC-32 of the id's decimal text (null: empty text)."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % folds


def filled(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def input_blocks(df: DataFrame) -> int:
    """The number of partitions in which `df` is read; it follows the input's size."""
    return max(1, df.rdd.getNumPartitions())


def joined_spans(spans: Column) -> Column:
    """The spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
