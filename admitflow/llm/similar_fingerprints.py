"""Groups of texts whose 64-bit SimHash fingerprints differ in few bits.

Two fingerprints within three bits meet in the middle: some value lies within two
bits of the one and within one bit of the other. Every fingerprint emits the values
around it, and those that share a value are linked.

There are 2,081 values within two bits, too many for every fingerprint. So the values
are made in two steps. The bits are cut into three blocks, and a first step leaves one
block at a time out and changes at most one other bit: 129 values, by which any two
fingerprints within three bits meet. Only fingerprints that meet another there vary the
block as well. All that reach a value are linked to one fingerprint at most one bit
from it. This is exact and needs no pairs within a group, however many texts are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from admitflow.llm.common import input_blocks, stored
from admitflow.llm.components import components
from admitflow.sources.tables import read_table

MOST_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
BLOCKS = (range(0, 21), range(21, 42), range(42, 64))
PORTION_BYTES = 1 << 20
WORD_GAPS = b" \t\n\v\f\r"


def _word_portions(text: str) -> Iterator[list[bytes]]:
    """The text's words with A-Z in lower case, in portions of bounded size."""
    data, start = text.encode().lower(), 0
    while start < len(data):
        end = start + PORTION_BYTES
        while end < len(data) and data[end] not in WORD_GAPS:
            end += 1
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None) -> int:
    """The signed 64-bit SimHash of the text's three-word shingles.

    A bit is set if more than half of all shingles, repeats included, have it in their
    hash. A text of fewer words is one shingle; a null text or one without words has 0.
    """
    counts, shingles, last = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_portions(text or ""):
        words = last + words
        joined = [b" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
        if joined:
            hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in joined], dtype="<u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            shingles += len(joined)
        last = words[-(SHINGLE_WORDS - 1) :]
    if not shingles and last:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(last), HASH_SEED)).astype(np.int64))
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """The fingerprint of every text."""
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _signed(bits: tuple[int, ...] | range) -> int:
    """The 64-bit value with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _literal(values: list[int]) -> str:
    return "array(" + ", ".join(f"{v}L" if v != -(1 << 63) else "shiftleft(1L, 63)" for v in values) + ")"


def _meeting(values: DataFrame) -> DataFrame:
    """Fingerprints that agree with another outside one block up to one bit each.

    Returns `fingerprint`, `block`, the `rest` on which they agree, and how many bits
    of it were `changed`.
    """
    changes = []
    for block, own in enumerate(BLOCKS):
        flips = _literal([0, *(_signed((b,)) for b in range(64) if b not in own)])
        changes.append(f"transform({flips}, f -> struct({block} AS block, f AS flip))")
    outside = F.element_at(F.expr(_literal([~_signed(own) for own in BLOCKS])), F.col("block") + 1)
    emitted = values.select("fingerprint", F.inline(F.expr(f"concat({', '.join(changes)})"))).select(
        "fingerprint",
        "block",
        F.col("fingerprint").bitwiseXOR(F.col("flip")).bitwiseAND(outside).alias("rest"),
        (F.col("flip") != 0).cast("int").alias("changed"),
    )
    sharing = F.count(F.lit(1)).over(Window.partitionBy("rest", "block"))
    return emitted.withColumn("sharing", sharing).filter("sharing > 1").drop("sharing")


def linked_fingerprints(values: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints within three bits of each other.

    `values` has a column `fingerprint` of distinct 64-bit values. The links (`a`, `b`)
    join only fingerprints within three bits; two such may be joined by way of others.
    """
    changes = [[_signed(bits) for n in range(3) for bits in combinations(own, n)] for own in BLOCKS]
    of_block = F.element_at(F.expr("array(" + ", ".join(map(_literal, changes)) + ")"), F.col("block") + 1)
    inside = F.element_at(F.expr(_literal([_signed(own) for own in BLOCKS])), F.col("block") + 1)
    around = (
        _meeting(values)
        .select("fingerprint", "changed", F.col("rest").bitwiseOR(F.col("fingerprint").bitwiseAND(inside)).alias("near"), F.explode(of_block).alias("flip"))
        .select("fingerprint", F.col("near").bitwiseXOR(F.col("flip")).alias("value"), (F.col("changed") + F.bit_count("flip")).alias("bits"))
        .filter("bits < 3")
    )
    closest = F.min(F.when(F.col("bits") < 2, F.col("fingerprint"))).over(Window.partitionBy("value"))
    links = around.select(F.col("fingerprint").alias("a"), closest.alias("b")).filter("a != b").distinct()
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's fingerprint and the least id that links of three bits or fewer reach.

    Returns the id, `fingerprint` (16 hexadecimal digits) and `component_id`. Other
    columns are ignored. Rows with equal ids or texts all stay. A null or empty text has
    fingerprint 0 and is linked like any other. A row without an id is linked too, but
    gives no component its id; `component_id` is null if no linked row has one.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), fingerprints(F.col(text_column)).alias("fingerprint")), "fingerprints")
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    # Each value becomes 129 rows, so few values must not share a task.
    values = first.select("fingerprint").repartition(input_blocks(rows))
    roots = components(linked_fingerprints(values)).withColumnRenamed("node", "fingerprint")
    first = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = first.join(least, "root").select("fingerprint", "component_id")
    return rows.join(known, "fingerprint").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def fingerprint_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprints and groups."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))
