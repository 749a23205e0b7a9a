"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits. Two codes that differ in fewer than
m x (r + 1) bits agree in one of their m segments up to r bits. The search looks up
all segment values at a growing distance r, verifies the whole distance of what it
finds, and ends for a query once its k-th best distance is below m x (r + 1).
Equal codes are searched once and for all ids that share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitflow.llm.common import stored
from admitflow.sources.tables import read_table

SEGMENT_BITS = 16


def sign_code(vector: str, dimensions: int) -> Column:
    """The signs of a vector as 16-bit segments; null, NaN and missing entries count as 0."""
    segments = []
    for first in range(0, dimensions, SEGMENT_BITS):
        bits = [
            F.when(F.nanvl(F.get(vector, F.lit(place)).cast("double"), F.lit(0.0)) > 0, 1 << (place - first)).otherwise(0)
            for place in range(first, min(first + SEGMENT_BITS, dimensions))
        ]
        segments.append(sum(bits[1:], bits[0]))
    return F.array(*segments)


def distance(first: str, second: str, segments: int) -> Column:
    """Bits in which two codes differ."""
    parts = [F.bit_count(F.col(first)[s].bitwiseXOR(F.col(second)[s])) for s in range(segments)]
    return sum(parts[1:], parts[0])


def least_rows(df: DataFrame, by: str | list, order: list, count: int) -> DataFrame:
    """The first `count` rows of each group; Spark cuts groups before it shuffles them."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return df.withColumn("place", place).filter(F.col("place") <= count)


def segment_rows(df: DataFrame, code: str) -> DataFrame:
    return df.select("*", F.posexplode(code).alias("segment", "value"))


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int, segments: int) -> DataFrame:
    """The k nearest rows of every query by Hamming distance, ties by least id.

    `rows` and `queries` have `id` and `code` (see sign_code). Returns query_id,
    neighbour_id, distance and rank; a row is not its own neighbour. Rows with a null
    id or code are neither searched nor found. Rows with equal id and code count
    once; an id with several codes is searched and found by each of them.
    With fewer than k other rows all are returned.
    """
    rows = stored(rows.filter("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct(), "codes")
    queries = queries.filter("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct()
    queries = stored(queries, "query-codes")
    # More than k, for a query finds all codes of its own id. No code needs more ids than that.
    own_codes = rows.join(queries.select("id"), "id", "left_semi").groupBy("id").count()
    most = k + (own_codes.agg(F.max("count")).first()[0] or 0)
    wanted = min(most, rows.count())
    ids = least_rows(rows, "code", ["id"], most).select("code", "id")
    sizes = ids.groupBy("code").agg(F.min("id").alias("first_id"), F.count("id").alias("ids"))
    index = stored(segment_rows(sizes.withColumnRenamed("code", "found"), "found"), "code-index")
    open_codes = queries.select(F.col("code").alias("query")).distinct()
    best = None
    finished = []
    for radius in range(SEGMENT_BITS + 1):
        flips = F.expr(f"filter(sequence(0, {(1 << SEGMENT_BITS) - 1}), x -> bit_count(x) = {radius})")
        probes = segment_rows(open_codes, "query").select(
            "query", "segment", "value", F.explode(flips).alias("flip")
        )
        probes = probes.select("query", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        # Spark can't foresee how many values the flips make, and might broadcast them.
        hits = (
            probes.hint("merge").join(index, ["segment", "value"])
            .select("query", "found", "first_id", "ids", distance("query", "found", segments).alias("distance"))
            .distinct()
        )
        hits = hits if best is None else hits.union(best).distinct()
        best = stored(least_rows(hits, "query", ["distance", "first_id"], most).drop("place"), "nearest")
        covered = segments * (radius + 1)
        sure = best.filter(F.col("distance") < covered).groupBy("query").agg(F.sum("ids").alias("sure"))
        done = sure.filter(F.col("sure") >= wanted).select("query")
        finished.append(best.join(done, "query", "left_semi"))
        open_codes = stored(open_codes.join(done, "query", "left_anti"), "open-queries")
        best = best.join(open_codes, "query", "left_semi")
        if open_codes.isEmpty():
            break
    nearest = finished[0]
    for more in finished[1:]:
        nearest = nearest.union(more)
    neighbours = nearest.join(ids.withColumnRenamed("code", "found"), "found").select("query", "id", "distance")
    neighbours = least_rows(neighbours, "query", ["distance", "id"], most)
    own = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    found = own.join(neighbours, "query").filter("id != query_id")
    return least_rows(found, ["query_id", "query"], ["distance", "id"], k).select(
        "query_id", F.col("id").alias("neighbour_id"), F.col("distance").cast("int").alias("distance"), F.col("place").alias("rank")
    )


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth embedding, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    code = F.when(F.col("embedding").isNotNull(), sign_code("embedding", dimensions))
    rows = vectors.select(F.col("vec_id").alias("id"), code.alias("code"))
    return nearest_codes(rows, rows.filter("id % 100 = 0"), 10, -(-dimensions // SEGMENT_BITS))
