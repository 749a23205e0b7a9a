"""Vectors compressed to short codes: the nearest entry of a codebook for each part.

The codebooks are learned by rounds of assigning all parts and moving every entry to the
mean of its parts. All arithmetic that decides a result is in whole numbers, so codes
and codebooks don't depend on how the rows are divided among tasks.

Each part keeps its closest entries in order, with a lower bound on the distance to each
and one bound on the distance to all others. When entries have moved, the bounds fall
by as much. Only entries whose bound lies within the distance to the part's own entry
are measured, and all entries only if the outer bound does. How many entries are kept
follows from how many the last round had to measure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm.common import stored
from admitflow.sources.tables import read_table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
MOST_KEPT = 16
ENOUGH_FOR = 0.95
LARGEST = 1 << 26
# Rounding errors of bounds stay far below these factors, so a bound never is too high.
LESS, MORE = 1 - 1e-6, 1 + 1e-6

_STATE = {"codes": "binary", "error": "long", "measured": "int", "closest": "binary", "bounds": "binary"}


class Closest(NamedTuple):
    """For each part its closest entries, nearest first, lower bounds on the distances to
    them and (last column) to all others, the squared distance to the nearest, and how
    many entries were measured."""

    entries: np.ndarray
    bounds: np.ndarray
    error: np.ndarray
    measured: np.ndarray


def _search_all(parts: np.ndarray, book: np.ndarray, kept: int) -> Closest:
    """Measure the distance of every part to every entry of the codebook."""
    squares = (parts**2).sum(axis=1)[:, None] - 2 * parts @ book.T + (book**2).sum(axis=1)
    order = np.argsort(squares, axis=1, kind="stable")[:, : kept + 1]
    ordered = np.take_along_axis(squares, order, axis=1)
    bounds = np.full((len(parts), kept + 1), np.inf)
    bounds[:, : order.shape[1]] = np.sqrt(ordered) * LESS
    return Closest(order[:, :kept], bounds, ordered[:, 0], np.full(len(parts), kept + 1))


def _search_near(parts: np.ndarray, before: np.ndarray, book: np.ndarray, known: Closest, kept: int) -> Closest:
    """The closest entries after the codebook has moved from `before` to `book`."""
    moved = np.sqrt(((book - before) ** 2).sum(axis=1)) * MORE
    bounds = known.bounds * LESS
    bounds[:, :-1] -= moved[known.entries]
    bounds[:, -1] -= moved.max()
    own = ((parts - book[known.entries[:, 0]]) ** 2).sum(axis=1)
    unsure = bounds <= (np.sqrt(own) * MORE)[:, None]
    unsure[:, 0] = True
    row, place = np.nonzero(unsure[:, :-1])
    squares = np.full(known.entries.shape, np.iinfo(np.int64).max)
    squares[row, place] = ((parts[row] - book[known.entries[row, place]]) ** 2).sum(axis=1)
    bounds[row, place] = np.sqrt(squares[row, place]) * LESS
    error = squares.min(axis=1)
    nearest = np.where(squares == error[:, None], known.entries, len(book)).min(axis=1)
    # The nearest comes first, the others by their bounds.
    by_bound = np.where((known.entries == nearest[:, None]) & unsure[:, :-1], -np.inf, bounds[:, :-1])
    order = np.argsort(by_bound, axis=1, kind="stable")
    entries = np.take_along_axis(known.entries, order, axis=1)
    ordered = np.take_along_axis(bounds[:, :-1], order, axis=1)
    outer = np.minimum(bounds[:, -1], ordered[:, kept:].min(axis=1, initial=np.inf))
    found = Closest(entries[:, :kept].copy(), np.column_stack((ordered[:, :kept], outer)), error, unsure[:, :-1].sum(axis=1))
    all_open = np.flatnonzero(unsure[:, -1])
    if len(all_open):
        for mine, anew in zip(found, _search_all(parts[all_open], book, kept)):
            mine[all_open] = anew
    return found


def _packed(matrix: np.ndarray, kind: str) -> pa.Array:
    """Every row of a matrix as bytes."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(matrix, dtype=kind)], pa.binary())


def _unpacked(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), *shape)


def _assigning(
    books: np.ndarray, before: np.ndarray | None, known_entries: int, kept: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the closest entries of every part, by the last round's state if there is one."""
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _unpacked(batch["vector"], "<i4", parts, width).astype(np.int64)
            if before is None:
                found = [_search_all(vectors[:, p], books[p], kept) for p in range(parts)]
            else:
                entries = _unpacked(batch["closest"], "u1", parts, known_entries).astype(np.int64)
                bounds = _unpacked(batch["bounds"], "<f4", parts, known_entries + 1).astype(np.float64)
                found = [
                    _search_near(vectors[:, p], before[p], books[p], Closest(entries[:, p], bounds[:, p], None, None), kept)
                    for p in range(parts)
                ]
            columns = {
                "row": batch["row"],
                "vector": batch["vector"],
                "codes": _packed(np.column_stack([f.entries[:, 0] for f in found]), "u1"),
                "error": pa.array(sum(f.error for f in found)),
                "measured": pa.array(np.max([f.measured for f in found], axis=0).astype(np.int32)),
                "closest": _packed(np.column_stack([f.entries for f in found]), "u1"),
                "bounds": _packed(np.column_stack([f.bounds for f in found]), "<f4"),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return assign


def _entry_sums(parts: int, entries: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's number and sum of the parts of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, entries), dtype=np.int64)
        sums = np.zeros((parts, entries, width), dtype=np.int64)
        for batch in batches:
            vectors, codes = _unpacked(batch["vector"], "<i4", parts, width), _unpacked(batch["codes"], "u1", parts)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(sums[p], codes[:, p], vectors[:, p])
        part, entry = np.nonzero(counts)
        columns = {"part": part, "entry": entry, "n": counts[part, entry]}
        packed = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        yield pa.RecordBatch.from_pydict(packed | {"sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return add


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape
    sums = state.select("vector", "codes").mapInArrow(
        _entry_sums(parts, entries, width), "part long, entry long, n long, sums array<long>"
    )
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    moved = books.copy()
    for row in totals.collect():  # one row for each entry at most
        moved[row.part, row.entry] = np.array(row.sums, dtype=np.int64) // row.n
    return moved


def _kept_next(state: DataFrame, kept: int) -> int:
    """How many entries had to be measured for nearly all vectors, at least two."""
    counts = sorted((r["measured"], r["count"]) for r in state.groupBy("measured").count().collect())
    total, so_far = sum(n for _, n in counts), 0
    for measured, n in counts:
        so_far += n
        if so_far >= ENOUGH_FOR * total:
            return min(kept, max(2, measured))
    return kept


def whole_vectors(vectors: DataFrame, vector_column: str, parts: int) -> tuple[DataFrame, int]:
    """Usable rows with their vector in whole numbers, packed, and the width of a part."""
    x = F.col(vector_column)
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) * SCALE < LARGEST, F.lit(False)))
    rows = vectors.filter(x.isNotNull() & usable & (F.size(x) > 0))
    size = rows.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").first()
    length = size["size"] if size else parts
    width = -(-length // parts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.zeros((batch.num_rows, parts * width))
            whole[:, :length] = np.floor(batch["vector"].flatten().to_numpy().reshape(-1, length) * SCALE)
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "vector": _packed(whole, "<i4")})

    row = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector_column]).alias("row")
    whole = rows.filter(F.size(x) == length).select(row, x.cast("array<double>").alias("vector"))
    return whole.mapInArrow(pack, whole.select("row", F.lit(b"").alias("vector")).schema), width


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    The rows have the other columns of `vectors` in `row`, `codes` (one byte a part) and
    `error`, the squared distance between the vector in units of 1/1024 and its code.
    The codebooks start with the vectors of the least ids (equal ids: in the order of
    their packed vectors; null ids last); at most 256 entries.

    Left out are rows whose vector is null or empty, has a null, NaN or infinite component
    or one beyond 65,536, or another length than most. A length that `parts` doesn't
    divide is filled up with zeros. Repeated rows count each time. Without any usable row
    the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    whole, width = whole_vectors(vectors, vector_column, parts)
    whole = stored(whole, "whole-vectors")
    first = whole.orderBy(F.col("row")[id_column].asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return whole.select("row", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, width), dtype=np.int64)
    books = np.stack([np.frombuffer(r.vector, dtype="<i4").reshape(parts, width) for r in first], axis=1).astype(np.int64)
    state, before, known, kept = whole, None, 0, min(MOST_KEPT, len(first))
    schema = whole.withColumns({name: F.lit(None).cast(kind) for name, kind in _STATE.items()}).schema
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assigning(books, before, known, kept), schema), "vector-state")
        before, books, known = books, _moved_books(state, books), kept
        kept = _kept_next(state, kept)
    coded = state.mapInArrow(_assigning(books, before, known, kept), schema)
    return coded.select("row", "codes", "error"), books


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings' codes with their errors, alone and summed over each label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = stored(coded.select("row.vec_id", "row.label", F.lower(F.hex("codes")).alias("code"), "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
