"""Text scoring by prediction by partial matching, with a word-frequency baseline.

Training counts every run of `order` + 1 bytes in the corpus, which holds the
counts of all shorter contexts too. A symbol is coded in its longest known
context; where it is new there, an escape leads to the next shorter context, in
which the symbols of the longer one are excluded. Every distinct symbol seen in a
context gives half a count to the escape (method D). The document's score is the log10
probability of its bytes, with A-Z in lower case, and of its end.

Documents are dealt to blocks, words and byte runs to parts. Each block counts its own
words and runs and sends each part its share as one packed row. Runs whose contexts end
alike are in one part, as they back off to the same shorter contexts. A part adds up the
counts and answers each block with one value per key, in the order in which the block
sent them, so the keys need not come back. No task holds the model or the vocabulary,
and every count of the corpus is used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm.common import filled, id_fold, input_blocks, stored
from admitflow.sources.tables import read_table

#: Stands for a document's end among its words; no word can hold white space.
END = b"\n"
PORTION = 3_000_000
#: Runs of up to this many bytes are few whatever the corpus size (at most 256 ** 3), so every
#: task may hold their counts; longer ones are dealt out by as many last bytes of their context.
SHORT = 3
#: A task answers about this many blocks for one part.
BLOCKS_A_TASK = 1000


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words between ASCII white space, and the document's end."""
    return [*text.lower().split(), END]


def word_keys(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


def byte_runs(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end of the texts, it and the `order` bytes before it, as one number.

    Zero bytes stand before a text and for its end. Also returns where each
    text's runs begin.
    """
    pad = b"\0" * order
    joined = np.frombuffer(b"".join([pad + text.lower() + b"\0" for text in texts]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    runs = np.zeros(len(joined) - order, np.int64)
    for shift in range(order + 1):
        runs = (runs << 8) | joined[shift : len(joined) - order + shift]
    starts = np.cumsum(sizes + order) - sizes - order
    inside = np.ones(len(runs), bool)
    for shift in range(1, order + 1):
        inside[(starts[1:] - shift)] = False
    return runs[inside], np.cumsum(sizes) - sizes


def portions(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of about `PORTION` bytes together, to bound the arrays made of them."""
    first = size = 0
    for place, text in enumerate(texts, 1):
        size += len(text)
        if size >= PORTION or place == len(texts):
            yield texts[first:place]
            first, size = place, 0


class PartialMatch:
    """Symbol counts by context, for all context lengths up to `order`."""

    def __init__(self, order: int, orders: np.ndarray, runs: np.ndarray, counts: np.ndarray):
        self.order = order
        self.runs, self.counts, self.contexts, self.totals, self.kinds = [], [], [], [], []
        for length in range(order + 1):
            mine = orders == length
            place = np.argsort(runs[mine])
            run, count = runs[mine][place], counts[mine][place].astype(float)
            context, first = np.unique(run >> 8, return_index=True)
            self.runs.append(run)
            self.counts.append(count)
            self.contexts.append(context)
            self.totals.append(np.add.reduceat(count, first) if len(run) else count)
            self.kinds.append(np.diff([*first, len(run)]).astype(float))
        # What a context's symbols weigh in the next shorter one, where they are excluded.
        self.excluded = [np.zeros(0)]
        for length in range(1, order + 1):
            run, context = self.runs[length], self.contexts[length]
            weight = self.find(length - 1, run & ((1 << 8 * length) - 1), self.runs, self.counts)
            first = np.searchsorted(run >> 8, context)
            self.excluded.append(np.add.reduceat(weight, first) if len(run) else weight)

    @staticmethod
    def find(length: int, wanted: np.ndarray, keys: list, values: list) -> np.ndarray:
        """The value at each wanted key, 0 where there is none."""
        if not len(keys[length]):
            return np.zeros(len(wanted))
        place = np.minimum(np.searchsorted(keys[length], wanted), len(keys[length]) - 1)
        return np.where(keys[length][place] == wanted, values[length][place], 0.0)

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of each run's last byte after the bytes before it."""
        score = np.zeros(len(runs))
        coded = np.zeros(len(runs), bool)
        out_weight = np.zeros(len(runs))
        out_kinds = np.zeros(len(runs))
        for length in range(self.order, -1, -1):
            run = runs & ((1 << 8 * (length + 1)) - 1)
            count = self.find(length, run, self.runs, self.counts)
            total = self.find(length, run >> 8, self.contexts, self.totals) - out_weight
            kinds = self.find(length, run >> 8, self.contexts, self.kinds)
            new = kinds - out_kinds
            open_here = ~coded & (new > 0)
            share = np.where(count > 0, count - 0.5, new / 2)
            score[open_here] += np.log10(share[open_here] / total[open_here])
            coded |= open_here & (count > 0)
            out_kinds = kinds
            if length:
                out_weight = self.find(length, run >> 8, self.contexts, self.excluded)
        return score - np.where(coded, 0.0, np.log10(np.maximum(256 - out_kinds, 1)))


def packed(values: np.ndarray) -> bytes:
    """An array of 64-bit values, compressed with the bytes of equal weight side by side."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Keys in ascending order, as packed steps."""
    return packed(np.diff(keys, prepend=np.int64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.int64))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order and the sum of each one's counts."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def count_words(texts: list[bytes], held_out: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the texts' words and their training counts, 0 for those only held-out texts have."""
    learned: Counter = Counter()
    others: set = set()
    for text, held in zip(texts, held_out, strict=True):
        (others if held else learned).update(words_of(text))
    others.difference_update(learned)
    counts = np.fromiter(learned.values(), np.int64, len(learned))
    return summed(word_keys([*learned, *others]), np.concatenate([counts, np.zeros(len(others), np.int64)]))


def count_runs(texts: list[bytes], held_out: list[bool], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' byte runs and their training counts, 0 for those only held-out texts have."""
    found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for held in (False, True):
        for part in portions([text for text, out in zip(texts, held_out, strict=True) if out == held]):
            runs, times = np.unique(byte_runs(part, order)[0], return_counts=True)
            found = summed(np.concatenate([found[0], runs]), np.concatenate([found[1], times * (not held)]))
    return found


def deal_keys(words: np.ndarray, runs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a block's words and runs, part by part, and the part at each of them.

    Words have the parts below `parts`, runs the same number after them, by the last bytes
    of their context.
    """
    last = (runs >> 8) & ((1 << 8 * SHORT) - 1)
    word_parts = (words.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    part = np.concatenate([word_parts, parts + (last * 0x9E3779B1 >> 16) % parts])
    places = np.argsort(part, kind="stable")
    return places, part[places]


def end_counts(runs: np.ndarray, counts: np.ndarray, lengths: range) -> list[tuple]:
    """Per context length, that length, the distinct ends of the runs and how often each occurs."""
    found = []
    for length in lengths:
        ends, times = summed(runs & ((1 << 8 * (length + 1)) - 1), counts)
        found.append((np.full(len(ends), length), ends, times))
    return found


def add_up(messages: DataFrame) -> DataFrame:
    """One row per part: its keys and their counts over all blocks, the sum of these, and how many aren't 0."""

    def add(part: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            more = [unpacked_keys(data) for data in batch["keys"]], [unpacked(data, np.int64) for data in batch["counts"]]
            keys, counts = summed(np.concatenate([keys, *more[0]]), np.concatenate([counts, *more[1]]))
        row = part[0], packed_keys(keys), packed(counts), counts.sum(), np.count_nonzero(counts)
        yield pd.DataFrame([row], columns=["part", "keys", "counts", "total", "known"])

    return messages.groupBy("part").applyInPandas(add, "part int, keys binary, counts binary, total long, known long")


def short_counts(totals: DataFrame, size: int) -> list[tuple]:
    """`end_counts` of all runs for contexts shorter than `size`."""

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
                _, key, n = end_counts(unpacked_keys(keys), unpacked(counts, np.int64), range(size - 1, size))[0]
                yield pd.DataFrame({"key": key[n > 0], "n": n[n > 0]})

    found = totals.select("keys", "counts").mapInPandas(ends, "key long, n long")
    found = found.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return end_counts(found.column("key").to_numpy(), found.column("n").to_numpy(), range(size))


def answer_blocks(messages: DataFrame, totals: DataFrame, order: int, parts: int, blocks: int) -> DataFrame:
    """For each message a row with `values`, one for each of its keys.

    A word's value is log10(n + 1) for its count n, a run's is its log10 probability. The
    totals of a part go before its messages to the tasks that answer them.
    """
    size = min(SHORT, order + 1)
    shared = messages.sparkSession.sparkContext.broadcast(short_counts(totals.filter(F.col("part") >= parts), size))
    slices = -(-blocks // BLOCKS_A_TASK)
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")
    first = totals.select("part", every_slice, F.lit(-1).alias("block"), "keys", "counts")
    asked = messages.select(
        "part", (F.col("block") % slices).alias("slice"), "block", "keys", F.lit(None).cast("binary").alias("counts")
    )
    dealt = first.union(asked).repartition(2 * parts, "part", "slice").sortWithinPartitions("part", "slice", "block")

    def value(part: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if part < parts:
            return np.log10(counts + 1.0)
        learned = counts > 0
        longer = end_counts(keys[learned], counts[learned], range(size, order + 1))
        return PartialMatch(order, *map(np.concatenate, zip(*shared.value, *longer, strict=True))).log10(keys)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = values = None
        for batch in batches:
            found = []
            for part, block, data, counts in zip(batch["part"], batch["block"], batch["keys"], batch["counts"], strict=True):
                keys = unpacked_keys(data)
                if block < 0:
                    known, values = keys, value(part, keys, unpacked(counts, np.int64))
                else:
                    found.append((block, part, packed(values[np.searchsorted(known, keys)])))
            if found:
                yield pd.DataFrame(found, columns=["block", "part", "values"])

    return dealt.select("part", "block", "keys", "counts").mapInPandas(answer, "block int, part int, values binary")


def score_texts(
    df: DataFrame,
    held_out: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = 5,
) -> DataFrame:
    """Score every text by a model trained on the rows where `held_out` is false.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    A null text counts as empty: its only token is its end. Repeated rows and null
    ids are kept as they come; with no training rows every word is unknown and
    every byte equally likely. Other columns are left out.
    """
    rows = df.select(
        F.col(id_column).alias("id"),
        filled(F.col(text_column)).alias("text"),
        F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"),
    )
    blocks = parts = 2 * input_blocks(df)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def count_block(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts = [text.encode() for text in rows["text"]]
        words, runs = count_words(texts, rows["held_out"]), count_runs(texts, rows["held_out"], order)
        places, part = deal_keys(words[0], runs[0], parts)
        found, starts = np.unique(part, return_index=True)
        keys, counts = (np.split(np.concatenate(pair)[places], starts[1:]) for pair in zip(words, runs, strict=True))
        return pd.DataFrame(
            {
                "block": np.int32(block[0]),
                "part": found.astype(np.int32),
                "keys": [*map(packed_keys, keys)],
                "counts": [*map(packed, counts)],
            }
        )

    messages = stored(
        rows.groupBy("block").applyInPandas(count_block, "block int, part int, keys binary, counts binary"),
        "text-counts",
    )
    totals = stored(add_up(messages), "text-totals")
    train_tokens, vocabulary = (
        totals.filter(F.col("part") < parts)
        .agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0)))
        .first()
    )
    answers = answer_blocks(messages, totals, order, parts, blocks)
    floor = np.log10(train_tokens + vocabulary + 1)

    def score_block(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = [text.encode() for text in rows["text"]]
        if not texts:
            return pd.DataFrame(columns=["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
        own = list({word for text in texts for word in words_of(text)})
        hashes = word_keys(own)
        word_key, run_key = np.unique(hashes), count_runs(texts, rows["held_out"], order)[0]
        values = np.empty(len(word_key) + len(run_key))
        places, _ = deal_keys(word_key, run_key, parts)
        values[places] = np.concatenate([unpacked(data, float) for data in answers.sort_values("part")["values"]])
        weight = dict(zip(own, values[np.searchsorted(word_key, hashes)].tolist(), strict=True))
        value = values[len(word_key) :]
        score = []
        for part in portions(texts):
            runs, starts = byte_runs(part, order)
            score.append(np.add.reduceat(value[np.searchsorted(run_key, runs)], starts))
        tokens, unknown, base = [], [], []
        for text in texts:
            found = [weight[word] for word in words_of(text)]
            tokens.append(len(found))
            unknown.append(found.count(0.0))
            base.append(sum(found) - len(found) * floor)
        return pd.DataFrame(
            {
                "id": rows["id"],
                "held_out": rows["held_out"],
                "n_tokens": tokens,
                "n_known": np.subtract(tokens, unknown),
                "base_score": base,
                "score": np.concatenate(score),
            }
        )

    id_type = rows.schema["id"].dataType.simpleString()
    scored = (
        rows.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            score_block,
            f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one fold in seven is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    return score_texts(documents.withColumn("held_out", id_fold(F.col("doc_id"), 7) == 2), "held_out")
