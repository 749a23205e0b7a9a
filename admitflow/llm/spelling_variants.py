"""Rare spellings of a vocabulary, tied to the common word they are one letter from.

Words one letter apart agree in one half: the error lies in the other. So all words
that share their last three letters, and all that share their first three, are searched
together in tasks of bounded size, each with an FM-index of its words (see
`suffix_index`). A search reads one half exactly and allows one error in the other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stored
from admitflow.llm.suffix_index import SuffixIndex, words_with_one_error

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
DOMINANCE = 5
SHARED_LETTERS = LEAST_LETTERS // 2
WORDS_A_TASK = 20_000
WORDS_KEPT = 300_000
_WORD = re.compile("[a-zÀ-ÿ]+")


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of a task's words, handed on whenever there are many."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.iloc[:, 0]:
            if text:
                counts.update(_WORD.findall(text.encode().lower().decode()))
            if len(counts) > WORDS_KEPT:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": pd.Series(list(counts.values()), dtype="int64")})


def vocabulary(
    docs: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS, least_occurrences: int = LEAST_OCCURRENCES
) -> DataFrame:
    """Words of Latin letters (A-Z in lower case) with their number of occurrences `n`.

    Null and empty texts have none. Repeated rows count each time.
    """
    counts = docs.select(text_column).mapInPandas(_count_words, "word string, n long")
    words = counts.filter(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= least_occurrences)


def _near_words(backwards: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The search within one task's words, written backwards or not."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        # Several parts of an ending may meet here: each word searches once.
        rows = rows.sort_values(["text", "indexed"]).drop_duplicates("text", keep="last", ignore_index=True)
        known, texts = rows[rows["indexed"]], rows["text"].tolist()
        near = np.zeros(len(rows), dtype=np.int64)
        best = np.full(len(rows), -1, dtype=np.int64)
        if len(known):
            indexed, counts = known["text"].tolist(), known["n"].to_numpy()
            plain = pd.Series([t[::-1] for t in indexed] if backwards else indexed)
            order = np.empty(len(plain), dtype=np.int64)
            order[sorted(range(len(plain)), key=plain.tolist().__getitem__)] = np.arange(len(plain))
            exact = [(len(t) + (not backwards)) // 2 for t in texts]
            for word, other in words_with_one_error(SuffixIndex(indexed), texts, exact):
                if backwards:
                    # Words that agree in their last half as well are found from there.
                    once = [not indexed[o].startswith(texts[w][: (len(texts[w]) + 1) // 2]) for w, o in zip(word, other)]
                    word, other = word[once], other[once]
                by_count = np.lexsort((order[other], -counts[other], word))
                found, first, number = np.unique(word[by_count], return_index=True, return_counts=True)
                near[found], best[found] = number, other[by_count][first]
            some = best >= 0
            rows.loc[some, "form"] = plain.to_numpy()[best[some]]
            rows.loc[some, "form_n"] = counts[best[some]]
        words = [t[::-1] for t in texts] if backwards else texts
        return pd.DataFrame({"word": words, "n": rows["n"], "n_near": near, "form": rows["form"], "form_n": rows["form_n"]})

    return search


def near_words(words: DataFrame, words_a_task: int = WORDS_A_TASK) -> DataFrame:
    """Each word with the number of words one letter from it (`n_near`) and the most
    frequent of them (`form`, `form_n`; ties: the first in code-point order).

    `words` has distinct words `word` of six or more letters with their counts `n`.
    """
    tasks = -(-words.count() // words_a_task) or 1
    found = None
    for backwards in (False, True):
        text = F.reverse("word") if backwards else F.col("word")
        rows = words.select(text.alias("text"), "n").withColumn("shared", F.right("text", F.lit(SHARED_LETTERS)))
        # An ending that fills a task by itself is indexed in parts; its words search them all.
        large = rows.groupBy("shared").count().filter(F.col("count") > words_a_task)
        parts = F.coalesce(F.ceil(F.col("count") / words_a_task), F.lit(1))
        dealt = rows.join(large, "shared", "left").select(
            "text", "n", "shared", F.pmod(F.xxhash64("text"), parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
        ).select(
            "text",
            "n",
            (F.col("own") == F.col("part")).alias("indexed"),
            F.lit(None).cast("string").alias("form"),
            F.lit(None).cast("double").alias("form_n"),
            F.pmod(F.xxhash64("shared", "part"), F.lit(tasks)).alias("task"),
        )
        near = dealt.repartition(tasks, "task").groupBy("task").applyInPandas(_near_words(backwards), "word string, n long, n_near long, form string, form_n double")
        found = near if found is None else found.union(near)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).cast("long").alias("less"), "form")))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Each word with the last of its chain of forms; every round doubles the steps taken."""
    now = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = stored(now.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The usual form of each word of a vocabulary.

    `words` has `word` and its count `n`; other columns are ignored. A word's `form` is
    the most frequent word one letter from it, if that is `dominance` times as frequent,
    else null; `form_n` is its count. `root` is where following forms ends, the word
    itself if it has no form. `n_near` counts all words one letter away. Rows with a null
    word or count, or with a word of fewer than six letters, are left out; repeated rows
    of a word add up.
    """
    usable = words.filter((F.length("word") >= LEAST_LETTERS) & F.col("n").isNotNull())
    distinct = stored(usable.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    near = near_words(distinct)
    usual = F.col("form_n") >= dominance * F.col("n")
    known = stored(near.withColumn("form", F.when(usual, F.col("form"))).withColumn("form_n", F.when(usual, F.col("form_n"))), "near-words")
    roots = _roots(known.filter("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
