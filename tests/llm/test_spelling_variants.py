"""Spelling variants against all single changes of every word."""

import random
from collections import Counter

import pytest

from admitflow.llm.spelling_variants import near_words, spelling_variants, vocabulary
from admitflow.llm.suffix_index import SuffixIndex, words_with_one_error


def one_letter_away(word, letters):
    cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
    put = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (cut | put | {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}) - {word}


def invented_words(seed, letters, shortest, longest, number):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(shortest, longest))) for _ in range(number)})


@pytest.mark.parametrize("seed", range(20))
def test_search_finds_each_word_with_one_error_before_the_exact_end(seed):
    words = invented_words(seed, "abç\U0001f600", 1, 6, 80)
    asked = invented_words(seed + 100, "abçx", 1, 6, 40)
    exact = [len(w) // 2 for w in asked]
    pairs = [(asked[w], words[o]) for a, b in words_with_one_error(SuffixIndex(words), asked, exact) for w, o in zip(a, b)]
    wanted = set()
    for word, end in zip(asked, exact):
        head, tail = word[: len(word) - end], word[len(word) - end :]
        wanted |= {(word, w) for w in words if w.endswith(tail) and w[: len(w) - end] in one_letter_away(head, "abç\U0001f600")}
    assert len(pairs) == len(set(pairs)) and set(pairs) == wanted


@pytest.mark.parametrize("words_a_task", [7, 100_000])
def test_near_words_and_forms(spark, words_a_task):
    rng = random.Random(7)
    counts = {w: rng.choice([5, 6, 30, 150, 800]) for w in invented_words(9, "abé", 6, 8, 900)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    wanted = {}
    for word in counts:
        near = sorted((-counts[w], w) for w in one_letter_away(word, "abé") if w in counts)
        wanted[word] = (len(near), near[0][1], -near[0][0]) if near else (0, None, None)
    assert {r.word: (r.n_near, r.form, r.form_n) for r in near_words(df, words_a_task).collect()} == wanted
    for r in spelling_variants(df).collect():
        near, form, form_n = wanted[r.word]
        form = form if form and form_n >= 5 * counts[r.word] else None
        root = r.word
        while wanted[root][1] and wanted[root][2] >= 5 * counts[root]:
            root = wanted[root][1]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (counts[r.word], near, form, form_n if form else None, root)


def test_vocabulary_and_odd_rows(spark):
    texts = ["Ábcdef abcdef1ABCDEF ÁBCDEF", None, "", "abcdef-abcdef", "short x×yzabc", "ABCDEF " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {r.word: r.n for r in vocabulary(docs, least_occurrences=1).collect()}
    assert found == Counter({"abcdef": 7, "Ábcdef": 2, "x×yzabc": 1})
    rows = [("abcdef", 3), ("abcdef", 4), ("abcdeg", 100), (None, 5), ("abc", 9), ("abcdeh", None)]
    variants = spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert sorted((r.word, r.n, r.n_near, r.root) for r in variants.collect()) == [("abcdef", 7, 1, "abcdeg"), ("abcdeg", 100, 1, "abcdeg")]
    assert spelling_variants(vocabulary(docs.limit(0))).count() == 0
