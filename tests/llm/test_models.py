"""Text scores and toxicity, on small invented texts."""

import math
import random
from collections import Counter

import numpy as np

from admitflow.llm.language_model import PartialMatch, byte_runs, end_counts, score_texts


def test_probabilities_of_next_bytes_add_up_to_one():
    data, order = b"\0\0abracadabra abrakadabra\0", 2
    counts = Counter()
    for end in range(order, len(data)):
        for length in range(order + 1):
            counts[length, int.from_bytes(data[end - length : end + 1])] += 1
    columns = [np.array(x) for x in ([k[0] for k in counts], [k[1] for k in counts], list(counts.values()))]
    model = PartialMatch(order, *columns)
    for context in (b"ab", b"zz", b"ra", b"\0\0"):
        runs = (int.from_bytes(context) << 8) + np.arange(256)
        assert math.isclose((10 ** model.log10(runs)).sum(), 1.0, abs_tol=1e-9)


def test_text_scores(spark):
    texts = [(i, f"The cat  sat\ton mat {i % 3}", i % 4 == 0) for i in range(40)] + [(None, None, True), (7, "", None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, held boolean")
    scored = score_texts(rows, "held").collect()
    learned = Counter(w for _, t, held in texts if not held for w in [*(t or "").lower().split(), "\n"])
    total, distinct = sum(learned.values()), len(learned)
    assert len(scored) == len(texts)
    for row in scored:
        text = next(t or "" for i, t, _ in texts if i == row.doc_id and (row.n_tokens == 1) == (not t))
        words = [*text.lower().split(), "\n"]
        base = sum(math.log10((learned[w] + 1) / (total + distinct + 1)) for w in words)
        assert math.isclose(row.base_score, base, abs_tol=1e-9) and row.n_tokens == len(words)
        assert row.score < 0 and row.train_tokens == total
    assert score_texts(rows.limit(0), "held").count() == 0


def test_text_scores_use_every_count_of_the_corpus(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé ", k=6)) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=25)) for _ in range(60)] + [""]
    rows = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    for order in (1, 5):
        runs, _ = byte_runs([t.encode() for i, t in enumerate(texts) if i % 4], order)
        tables = end_counts(runs, np.ones(len(runs)), range(order + 1))
        model = PartialMatch(order, *map(np.concatenate, zip(*tables, strict=True)))
        for row in score_texts(rows.repartition(3), "held", order=order).collect():
            alone = model.log10(byte_runs([texts[row.doc_id].encode()], order)[0]).sum()
            assert math.isclose(row.score, alone, abs_tol=1e-6)
