"""Near-duplicate classes by b-bit MinHash against a comparison of all pairs; texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tablewright.llm.minhash import estimated_similarity, minima, pack_low_bits, similar_documents

SCHEMA = "doc_id long, text string, node string, doc string, n string, meet string"


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgÄé") for _ in range(4))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(40)]
    base = [word() for _ in range(60)]
    for _ in range(50):  # one large group of near copies, some of them just over and some just under the limit
        copy = list(base)
        for _ in range(rng.randint(1, 5)):
            copy[rng.randrange(60)] = word()
        texts.append(" ".join(copy))
    texts += texts[:5] + [texts[6].upper().replace(" ", " \t\n"), "one", "ONE", "two", "", None, " \n", "x " * 500]
    return texts + [" ".join(word() for _ in range(30_000))]


def expected(rows: list[tuple[int, str | None]], words: int) -> Counter:
    sets = []
    for _, text in rows:
        found = (text or "").encode().lower().split()
        runs = [tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
        sets.append(set(runs))
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return Counter((key, len(sets[i]), least[find(i)], least[find(i)] == key) for i, (key, _) in enumerate(rows))


@pytest.mark.parametrize("words,block", [(2, 4_000), (2, 12), (5, 4_000)])
def test_classes_match_all_pairs(spark, words, block):
    rows = list(enumerate(made_texts(), start=100))
    rows += [rows[3], rows[50], (rows[7][0], "another text under a repeated id")]
    docs = spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], SCHEMA).repartition(3)
    got = Counter(tuple(r) for r in similar_documents(docs, words=words, block=block).collect())
    assert got == expected(rows, words)


def test_empty_table_has_no_classes(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_are_corrected_for_chance_agreement():
    rng = np.random.default_rng(1)
    for share in (0.0, 0.5, 0.8, 1.0):
        sets = []
        for _ in range(200):
            common = rng.integers(0, 1 << 63, int(300 * share), dtype=np.uint64)
            rest = rng.integers(0, 1 << 63, 300 - len(common), dtype=np.uint64)
            half = len(rest) // 2
            sets += [np.concatenate([common, rest[:half]]), np.concatenate([common, rest[half:]])]
        low = pack_low_bits(minima(sets))
        assert abs(estimated_similarity(low[::2], low[1::2]).mean() - share) < 0.02
