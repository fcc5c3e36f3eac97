"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from oddsboard.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def direct(docs, items, top):
    counts = [(i, Counter(words(t))) for i, t, _ in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(words(text)) if w in c)
            if score > 0:
                scores.append((-score, i is None, i))
        yield from [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:top])]


@pytest.mark.parametrize("item_bytes", [4 << 20, 100])  # one block of items, or many
def test_best_documents(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(ranking, "ITEM_BYTES", item_bytes)
    pick = random.Random(4)
    stock = ["a", "B", "b", "c1", "é", "É", "x-y", "漢字", "\x00", " ", "w w w", "Ab", *[f"v{i}" for i in range(30)]]
    text = lambda sizes: " ".join(pick.choice(stock) for _ in range(pick.choice(sizes)))
    docs = [(i, text([1, 2, 3, 20]), 0) for i in range(300)] + [(i, "a b c1", 0) for i in range(1000, 1050)]  # a class of many members
    docs += [(900, None, 0), (901, "", 0), (None, "a b", 0), (None, "a b", 0), (5, "a b", 0), (902, "!!", 0), (903, "b " * 30_000, 0)]
    items = [(i, text([0, 1, 5, 9])) for i in range(20)] + [(50, None), (50, "a b"), (None, "a b")]
    df, wanted = spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(items, "item_id long, text string")
    for top in (10, 3):
        assert Counter(map(tuple, ranking.search(df, wanted, top=top).collect())) == Counter(direct(docs, items, top))
    assert ranking.search(df.limit(0), wanted).count() == ranking.search(df, wanted.limit(0)).count() == 0
