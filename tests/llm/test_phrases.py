"""Phrase mining against counts of every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from arrivalcast.llm.phrases import find_collocations


def by_counting(rows, min_count, percent, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        own = counts[lang or "und"]
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = [w for w in re.split("[ \t]", piece) if w]
            for k in (1, 2, 3):
                own.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        longer = [p for p, c in own.items() if len(p) == 3 and c >= min_count]
        hidden = {part for p in longer for part in (p[:2], p[1:]) if 100 * own[p] >= percent * own[part]}
        found = []
        for p, a in own.items():
            if len(p) > 1 and a >= min_count and p not in hidden:
                score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_brute_force(spark, top):
    draw = random.Random(5)
    vocabulary = ["The", "cat", "sat", "on", "mat", "É", "語", "a b", "x,", "y.", "z\n", "\t"] + [f"w{i}" for i in range(30)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    rows = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(vocabulary, k=draw.randrange(80))) + passage * draw.randrange(3))
            for _ in range(150)]
    rows += [("en", None), ("en", ""), ("en", "same " * 3000), ("en", " , ;")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(5)
    found = sorted(tuple(r) for r in find_collocations(table, "text", "lang", top=top).collect())
    assert found == by_counting(rows, 10, 50, top)


def test_an_empty_table_has_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string"), "text", "lang").count() == 0
