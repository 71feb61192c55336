"""Phrase mining against a brute-force version, over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kestrel.llm import phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                counts[lang].update(tuple(words[i : i + n]) for n in range(1, 5) if i + n <= len(words))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i : i + n]]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        ranked = sorted(ranked)[:top]
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("route_bytes", [10**7, 300])
def test_collocations_equal_brute_force(spark, route_bytes):
    pick = random.Random(3)
    rows = [(pick.choice(["en", "de", None]), " ".join(pick.choices(["a", "B", "b", "É", "the\tend", "of.", "x,", "long" * 9, "\n"], k=pick.randint(0, 60))), 1, "x") for _ in range(80)]
    rows += [("en", "a very common line of words", 1, "x")] * 60 + [("en", None, 1, "x"), (None, "", 1, "x"), ("fr", " \n.", 1, "x"), ("en", "a b " * 20_000, 1, "x")]
    docs = spark.createDataFrame(rows, "lang string, text string, rank long, phrase string").repartition(4)
    found = phrases.collocations(docs, least=5, top=40, route_bytes=route_bytes)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 5, 40)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
