"""Phrase scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from panelfold.llm import phrases
from panelfold.llm.phrases import collocations


def plain_collocations(rows, least: int, most: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            longer = (q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * f[q] >= 80 * a for q in longer):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        total = sum(n for p, n in f.items() if len(p) == 1)
        result |= {(lang, i + 1, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most])}
    return result


@pytest.mark.parametrize("common_share", [1000, 8])
def test_collocations_equal_plain_counting(spark, monkeypatch, common_share):
    monkeypatch.setattr(phrases, "WORDS_PER_SEND", 3000)
    monkeypatch.setattr(phrases, "WORDS_PER_GROUP", 4000)
    monkeypatch.setattr(phrases, "COMMON_SHARE", common_share)
    rng = random.Random(11)
    words = ["the", "The", "of", "é", "New York", "san\tfrancisco", "x", "a b c d e", "漢", "it's", "|"] + [f"w{i}" for i in range(30)]
    rows = [(None, None), ("en", ""), ("en", " . \n"), ("fr", "one"), ("en", "hot pair " * 3000)]
    for _ in range(400):
        text = "".join(rng.choice(words[:11] if rng.random() < 0.7 else words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(60))
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    rows += rows[10:40]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    assert {tuple(r) for r in collocations(docs, least=5, most=150).collect()} == plain_collocations(rows, 5, 150)


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
