"""Vector codes against plain integer arithmetic."""

from __future__ import annotations

import random
from math import floor, inf, nan

import numpy as np

from panelfold.llm.vector_codes import compress_vectors, exact_products

COLUMNS = "vec_id long, embedding array<float>, code string, label int"


def plain_codes(vectors: dict[int, list[float]], parts: int, size: int, rounds: int):
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [tuple(floor(256 * x) for x in v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:size]] for p in range(parts)]

    def closest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[closest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else e for m, e in zip(members, book)]
    found = {i: [closest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_plain_arithmetic(spark):
    rng = random.Random(7)
    for scale in (1.0, 300_000.0):
        vectors = {i: [float(np.float32(rng.gauss(0, scale))) for _ in range(12)] for i in range(300)}
        vectors |= {i: vectors[5] for i in range(300, 340)}
        rows = [(i, v, "own", None) for i, v in vectors.items()] + [(-1, None, None, 1), (-2, [None] * 12, "", 1), (-3, [nan] * 12, "", 1), (-4, [inf] * 12, "", 1)]
        coded, books = compress_vectors(spark.createDataFrame(rows, COLUMNS).repartition(5), parts=4, size=9)
        expected, plain_books = plain_codes(vectors, 4, 9, 2)
        assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
        assert books.tolist() == [list(map(list, b)) for b in plain_books]


def test_few_short_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], None, 1), (1, [1.0, 2.0, 3.0], None, 1), (2, [], None, 1), (3, [1e30], None, 1)]
    coded, books = compress_vectors(spark.createDataFrame(rows, COLUMNS), parts=2)
    assert books.shape == (2, 4, 2) and [r.error for r in coded.orderBy("vec_id").collect()] == [0, 0, 0, 0]
    coded, _ = compress_vectors(spark.createDataFrame([], COLUMNS))
    assert coded.collect() == []


def test_products_are_exact_beyond_float64():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 30), 1 << 30, (2, 50, 6))
    assert exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()
