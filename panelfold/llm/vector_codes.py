"""Compress vectors to short codes by a codebook for each stretch of components.

Components are fixed-point integers, ``floor(256 * x)``, and every step is exact:
the same vectors give the same codes on any machine and in any order.  A vector
is cut into equal parts.  Each part's codebook starts from the vectors with the
smallest identifiers; a round assigns every part to its nearest entry, ties to
the first, and moves each entry to the floor of its parts' mean.

Distances come from matrix products.  Those run in float64, which is exact below
2^53, so integers are first split into limbs small enough for that; the partial
products are put together again in int64.

Rounds read the vectors where they lie.  A task sends only sums by entry, and the
driver holds only the codebooks.  Defined cases: a vector that is missing, or
holds a missing or non-finite component, is dropped; shorter vectors count as
filled up with zeros; components are clamped to where every distance fits 64
bits, about 740,000 for 64 components; with fewer vectors than entries there are
fewer entries; repeated rows stay; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.grouping import with_totals
from ..functions.shipping import ship_package
from ..sources.tables import read_table
from .common import stage_table

ROWS_AT_ONCE = 8192


def limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as a sum of float64 limbs, the k-th to be multiplied by ``2 ** (k * bits)``."""
    low = []
    while np.abs(numbers).max(initial=0) >> bits:
        low.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*low, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, right whenever the results fit 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of each point, and its squared distance."""
    distance = (entries**2).sum(axis=1) - 2 * exact_products(points, entries) + (points**2).sum(axis=1)[:, None]
    chosen = distance.argmin(axis=1)
    return chosen, distance[np.arange(len(points)), chosen]


def fixed_point(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as integers of shape ``(rows, parts, width)``."""
    lengths = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), parts * width))
    filled[np.arange(parts * width) < lengths[:, None]] = vectors.flatten().to_numpy()
    most = isqrt((2**63 - 1) // (4 * parts * width))
    return np.clip(np.floor(filled * 256), -most, most).astype(np.int64).reshape(len(vectors), parts, width)


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.filter(F.col(vector).isNotNull() & finite)


def move_entries(vectors: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round over all vectors; an entry without parts stays."""
    parts, size, width = books.shape
    names = [f"s{k}" for k in range(width)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, 1 + width), dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = fixed_point(batch.column(0).slice(at, ROWS_AT_ONCE), parts, width)
                for part in range(parts):
                    chosen, _ = nearest(rows[:, part], books[part])
                    np.add.at(total, part * size + chosen, np.insert(rows[:, part], 0, 1, axis=1))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *total[used].T)], names=["entry", "n", *names])

    schema = ", ".join(f"{name} long" for name in ["entry", "n", *names])
    added = vectors.select(vector).mapInArrow(sums, schema).groupBy("entry").agg(*[F.sum(c).alias(c) for c in ["n", *names]])
    moved = books.reshape(parts * size, width).copy()
    for entry, n, *total in added.collect():  # at most one row per entry
        moved[entry] = np.array(total) // n
    return moved.reshape(books.shape)


def fit_codebooks(vectors: DataFrame, vec_id: str, vector: str, parts: int = 16, size: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks of shape ``(parts, entries, components)`` for vectors without missing components."""
    ship_package()
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = vectors.select(vec_id, vector).orderBy(vec_id, vector).limit(size).select(vector).collect()
    start = pa.array([r[0] for r in first], pa.list_(pa.float64()))
    books = fixed_point(start, parts, width).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = move_entries(vectors, vector, books)
    return books


def encode_vectors(vectors: DataFrame, vector: str, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part's entry, and ``error``, its squared distance in 1/256 units."""
    ship_package()
    parts, _, width = books.shape
    others = [c for c in vectors.columns if c not in ("code", "error")]
    schema = T.StructType([vectors.schema[c] for c in others]).add("code", "string").add("error", "long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                rows = fixed_point(batch.column(vector), parts, width)
                codes, errors = zip(*[nearest(rows[:, part], books[part]) for part in range(parts)])
                digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                columns = [batch.column(c) for c in others]
                code = [digits[k : k + 2 * parts] for k in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(code, pa.string()), pa.array(sum(errors))], names=schema.names)

    return vectors.mapInArrow(encode, schema)


def compress_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16, size: int = 64, rounds: int = 2
) -> tuple[DataFrame, np.ndarray]:
    """The usable vectors with ``code`` and ``error``, and the codebooks (of at most 256 entries) to decode them with."""
    usable = usable_vectors(vectors, vector)
    books = fit_codebooks(usable, vec_id, vector, parts, size, rounds)
    return encode_vectors(usable, vector, books), books


def vector_codes_job(spark, data_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its label's embeddings, and a checksum of the codebooks."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    rows = stage_table(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    return with_totals(rows, ["label"], label_error=F.sum("error")).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
