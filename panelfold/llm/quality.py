"""Score text quality by how much better a dictionary of good text compresses it.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad.  A document is compressed with both, in short blocks so that
the dictionaries matter throughout a long text.  The difference between the two
sizes, divided by the length, is mapped to a score from 0 to 1 by a logistic
curve that is fitted on other labelled documents.

Only the text is scored.  Fitting reads at most ``max_labelled`` documents of
each label, chosen by a hash of their identifier, and trains each dictionary on at
most ``max_pieces`` blocks of their text; every document is scored whole.
Defined cases: missing and empty texts have no difference in size and get the
score of that; if either label is absent, every score is 0.5; repeated rows get
equal scores; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from ..sources.tables import read_table
from .common import stage_table

BLOCK = 1024
LEVEL = 3
DICTIONARY_BYTES = 1 << 16


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, difference: Column) -> Column:
        return 1 / (1 + F.exp(-(difference * self.slope + self.intercept)))


def blocks_of(text: bytes) -> list[bytes]:
    return [text[at : at + BLOCK] for at in range(0, len(text), BLOCK)]


def train_dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the pieces themselves where they are too few to train on."""
    try:
        size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 8)
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def size_difference(model: QualityModel, text: Column) -> Column:
    """Compressed size under the bad dictionary less that under the good one, per byte of text."""
    ship_package()

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = compressor(model.good), compressor(model.bad)
        for texts in batches:
            found = []
            for text in texts:
                blocks = blocks_of((text or "").encode())
                saved = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
                found.append(saved / max(1, sum(map(len, blocks))))
            yield pd.Series(found, dtype="float64")

    return difference(text)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression, by Newton's method with a slight penalty."""
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000, max_pieces: int = 10_000) -> QualityModel | None:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1) that have a text in ``docs``.

    Half of the chosen documents, by hash, train the dictionaries and the other half the curve.
    A dictionary is trained on the driver, from at most ``max_pieces`` blocks of 1024 characters of
    its label, chosen by hash; with more text than that, raise it to learn from all of the sample.
    """
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", F.col("quality").cast("int").alias("_good"))
    chosen = known.filter("_good = 1").orderBy(order).limit(max_labelled).unionByName(
        known.filter("_good = 0").orderBy(order).limit(max_labelled)
    )
    # At most twice max_labelled identifiers.
    sample = stage_table(
        docs.select("doc_id", F.col("text").cast("string").alias("_text")).join(F.broadcast(chosen), "doc_id")
        .withColumn("_trains", F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2)) == 0),
        "labelled",
    )
    pieces = sample.filter("_trains").select(
        "_good",
        F.explode(F.regexp_extract_all(F.coalesce("_text", F.lit("")), F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))).alias("_piece"),
    )
    by_label = [
        [r[0].encode() for r in pieces.filter(F.col("_good") == good).select("_piece").orderBy(F.xxhash64("_piece")).limit(max_pieces).collect()]
        for good in (1, 0)
    ]
    if not all(by_label):
        return None
    model = QualityModel(*map(train_dictionary, by_label))
    curve = sample.filter("not _trains").select("_good", size_difference(model, F.col("_text")).alias("x")).toPandas()
    if curve["_good"].nunique() < 2:
        return None
    return QualityModel(model.good, model.bad, *fit_logistic(curve["x"].to_numpy(), curve["_good"].to_numpy(float)))


def with_quality_score(docs: DataFrame, model: QualityModel | None, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the likelihood, from 0 to 1, that its text would be labelled good."""
    if model is None:
        return docs.withColumn(out, F.lit(0.5))
    return docs.withColumn(out, model.probability(size_difference(model, F.col(text).cast("string"))))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    scored = with_quality_score(docs, fit_quality(docs, labels.filter(~is_held_out())))
    return scored.withColumn("held_out", is_held_out()).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_job(spark, data_dir: str) -> DataFrame:
    """Each document's quality score, and whether its label was kept out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, read_table(spark, data_dir, "labels")).select("doc_id", "held_out", "score", "predicted")
