"""Pack tokenised documents into training sequences of fixed length with little waste.

Each document is tokenised and closed by an end token.  Only documents longer
than a sequence are cut.  The pieces are packed by best-fit decreasing: longest
first, each into the open sequence with the least room that still holds it,
which a segment tree over remaining capacities finds in logarithmic time.

A piece's place depends on its length alone, so the driver packs the histogram
of lengths, which has at most as many rows as a sequence has tokens, whatever
the size of the corpus.  Pieces of one length are interchangeable: Spark numbers
them, and the plan says which numbers go to which sequences.  The result is the
one that best-fit decreasing gives over the whole corpus at once.

A worker tokenises each distinct word once for all its tasks, as far as its memory
goes, which is right for tokenizers whose tokens never reach across white space.  It
reads texts in parts of about 2 MB.  Defined cases: a missing or empty text is one
end token; repeated rows are packed like any other; an empty table gives an empty
result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from ..sources.tables import read_table
from .common import stage_table
from .words import NOT_WHITE, find_words, slices, text_bytes

WORDS_AT_ONCE = 10_000
# A control character that texts hardly ever have, as a word of its own.
MARKER = b" \x01 "
PART_BYTES = 2 << 20
KNOWN_TOKENS = 6_000_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids by word hash, for the words that a worker has met so far.

    Once more than ``KNOWN_TOKENS`` ids are held, the words of the next part start afresh.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        mark = tokenizer.encode(MARKER.decode(), add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)
        self.first = self.count = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype="<u4")

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of ``words``, one after the other, and the number of ids of each.

        One text of many words costs far less than as many texts, so a marker word stands behind each of them.
        Should a word have the marker's token itself, all are tokenised one by one.
        """
        if self.mark is not None:
            text = (MARKER.join(words) + MARKER).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            at = np.flatnonzero(ids == self.mark)
            if len(at) == len(words):
                return np.delete(ids, at), np.diff(at, prepend=-1) - 1
        each = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return np.array([i for own in each for i in own], dtype="<u4"), np.array([len(own) for own in each], dtype=np.int64)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add new words, whose ``hashes`` rise."""
        if not words:
            return
        found = [self.encode(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]
        ids, counts = (np.concatenate(parts) for parts in zip(*found))
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, np.cumsum(counts) - counts + len(self.ids))
        self.count = np.insert(self.count, at, counts)
        self.ids = np.concatenate([self.ids, ids])

    def of_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; only words not met before are tokenised."""
        data, offsets = text_bytes(texts)
        words = find_words(data, offsets, NOT_WHITE)
        if len(self.ids) > KNOWN_TOKENS:
            self.forget()
        distinct, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        places, text = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist()), data.tobytes()
        self.learn(distinct[new], [text[a:b] for a, b in places])
        known = np.searchsorted(self.hashes, distinct)[which]
        first, sizes = self.first[known], self.count[known]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.arange(stops[-1]) + np.repeat(first - stops[:-1], sizes)]
        bounds = stops[words.first].tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield flat[a:b]


@lru_cache(maxsize=1)
def known_words(tokenizer: str, changed: int) -> WordTokens:
    """What this worker's tasks know of the words of the ``tokenizer`` file, which was ``changed`` at that time."""
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_file(tokenizer))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: its place in the document, length and checksum.

    ``docs`` has ``doc_id`` and ``text``.  With ``keep_ids`` the token ids come along as ``ids``.
    """
    ship_package()
    end = np.uint32(end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        known = known_words(tokenizer, os.stat(tokenizer).st_mtime_ns)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][: 5 + keep_ids]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                rows = []
                for doc, ids in zip(part.column("doc_id").to_pylist(), known.of_texts(part.column("text"))):
                    ids = np.append(ids, end)
                    for piece, at in enumerate(range(0, len(ids), capacity)):
                        own = ids[at : at + capacity]
                        row = (doc, piece, at, len(own), zlib.crc32(own.tobytes()))
                        rows.append((*row, own.view("<i4")) if keep_ids else row)
                columns = list(zip(*rows)) or [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, PIECE + ", ids array<int>" * keep_ids
    )


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.any_open[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        if not self.any_open[node]:
            while node > 1 and (node % 2 or not self.any_open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.any_open[2 * node])
        return node - self.leaves


def best_fit_plan(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``length, from_rank, sequence, per_sequence, offset``.

    Pieces ``from_rank`` on (up to the length's next row) fill consecutive
    sequences from ``sequence``, ``per_sequence`` in each, from ``offset``.
    """
    open_, plan, sequences = OpenSequences(capacity), [], 0
    for length in sorted(lengths, reverse=True):
        rank, count = 0, lengths[length]
        while rank < count:
            room = open_.tightest(length)
            if room is None:
                room, first, n = capacity, sequences, -(-(count - rank) // (capacity // length))
                sequences += n
            else:
                first, n = open_.take(room)
            # Once a piece is in, the same sequence is the tightest for the next one of its length.
            each = room // length
            full = min(n, (count - rank) // each)
            plan.append((length, rank, first, each, capacity - room))
            rank += full * each
            open_.add(room - each * length, first, full)
            rest = 0
            if full < n and rank < count:
                rest = 1
                open_.add(room - (count - rank) * length, first + full, 1)
                rank = count
            open_.add(room, first + full + rest, n - full - rest)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``doc_id``, ``piece`` and ``length``."""
    spark = pieces.sparkSession
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs: dict[int, list] = {}
    for length, *run in best_fit_plan(lengths, capacity):
        runs.setdefault(length, []).append(tuple(run))
    plan = spark.createDataFrame(
        [(length, [r[0] for r in rows], rows) for length, rows in runs.items()],
        "length long, _ranks array<long>, _runs array<struct<rank:long,sequence:long,each:long,offset:long>>",
    )
    # A length that very many pieces have is numbered in several tasks, each from where the one before ends.
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    shared = pieces.withColumn("_share", share)
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shared.groupBy("length", "_share").count().select(
        "length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    own = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = (
        shared.withColumn("_own", F.row_number().over(own) - 1)
        .join(starts, ["length", "_share"])
        .withColumn("_rank", F.col("_start") + F.col("_own"))
        .join(F.broadcast(plan), "length")  # at most one row per length, so at most ``capacity``
        .withColumn("_run", F.get("_runs", F.size(F.filter("_ranks", lambda r: r <= F.col("_rank"))) - 1))
    )
    beyond = F.col("_rank") - F.col("_run.rank")
    return ranked.select(
        *pieces.columns,
        (F.col("_run.sequence") + F.floor(beyond / F.col("_run.each"))).alias("sequence_id"),
        (F.col("_run.offset") + beyond % F.col("_run.each") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack_pieces(stage_table(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces"), capacity)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The packing plan of all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer or default_tokenizer())
