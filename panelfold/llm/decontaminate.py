"""Find passages of benchmark items in training text, with an index of each training shard.

Words are runs of letters and digits, A-Z lower-cased.  An item's phrases are
its windows of ``window`` consecutive words; a shorter item is one phrase.  A
training word is hit when it lies in any occurrence of any phrase.

Each task indexes its shard of documents by an FM-index over words: the
Burrows-Wheeler transform in a wavelet tree.  All phrases are searched at once,
backwards word by word, and the occurrences are located from sampled suffix
positions and merged into spans.  A word that no item has cannot be part of an
occurrence, so only runs of benchmark words that are long enough are indexed.

Documents are never shuffled.  The benchmark goes to every task in blocks of at
most ``block_bytes``, each block being searched in all documents, so its size
is not limited.  Defined cases: a missing text has no words; an item without
words has no phrases; items that share an identifier count once, and one
without identifier is named by the empty string; repeated rows are found alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_package
from ..sources.tables import read_table
from .words import byte_class, find_words, slices, text_bytes

ALPHANUMERIC = byte_class("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")
SAMPLE = 8
SHARD_BYTES = 2 << 20
END, GAP, FIRST_WORD = 0, 1, 2
FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<string>>"


class WaveletTree:
    """Counts of any symbol before any position, one bit vector per binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for level in reversed(range(self.bits)):
            bit = symbols >> level & 1
            self.ones.append(np.insert(np.cumsum(bit, dtype=np.int32), 0, 0))
            self.zeros.append(len(symbols) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before its ``position``."""
        low, high = np.zeros_like(position), position
        for ones, zeros, level in zip(self.ones, self.zeros, reversed(range(self.bits))):
            one = (symbol >> level & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low


class FMIndex:
    """Full-text index of a sequence of symbols that ends with the only ``END``."""

    def __init__(self, text: np.ndarray):
        suffixes = sorted_suffixes(text)
        last = text[suffixes - 1]
        self.tree = WaveletTree(last)
        self.last = last
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = suffixes % SAMPLE == 0
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; phrases are rows, filled up on the left."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last))
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[live, -step]
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``: step back through the text to the nearest sample."""
        rows, steps = rows.copy(), np.zeros_like(rows)
        while len(away := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[away]]
            rows[away] = self.before[symbol] + self.tree.rank(symbol, rows[away])
            steps[away] += 1
        return self.samples[self.sample_at[rows]] + steps


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by ranking prefixes of doubling length."""
    rank, width = text.astype(np.int64), 1
    while True:
        following = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(rank)), dtype=np.int64)])
        values, rank = np.unique(rank * (len(text) + int(text.max()) + 2) + following, return_inverse=True)
        if len(values) == len(text):
            return np.argsort(rank)
        width *= 2


class Phrases:
    """The distinct phrases of a block of benchmark items, over the items' own vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = find_words(*text_bytes(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC, lower=True)
        self.vocabulary, symbols = np.unique(words.hash, return_inverse=True)
        rows, names = [], []
        for (name, _), a, b in zip(items, words.first, words.first[1:]):
            own = symbols[a:b] + FIRST_WORD
            for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                phrase = own[at : at + window]
                rows.append(np.pad(phrase, (window - len(phrase), 0)))
                names.append(name)
        self.items = sorted(set(names))
        self.rows, which = np.unique(np.array(rows, dtype=np.int64).reshape(-1, window), axis=0, return_inverse=True)
        self.lengths = (self.rows >= FIRST_WORD).sum(axis=1)
        pairs = sorted(zip(which.reshape(-1).tolist(), names))
        self.owners: list[set[str]] = [set() for _ in self.rows]
        for phrase, name in pairs:
            self.owners[phrase].add(name)
        self.shortest = int(self.lengths.min()) if len(self.rows) else 0

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's symbol, ``GAP`` for one that no item has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + FIRST_WORD, GAP)


def search_shard(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """Word count, merged word spans and items found, per text."""
    words = find_words(*text_bytes(texts), ALPHANUMERIC, lower=True)
    counts = np.diff(words.first)
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    items: list[set[str]] = [set() for _ in range(len(texts))]
    if not len(phrases.rows) or not len(words.hash):
        return counts, spans, items
    symbols = phrases.symbols(words.hash)
    known = symbols != GAP
    text_of = np.repeat(np.arange(len(texts)), counts)
    opens = known & ~(np.concatenate([[False], known[:-1]]) & (np.diff(text_of, prepend=-1) == 0))
    run = np.cumsum(opens)
    long_run = np.bincount(run[known], minlength=run[-1] + 1) >= phrases.shortest
    kept = np.flatnonzero(known & long_run[run])
    if not len(kept):
        return counts, spans, items
    # A gap before each run, so that no occurrence reaches from one run into the next.
    breaks = np.flatnonzero(np.diff(run[kept], prepend=-1))
    indexed = np.append(np.insert(symbols[kept], breaks, GAP), END)
    word_at = np.append(np.insert(kept, breaks, -1), -1)
    index = FMIndex(indexed)
    low, high = index.search(phrases.rows, phrases.lengths)
    found = np.repeat(np.arange(len(low)), high - low)
    if not len(found):
        return counts, spans, items
    rows = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
    first = word_at[index.locate(rows)]
    for text, phrase in set(zip(text_of[first].tolist(), found.tolist())):
        items[text] |= phrases.owners[phrase]
    cover = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + phrases.lengths[found], -1)
    hit = np.cumsum(cover[:-1]) > 0
    edge = np.diff(text_of, prepend=-1) != 0
    starts = np.flatnonzero(hit & (~np.concatenate([[False], hit[:-1]]) | edge))
    stops = np.flatnonzero(hit & (~np.append(hit[1:], False) | np.append(edge[1:], True))) + 1
    for a, b in zip(starts.tolist(), stops.tolist()):
        text = text_of[a]
        spans[text].append((a - int(words.first[text]), b - int(words.first[text])))
    return counts, spans, items


def merge_spans(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted([*a, *b]):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", out: str = "contamination",
    block_bytes: int = 32 << 20, cut: bool = False,
) -> DataFrame:
    """``docs`` with ``out``: its word count, the word spans that benchmark items cover, and those items.

    ``benchmark`` has ``item_id`` and ``text``.  With ``cut``, the spans are also cut out of ``text``.
    """
    ship_package()
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    schema = T.StructType([f for f in docs.schema if f.name != out]).add(out, T.DataType.fromDDL(FOUND))
    found = docs.drop(out).withColumn(out, F.lit(None).cast(FOUND))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).filter("text is not null")
        phrases = Phrases([tuple(r) for r in own.collect()], window)

        def search(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases, cut: bool = cut and block == blocks - 1) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text, SHARD_BYTES):
                    rows = []
                    earlier = part.column(out).to_pylist()
                    for was, n, spans, names in zip(earlier, *search_shard(part.column(text), phrases)):
                        if was:
                            spans = merge_spans(spans, [(s["start"], s["stop"]) for s in was["spans"]])
                            names = names | set(was["items"])
                        rows.append({"n_words": int(n), "spans": [{"start": a, "stop": b} for a, b in spans], "items": sorted(names)})
                    at = part.schema.get_field_index(out)
                    part = part.set_column(at, part.schema.field(at), pa.array(rows, part.schema.field(at).type))
                    if cut:
                        texts = [cut_spans(t, r["spans"]) if r["spans"] else t for t, r in zip(part.column(text).to_pylist(), rows)]
                        at = part.schema.get_field_index(text)
                        part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
                    yield part

        found = found.mapInArrow(search, schema)
    return found


def hit_words(out: str = "contamination"):
    """Words that lie in any span."""
    return F.aggregate(F.col(out)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def cut_spans(text: str, spans: list[dict]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        kept.append(text[at : words[span["start"]][0]])
        at = words[span["stop"] - 1][1]
    return "".join([*kept, text[at:]])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; the rest of a text stays as it is."""
    return with_contamination(docs, benchmark, window, text, "_contamination", cut=True).drop("_contamination")


def contamination_job(spark, data_dir: str) -> DataFrame:
    """Each document's overlap with the benchmark: words hit and items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_contamination(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "contamination", hit_words().alias("n_hit"))
    items = F.col("contamination.items")
    return found.select(
        "doc_id", "contamination.n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
