"""Remove passages of ``window`` or more words that stand anywhere else in the corpus.

A word goes when some window of ``window`` consecutive words around it also
starts at another place, in the same document or another.  Every copy loses the
passage.  Windows are judged on the texts as they come in.

1. Each text is cut into reference blocks of about half a window, end to end,
   so every repeated window holds a whole block.  The blocks are the index.
2. Every window of a block's length, at every word, probes the index.  A block
   met at two places or more is an anchor.
3. Around anchors, full windows are compared, which extends each hit to the
   longest repeat and throws out blocks that repeat alone.  Only the windows
   that turn out unique travel back to their documents.

Probes and windows are hashes, grouped by their leading bits and sent in packed
arrays: what a task repeats a million times is sent once.  Windows are
compared by more than 64 bits of hash.  Rows that agree in identifier and text
are copies of each other, so both lose all repeated words.  A missing text has
no words; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.shipping import ship_package
from ..sources.tables import read_table
from .common import stage_table, text_or_empty
from .words import SHARD_BYTES, NOT_WHITE, expand, find_words, slices, squeeze, text_bytes, window_hashes

WORDS_PER_GROUP = 2_000_000
WORDS_PER_SEND = 4_000_000
PROBE = "part int, probes binary, repeated binary, block_hash binary, block_doc binary, block_at binary"
WINDOW = "part int, repeated binary, hashes binary, docs binary, doc binary, start binary"


def inner_windows(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` windows over all words lie within one text."""
    fits = np.ones(n, dtype=bool)
    for end in first[1:-1]:
        fits[max(0, end - length + 1) : end] = False
    return fits


def part_bounds(sorted_hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each group of equal leading bits begins."""
    tops = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, dtype=np.uint64)
    return np.append(np.searchsorted(sorted_hashes, tops), len(sorted_hashes))


def shorten(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The 32 bits that follow the leading ones."""
    return (hashes << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)


def probe_packets(keys: np.ndarray, hashes: np.ndarray, blocks: tuple[np.ndarray, np.ndarray, np.ndarray], bits: int) -> Iterator[dict]:
    """All probes of some texts and their reference blocks, by leading bits."""
    hashes = np.sort(hashes)
    opens = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    times = np.diff(opens, append=len(hashes))
    once, twice = hashes[opens], hashes[opens[times > 1]]
    order = np.argsort(blocks[0])
    block_hash, block_doc, block_at = (b[order] for b in blocks)
    cuts = [part_bounds(x, bits) for x in (once, twice, block_hash)]
    for part in range(1 << bits):
        p, t, b = (slice(c[part], c[part + 1]) for c in cuts)
        if p.stop > p.start:
            yield {
                "part": part,
                "probes": squeeze(np.diff(shorten(once[p], bits), prepend=np.uint32(0))),
                "repeated": squeeze(np.diff(shorten(twice[t], bits), prepend=np.uint32(0))),
                "block_hash": squeeze(shorten(block_hash[b], bits)),
                "block_doc": squeeze(keys[block_doc[b]]),
                "block_at": squeeze(block_at[b].astype(np.uint32)),
            }


def anchors(packets: pd.DataFrame) -> pd.DataFrame:
    """The reference blocks of one group that some other place repeats."""
    places = np.sort(np.concatenate(
        [np.cumsum(expand(p, "u4"), dtype=np.uint32) for column in ("probes", "repeated") for p in packets[column]]
    ))
    block, doc, at = (
        np.concatenate([expand(p, kind) for p in packets[column]])
        for column, kind in (("block_hash", "u4"), ("block_doc", "i8"), ("block_at", "u4"))
    )
    # A value sent twice, by two senders or as repeated by one, stands at two places at least.
    again = np.searchsorted(places, block, side="right") - np.searchsorted(places, block) > 1
    return pd.DataFrame({"key": doc[again], "at": at[again].astype(np.int32)})


def window_packets(keys: np.ndarray, hashes: np.ndarray, doc: np.ndarray, start: np.ndarray, bits: int) -> Iterator[dict]:
    """Windows near anchors by leading bits: those at one place with the document and word they start at, others once."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    opens = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    times = np.diff(opens, append=len(hashes))
    repeated, once = hashes[opens[times > 1]], opens[times == 1]
    hashes, doc, start = hashes[once], doc[order[once]], start[order[once]]
    cuts, others = part_bounds(hashes, bits), part_bounds(repeated, bits)
    for part in range(1 << bits):
        own, other = slice(cuts[part], cuts[part + 1]), slice(others[part], others[part + 1])
        if own.stop > own.start or other.stop > other.start:
            docs, place = np.unique(doc[own], return_inverse=True)
            yield {
                "part": part,
                "repeated": squeeze(np.diff(repeated[other], prepend=np.uint64(0))),
                "hashes": squeeze(np.diff(hashes[own], prepend=np.uint64(0))),
                "docs": squeeze(keys[docs]),
                "doc": squeeze(place.astype(np.uint32)),
                "start": squeeze(start[own].astype(np.uint32)),
            }


def unique_windows(packets: pd.DataFrame) -> pd.DataFrame:
    """The windows of one group that stand at one place only."""
    hashes = np.concatenate([np.cumsum(expand(p, "u8"), dtype=np.uint64) for column in ("hashes", "repeated") for p in packets[column]])
    key = np.concatenate([expand(k, "i8")[expand(d, "u4")] for k, d in zip(packets["docs"], packets["doc"])])
    start = np.concatenate([expand(s, "u4") for s in packets["start"]])
    order = np.argsort(hashes)
    new = np.diff(hashes[order], prepend=~hashes[order][:1]) != 0
    alone = order[new & np.append(new[1:], True)]
    alone = alone[alone < len(key)]  # behind these stand the windows that one sender repeats
    return pd.DataFrame({"key": key[alone], "at": start[alone].astype(np.int32)})


def near_anchors(at: np.ndarray, step: int, windows: int) -> np.ndarray:
    """Starts of the full windows that hold one of the reference blocks ``at``, of ``windows`` in the text."""
    near = np.zeros(windows + 1, dtype=np.int64)
    np.add.at(near, np.clip(at * step - step + 1, 0, windows), 1)
    np.add.at(near, np.clip(at * step + 1, 0, windows), -1)
    return np.cumsum(near[:-1]) > 0


def to_batch(packets: Iterator[dict], columns: str) -> pa.RecordBatch:
    """Packets as a batch whose columns are ``part`` and binary ones."""
    names = [c.split()[0] for c in columns.split(", ")]
    schema = pa.schema([(n, pa.int32() if n == "part" else pa.binary()) for n in names])
    return pa.RecordBatch.from_pylist(list(packets), schema)


def without_repeats(text: str | None, at: np.ndarray, alone: np.ndarray, window: int, step: int) -> tuple[str, int, int]:
    """The text's remaining words, how many it had, and how many went."""
    words = (text or "").encode().split()
    windows = len(words) - window + 1
    if not len(at) or windows < 1:
        return b" ".join(words).decode(), len(words), 0
    repeated = near_anchors(at, step, windows)
    repeated[alone] = False
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:windows] += repeated
    edges[window : window + windows] -= repeated
    stays = np.cumsum(edges[:-1]) == 0
    return b" ".join(compress(words, stays.tolist())).decode(), len(words), int((~stays).sum())


def remove_repeated_passages(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``text`` reduced to its unrepeated words, joined by one space, and ``n_words``, ``n_removed``."""
    ship_package()
    step = (window + 1) // 2
    keyed = docs.drop("n_words", "n_removed").withColumn("_key", F.xxhash64(doc_id, text_or_empty(text)))
    size = keyed.agg(F.sum(F.octet_length(text_or_empty(text)))).first()[0] or 0
    bits = max(0, int(size // 6 // WORDS_PER_GROUP).bit_length())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def send() -> pa.RecordBatch:
            keys, hashes, *blocks = (np.concatenate(x) for x in zip(*held))
            return to_batch(probe_packets(keys, hashes, tuple(blocks), bits), PROBE)

        texts = 0
        for batch in batches:
            for part in slices(batch, "_text", SHARD_BYTES):
                words = find_words(*text_bytes(part.column("_text")), NOT_WHITE)
                hashes = window_hashes(words.hash, step)
                fits = inner_windows(words.first, step, len(hashes))
                doc = np.repeat(np.arange(part.num_rows), np.diff(words.first))[: len(hashes)]
                place = np.arange(len(hashes)) - words.first[doc]
                block = fits & (place % step == 0)
                keys = part.column("_key").to_numpy()
                held.append((keys, hashes[fits], hashes[block], doc[block] + texts, place[block] // step))
                texts += len(keys)
                n += len(hashes)
                if n >= WORDS_PER_SEND:
                    yield send()
                    held, n, texts = [], 0, 0
        if held:
            yield send()

    packets = keyed.select("_key", F.col(text).cast("string").alias("_text")).mapInArrow(probe, PROBE)
    found = stage_table(packets.groupBy("part").applyInPandas(anchors, "key long, at int"), "anchors")
    anchored = found.groupBy(F.col("key").alias("_key")).agg(F.collect_set("at").alias("_anchors"))
    joined = keyed.join(anchored.hint("shuffle_hash"), "_key", "left")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, texts = [], 0, 0

        def send() -> pa.RecordBatch:
            return to_batch(window_packets(*(np.concatenate(x) for x in zip(*held)), bits), WINDOW)

        for batch in batches:
            batch = batch.filter(batch.column("_anchors").is_valid())
            for part in slices(batch, text, SHARD_BYTES):
                words = find_words(*text_bytes(part.column(text)), NOT_WHITE)
                for at, key, a, b in zip(part.column("_anchors"), part.column("_key").to_pylist(), words.first, words.first[1:]):
                    hashes = window_hashes(words.hash[a:b], window)
                    start = np.flatnonzero(near_anchors(at.values.to_numpy(), step, len(hashes)))
                    held.append((np.array([key]), hashes[start], np.full(len(start), texts), start))
                    texts += 1
                    n += len(start)
                if n >= WORDS_PER_SEND:
                    yield send()
                    held, n, texts = [], 0, 0
        if n:
            yield send()

    windows = joined.mapInArrow(compare, WINDOW)
    alone = windows.groupBy("part").applyInPandas(unique_windows, "key long, at int")
    unique = alone.groupBy(F.col("key").alias("_key")).agg(F.collect_set("at").alias("_alone"))
    schema = T.StructType([*docs.drop("n_words", "n_removed").schema]).add("n_words", "long").add("n_removed", "long")
    schema[text].dataType, schema[text].nullable = T.StringType(), True

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, dtype=np.int64)
        for batch in batches:
            sets = [
                [np.array(v, dtype=np.int64) if v else none for v in batch.column(c).to_pylist()] for c in ("_anchors", "_alone")
            ]
            rows = [without_repeats(t, *at, window, step) for t, *at in zip(batch.column(text).to_pylist(), *sets)]
            kept, n_words, n_removed = zip(*rows) if rows else ((), (), ())
            columns = {f.name: batch.column(f.name) for f in schema if f.name in batch.schema.names}
            columns |= {text: pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return joined.join(unique.hint("shuffle_hash"), "_key", "left").mapInArrow(clean, schema)


def repeated_passages_job(spark, data_dir: str) -> DataFrame:
    """Per document: its words, how many stand in a repeated passage, and the SHA-256 of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
