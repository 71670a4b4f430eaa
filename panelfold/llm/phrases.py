"""Find phrases whose words stand together far more often than apart.

Everything is counted by stripes: each prefix of two words holds a counter of
the words that follow it, up to a phrase's length, with an empty word where the
piece of text ends.  A task builds the stripes of its texts and sends them in
packed arrays; equal prefixes meet and their counters are added up.  One stripe
then gives the counts of its prefix, of all its extensions, and of their
prefixes, so each text is sent once, whatever the length of phrase.

A stripe belongs to one task by its prefix.  Where both words are very common
(at least one word in a thousand, so there are at most a thousand such words),
the stripe is dealt out by its next word, and by the one after that if needed;
the totals of its parts are added up at the end.

A phrase is no more frequent than its words, so rare words end a piece of text
too.  Tasks know them by a table of bits of fixed size, in which words share bits;
one that is taken for frequent costs time and changes nothing.

Only phrases that are frequent enough leave the stripes.  Scores and the phrases
that longer ones make redundant come from joins among those.

Defined cases: a missing or empty text has no words; a missing language is
``und``; repeated rows count as often as they stand there; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from ..sources.tables import read_table
from .common import UPPER, stage_table
from .words import SHARD_BYTES, byte_class, expand, find_words, slices, squeeze, text_bytes

LONGEST = 4
WORDS_PER_SEND = 2_000_000
WORDS_PER_GROUP = 2_000_000
COMMON_SHARE = 1000
HASH_BITS = 25  # of a 4 MB table
COUNT = pa.schema({"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})
PACKET = "lang string, part int, words binary, entries binary, counts binary"

BREAKS = ".,;:!?\n\x0b\x0c\r"
IN_WORD = byte_class("".join(chr(c) for c in range(128) if chr(c) not in BREAKS + " \t"))
IS_BREAK = np.isin(np.arange(256), list(BREAKS.encode()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[list(UPPER.encode())] += 32


@dataclass
class Sent:
    """Words of one language in text order: distinct words and their hashes, and each word's number and place.

    Places of neighbours differ by one, those of words in different pieces of text by more.
    """

    distinct: pa.Array
    hash: np.ndarray
    word: np.ndarray
    place: np.ndarray


def bit_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def words_by_language(batches: Iterator[pa.RecordBatch], frequent: np.ndarray | None = None) -> Iterator[tuple[str, Sent]]:
    """The words of ``lang, text`` rows, or those with a bit in ``frequent``, a few million at a time."""
    held: dict[str, list[tuple[pa.Array, np.ndarray, np.ndarray]]] = {}
    n = places = 0

    def sent() -> Iterator[tuple[str, Sent]]:
        for lang, parts in held.items():
            texts, hashes, place = zip(*parts)
            encoded = pa.concat_arrays(texts).dictionary_encode()
            word, hash_of = encoded.indices.to_numpy(), np.empty(len(encoded.dictionary), dtype=np.uint64)
            hash_of[word] = np.concatenate(hashes)
            yield lang, Sent(encoded.dictionary, hash_of, word, np.concatenate(place))

    for batch in batches:
        for part in slices(batch, "text", SHARD_BYTES):
            data, offsets = text_bytes(part.column("text"))
            words = find_words(data, offsets, IN_WORD, lower=True)
            text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            place = np.arange(places, places + len(text)) + text + np.cumsum(IS_BREAK[data])[words.start]
            places += len(text) + part.num_rows + len(data)
            ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
            letters = pa.py_buffer(LOWER[data[IN_WORD[data]]])
            written = pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(ends), letters])
            langs = part.column("lang").dictionary_encode()
            chosen = np.arange(len(text)) if frequent is None else np.flatnonzero(frequent[bit_of(words.hash)])
            lang_of = langs.indices.to_numpy()[text[chosen]]
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = chosen[lang_of == code]
                if len(own):
                    held.setdefault(lang, []).append((written.take(pa.array(own)), words.hash[own], place[own]))
            n += len(chosen)
            if n >= WORDS_PER_SEND:
                yield from sent()
                held, n = {}, 0
    yield from sent()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words in words_by_language(batches):
        n = np.bincount(words.word, minlength=len(words.distinct))
        columns = [pa.array([lang] * len(n), pa.string()), words.distinct.cast(pa.large_string()).cast(pa.string()), pa.array(n)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(bit_of(words.hash))], names=[*COUNT.names, "bit"])


def add_up(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stripes merged element by element: distinct rows of ``entries`` in order, and the sum of each one's counts."""
    halves = [entries[:, k].astype(np.uint64) << np.uint64(32) | entries[:, k + 1] for k in (0, 2)]
    order = np.lexsort(halves[::-1])
    entries = entries[order]
    opens = np.flatnonzero(np.append(True, (entries[1:] != entries[:-1]).any(axis=1)))
    return entries[opens], np.add.reduceat(counts[order], opens)


def owner(entries: np.ndarray, hashes: np.ndarray, common: np.ndarray, parts: int) -> np.ndarray:
    """The part that each entry goes to: by its first two words, and by further ones while all before are common."""
    key = hashes[entries[:, 0]] * np.uint64(3) + hashes[entries[:, 1]]
    split = common[entries[:, 0]] & common[entries[:, 1]]
    for k in range(2, LONGEST):
        key = np.where(split, key * np.uint64(3) + hashes[entries[:, k]], key)
        split &= common[entries[:, k]]
    return (key ^ key >> np.uint64(32)) % np.uint64(parts)


def frequent_bits(words: DataFrame) -> np.ndarray:
    """Whether any of ``words`` has each bit."""
    position = F.col("bit") + 1
    maps = words.groupBy(F.bitmap_bucket_number(position).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)))
    table = np.zeros((1 << HASH_BITS) // 8, dtype=np.uint8)
    for at, bits in maps.toLocalIterator():  # one row for each 4 kB of the table
        table[(at - 1) * len(bits) : at * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return np.unpackbits(table, bitorder="little").view(bool)


def stripe_packets(lang: str, words: Sent, common: set[bytes], parts: int) -> Iterator[dict]:
    """The stripes of some texts, by the part that adds them up."""
    distinct = [b"", *words.distinct.to_pylist()]
    hashes = np.insert(words.hash, 0, 0)
    n = len(words.word)
    pairs = np.flatnonzero(np.diff(words.place) == 1)
    entries = np.zeros((len(pairs), LONGEST), dtype=np.uint32)
    for k in range(LONGEST):
        after = np.minimum(pairs + k, n - 1)
        entries[:, k] = np.where(words.place[after] - words.place[pairs] == k, words.word[after] + 1, 0)
    if not len(pairs):
        return
    entries, counts = add_up(entries, np.ones(len(entries), dtype=np.int64))
    part = owner(entries, hashes, np.array([w in common for w in distinct]), parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[p] : cuts[p + 1]]
        used, numbered = np.unique(entries[own], return_inverse=True)
        yield {
            "lang": lang,
            "part": p,
            "words": b" ".join([distinct[w] for w in used.tolist()]),
            "entries": squeeze(numbered.astype(np.uint32).ravel()),
            "counts": squeeze(counts[own]),
        }


def merge_packets(packets: pa.Table, common: dict[str, set[bytes]], least: int) -> pa.Table:
    """Counts of the phrases in the stripes of one part, if frequent there or spread over several parts."""
    lang, words, sent, times = (packets[c].to_pylist() for c in ("lang", "words", "entries", "counts"))
    lists = [w.split(b" ") for w in words]
    encoded = pa.array([w for words in lists for w in words], pa.binary()).dictionary_encode()
    distinct, number = encoded.dictionary.to_pylist(), encoded.indices.to_numpy().astype(np.uint32)
    starts = np.cumsum([0, *map(len, lists)])
    entries = np.concatenate([number[at + expand(e, "u4").astype(np.int64)] for at, e in zip(starts, sent)])
    entries, counts = add_up(entries.reshape(-1, LONGEST), np.concatenate([expand(c, "i8") for c in times]))
    is_common = np.array([w in common.get(lang[0], ()) for w in distinct])
    is_word = np.array([w != b"" for w in distinct])
    phrases, n = [], []
    for length in range(2, LONGEST + 1):
        opens = np.flatnonzero(np.append(True, (entries[1:, :length] != entries[:-1, :length]).any(axis=1)))
        total, first = np.add.reduceat(counts, opens), entries[opens, :length]
        spread = is_common[first].all(axis=1) if length < LONGEST else False
        found = is_word[first[:, -1]] & (spread | (total >= least))
        phrases += [b" ".join([distinct[w] for w in words]).decode() for words in first[found].tolist()]
        n += total[found].tolist()
    return pa.table([pa.array(c, t) for c, t in zip((lang[:1] * len(n), phrases, n), COUNT.types)], schema=COUNT)


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all phrases of up to four words that stand at least ``least`` times, and ``lang, n`` of all words."""
    ship_package()
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    counted = texts.mapInArrow(count_words, "lang string, phrase string, n long, bit long").groupBy("lang", "phrase")
    words = stage_table(counted.agg(F.sum("n").alias("n"), F.first("bit").alias("bit")), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    common: dict[str, set[bytes]] = {}
    for r in words.filter(F.col("n") * COMMON_SHARE >= total).collect():  # at most COMMON_SHARE rows
        common.setdefault(r["lang"], set()).add(r["phrase"].encode())
    parts = 1 + total // WORDS_PER_GROUP
    often = words.filter(F.col("n") >= least)
    packed = np.packbits(frequent_bits(often))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"lang": pa.string(), "part": pa.int32(), "words": pa.binary(), "entries": pa.binary(), "counts": pa.binary()}
        for lang, sent in words_by_language(batches, np.unpackbits(packed).view(bool)):
            yield pa.RecordBatch.from_pylist(list(stripe_packets(lang, sent, common.get(lang, set()), parts)), pa.schema(kinds))

    def merge(packets: pa.Table) -> pa.Table:
        return merge_packets(packets, common, least)

    merged = texts.mapInArrow(build, PACKET).groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, n long")
    longer = merged.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return often.drop("bit").unionByName(longer.filter(F.col("n") >= least)), sizes


def collocations(docs: DataFrame, least: int = 30, redundant: float = 0.8, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language, with ``a`` occurrences against ``l`` and ``r`` of their two halves.

    The score is a million times the share of ``a`` in the mean of ``l`` and ``r``, for the cut of the
    phrase that gives the lowest.  A phrase goes if a longer one holds it in ``redundant`` of its places.
    """
    found, sizes = phrase_counts(docs, least)
    counts = stage_table(found.withColumn("words", F.split("phrase", " ")), "phrases")
    phrases = counts.filter(F.size("words") > 1).withColumnRenamed("n", "a")

    def part_of(first, length) -> F.Column:
        return F.array_join(F.slice("words", first, length), " ")

    size = F.size("words")
    shorter = F.explode(F.array(part_of(1, size - 1), part_of(2, size - 1))).alias("phrase")
    held = phrases.filter(size > 2).select("lang", "a", shorter).groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    hundredths = round(100 * redundant)
    kept = phrases.join(held, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("_longer").cast("decimal(30,0)") < hundredths * F.col("a").cast("decimal(30,0)"), F.lit(True))
    )
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part_of(1, F.col("k")).alias("_left"), part_of(F.col("k") + 1, size - F.col("k")).alias("_right")
    )
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn(
        "score", F.expr("(2000000 * cast(a as decimal(25,0))) div (cast(l as decimal(25,0)) + r)")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
    rows = lowest.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share of a language first, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    near = rows.withColumn("_share", share).withColumn("_near", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*best)))
    ranked = near.filter(F.col("_near") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.filter(F.col("rank") <= most).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
