"""Deduplication operators against plain Python over the whole corpus."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import xxhash

from panelfold.llm.components import connected_components
from panelfold.llm.exact_dedup import equal_texts
from panelfold.llm.line_dedup import drop_repeated_lines
from panelfold.llm.passages import remove_repeated_passages, unique_windows, window_packets
from panelfold.llm.simhash import Forest, close_links, keep_one_per_group, link_close, near_duplicate_groups, simhash
from panelfold.llm.words import expand

WHITE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_lines_stay_in_the_largest_document(docs, texts):
    held = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key := lower(line.strip(WHITE))) >= 20:
                held[key].add(i)
    keeper = {k: max(v) for k, v in held.items() if len(v) >= 3}
    assert keeper
    result = drop_repeated_lines(docs)
    assert set(result.columns) == {*docs.columns, "n_dropped"}
    for r in result.collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if keeper.get(lower(x.strip(WHITE)), r.doc_id) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_lines_of_repeated_rows_and_missing_identifiers(spark):
    line = "a line of more than twenty characters"
    rows = [(None, line), (1, line), (2, line + "\nx"), (2, line + "\nx"), (2, "y")]
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in result.collect()) == [
        (0, ""), (1, ""), (2, line + "\nx"), (2, line + "\nx"), (2, "y")
    ]


def test_equal_texts_form_one_group(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(f"[{WHITE}]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    for block_bytes in (16, 4096):  # the small size takes many rounds of pairing
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in equal_texts(docs, block_bytes).collect()}
        assert found == expected


def test_equal_texts_returns_repeated_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "abcd"), (None, "x"), (None, "x"), (3, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (1, 4096):
        found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in equal_texts(docs, block_bytes).collect())
        assert found == {
            (1, 1, 4, True): 1, (1, 1, 4, False): 2, (2, 1, 4, False): 1, (None, None, 2, True): 1, (None, None, 2, False): 1, (3, 3, 1, True): 1
        }


def test_a_window_repeated_by_one_sender_is_sent_once():
    hashes = np.array([7] * 1000 + [5, 9, 11], dtype=np.uint64) << np.uint64(40)
    doc = np.arange(len(hashes))
    first, second = (list(window_packets(doc + 10_000, h, doc[: len(h)], doc[: len(h)], 0)) for h in (hashes, hashes[-1:]))
    assert len(expand(first[0]["start"], "u4")) == 3
    assert sorted(unique_windows(pd.DataFrame(first + second))["key"]) == [11_000, 11_001]


def test_repeated_passages_go_everywhere(docs, texts):
    words = {i: re.findall(f"[^{WHITE}]+", t or "") for i, t in texts.items()}
    for window in (35, 8):
        starts = Counter(tuple(w[a : a + window]) for w in words.values() for a in range(len(w) - window + 1))
        for r in remove_repeated_passages(docs, window).collect():
            own = words[r.doc_id]
            gone = {
                a + k for a in range(len(own) - window + 1) if starts[tuple(own[a : a + window])] > 1 for k in range(window)
            }
            assert (r.n_words, r.n_removed) == (len(own), len(gone))
            assert r.text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_near_duplicates_equal_all_pairs(docs, texts):
    print_of = {}
    for i, t in texts.items():
        words = re.findall(f"[^{WHITE}]+", lower(t or ""))
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        print_of[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (print_of[i] ^ print_of[j]).bit_count() <= 4) for i in texts}
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {
        i: (print_of[i], group[i]) for i in texts
    }
    kept = keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert kept.columns == docs.columns


def test_one_row_stays_without_or_with_repeated_identifiers(spark):
    one, two, three, four = ("red green blue", "sun moon star", "salt bread milk", "north south west")
    rows = [(5, one, 1), (None, one, 2), (4, two, 3), (4, two, 3), (4, two, 4), (None, three, 5), (None, three, 6), (None, four, 7), (6, None, 8), (6, "", 9)]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, n long"))
    assert kept.columns == ["doc_id", "text", "n"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, four), (0, three), (4, two), (5, one), (6, "")]


def test_vantage_point_tree_loses_no_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 60, 3), dtype=np.uint64)
    points = np.unique(np.concatenate([(centres[:, None] ^ np.bitwise_or.reduce(flips, axis=2)).ravel(), centres]))
    expected = Forest(len(points))
    expected.unite(*np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4))
    roots = expected.roots(np.arange(len(points)))
    found = Forest(len(points))
    link_close(points, 4, found)
    assert (found.roots(np.arange(len(points))) == roots).all()

    frame = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "point long")
    pairs = np.array([(r.a, r.b) for r in close_links(frame, 4).collect()], dtype=np.int64).view(np.uint64)
    spread = Forest(len(points))
    spread.unite(np.searchsorted(points, pairs[:, 0]), np.searchsorted(points, pairs[:, 1]))
    assert (spread.roots(np.arange(len(points))) == roots).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)}


def test_simhash_of_short_texts():
    assert simhash(b"", 4) == simhash(b" \n", 4) == 0
    assert simhash(b"One  two", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", seed=42)


def test_empty_tables(no_docs):
    for operator in (drop_repeated_lines, equal_texts, remove_repeated_passages, near_duplicate_groups, keep_one_per_group):
        assert operator(no_docs).collect() == []
