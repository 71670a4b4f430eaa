"""Packing, sharding, decontamination, quality, extraction and archives."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelfold.llm import quality
from panelfold.llm.decontaminate import hit_words, remove_benchmark_passages, with_contamination
from panelfold.llm.html import extract_main_text, main_text
from panelfold.llm.packing import WordTokens, best_fit_plan, default_tokenizer, pack_documents
from panelfold.llm.quality import score_quality
from panelfold.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from panelfold.llm.warc import read_archives, with_first_capture, write_archives



def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, default_tokenizer(), capacity=64, keep_ids=True).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in texts.items():
        assert sum((ids for _, ids in sorted(pieces[i])), []) == tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_new_words_are_tokenised_in_few_texts():
    # Invented words; those of the last text hold the control character that parts words.
    texts = [" ".join(f"word{i}.Ab" for i in range(500)), "it's new: word7.Ab", "", "a\x01b \x01 c"]
    tokenizer = Tokenizer.from_file(default_tokenizer())

    class Counting:
        encode, n = tokenizer.encode, 0

        def encode_batch_fast(self, batch, **options):
            self.n += len(batch)
            return tokenizer.encode_batch_fast(batch, **options)

    counting = Counting()
    known = WordTokens(counting)
    for text in texts:
        (ids,) = known.of_texts(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert counting.n < 10


def test_plan_is_best_fit_decreasing():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 120))]
        rooms: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in rooms if r >= n]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 30) - n)
        counts = {n: lengths.count(n) for n in set(lengths)}
        plan = best_fit_plan(counts, 30)
        used = set()
        for k, (n, rank, first, each, _) in enumerate(plan):
            to = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == n else counts[n]
            used |= {first + (r - rank) // each for r in range(rank, to)}
        assert len(used) == len(rooms)


def test_shards_are_exact_and_uniform(docs, texts):
    rows = shuffle_into_shards(docs, 7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    sizes = [len(s) for s in shards.values()]
    assert len(rows) == len(texts) and len(shards) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    matrix = np.array(communication_matrix([50, 0, 33, 1000], 7, seed=1))
    assert matrix.sum(axis=1).tolist() == [50, 0, 33, 1000] and np.ptp(matrix.sum(axis=0)) <= 1
    rng = np.random.default_rng(1)
    ours = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    theirs = rng.hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(ours) - 6) < 0.05 and abs(np.std(ours) - theirs.std()) < 0.05


def test_contamination_equals_plain_search(spark, docs, texts):
    source = ALNUM.findall(texts[max(texts, key=lambda i: len(texts[i] or ""))])
    items = [("a", re.sub("[a-z]", lambda m: m[0].upper(), " ".join(source[50:75]))), ("b", "-".join(source[70:82])), ("c", source[3]), ("c", "nowhere"),
             ("d", None), ("e", "!"), (None, " ".join(source[90:93]))]
    phrases = defaultdict(set)
    for name, t in items:
        words = ALNUM.findall(lower(t))
        for a in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[a : a + 10])].add(name or "")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (32 << 20, 100):  # the small size searches the items in several blocks
        found = with_contamination(docs, benchmark, block_bytes=block_bytes).withColumn("n_hit", hit_words())
        for r in found.collect():
            words, hit, names = ALNUM.findall(lower(texts[r.doc_id])), set(), set()
            for phrase, owners in phrases.items():
                for a in range(len(words) - len(phrase) + 1):
                    if tuple(words[a : a + len(phrase)]) == phrase:
                        hit |= set(range(a, a + len(phrase)))
                        names |= owners
            assert (r.contamination.n_words, r.n_hit, r.contamination.items) == (len(words), len(hit), sorted(names))
    cleaned = remove_benchmark_passages(docs, benchmark.filter("item_id = 'a'"))
    changed = {r.doc_id for r in cleaned.collect() if r.text != texts[r.doc_id]}
    assert changed and all(" ".join(source[50:60]) in " ".join(ALNUM.findall(texts[i])) for i in changed)


def test_quality_is_learned_from_text(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 7))) for _ in range(300)]
    rows = [(i, i % 2, " ".join(rng.choice(words) + ("" if i % 2 else "$%&"[i % 3] * 3) for _ in range(80))) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "own") for i, _, t in rows] + [(600, None, "own"), (601, "", "own")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, q, _ in rows] + [(9999, 1), (601, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    held = [i for i, *_ in rows if found[i].held_out]
    assert len(held) > 60 and np.mean([found[i].predicted == i % 2 for i in held]) > 0.97
    assert found[600].score == found[601].score and all(0 <= r.score <= 1 for r in found.values())
    assert {r.score for r in score_quality(docs, labels.filter("quality = 1")).collect()} == {0.5}


def test_dictionaries_learn_from_as_many_blocks_as_asked(spark, monkeypatch):
    used = []
    monkeypatch.setattr(quality, "train_dictionary", lambda pieces: used.append(len(pieces)) or b"".join(pieces)[-1000:])
    docs = spark.createDataFrame([(i, f"{i} word " * 1000) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    for max_pieces in (5, 10_000):
        quality.fit_quality(docs, labels, max_pieces=max_pieces)
    assert used[:2] == [5, 5] and min(used[2:]) > 20


def page(content: str) -> str:
    return (
        "<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><ul><li><a href='/'>Home</a>"
        f"</ul></nav><div class='ad'>Buy this thing now</div><article>{content}</article><footer>All rights kept</footer>"
    )


def test_main_text_of_pages(spark):
    article = "<h1>Head</h1><p>One &amp; two<br>three <b>bo</b>ld.<p>Some  more\nwords here.</p><div class='comments'>First!</div><form>Name <input></form><aside>See also</aside><p>End.</p>"
    rows = [(1, page(article)), (2, None), (3, ""), (4, "<nav>Menu only</nav>"), (5, "plain text"), (6, page("<p>Other words stand here today.</p>"))]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found == {
        1: "Head\n\nOne & two three bold.\n\nSome more words here.\n\nEnd.", 2: "", 3: "", 4: "", 5: "plain text",
        6: "Other words stand here today.",
    }
    assert main_text("a < b <p", {}) == "a < b <p"


def test_main_text_of_pages_that_mark_no_content():
    # Made-up weights, as learned where these elements stand outside <article> only.
    weights = {"p": -13.0, "div": 9.9, "ul": 9.6, "li": 9.6, "a": 9.6, "nav": 9.6, "div.offer": 9.4}
    menu = "<nav><ul><li><a href='/'>Home page</a></li></ul></nav><ul><li><a href='/b'>Shop</a></li></ul>"
    article = "<p>Take these with <a href='/x'>the big bag</a> today:</p><ul><li>Bread</li><li>Salt</li><li>Two eggs</li></ul>"
    expected = "Take these with the big bag today:\n\nBread\n\nSalt\n\nTwo eggs"
    offer = "<div class='offer'>Buy this thing right now</div><footer>All rights kept</footer>"
    for start, end in (("<div id='content'>", "</div>"), ("", ""), ("<main></main><div>", "</div>")):
        assert main_text(f"<body>{menu}{start}{article}{end}{offer}</body>", weights) == expected


@pytest.fixture()
def archive(spark, tmp_path):
    body = [f"<p>page {i} " + "é words " * 30 for i in range(8)]
    rows = [(i, f"http://x.example/{i} a", body[i % 5]) for i in range(8)] + [(8, None, None), (9, "u", "short"), (10, "u", "short")]
    pages = with_first_capture(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    records = pages.selectExpr("page_id record_id", "url", "html payload", "refers_to").orderBy("page_id").coalesce(1)
    return rows, write_archives(records, f"file://{tmp_path}/archives")


def test_archives_round_trip(archive):
    rows, archives = archive
    found = {r.record_id: r for r in read_archives(archives).collect()}
    for i, _, html in rows:
        r = found[str(i)]
        repeat = i in (5, 6, 7)
        assert (r.record_type, r.refers_to) == (("revisit", str(i - 5)) if repeat else ("response", None))
        assert r.payload_bytes == len((html or "").encode()) and bytes(r.payload or b"").decode() == ("" if repeat else html or "")


def test_damaged_archives_are_salvaged(spark, archive, tmp_path):
    _, archives = archive
    whole = sorted(read_archives(archives).collect(), key=lambda r: r.start)
    data = bytearray(open(whole[0].path.removeprefix("file://"), "rb").read())
    data[whole[2].start + 40] ^= 0xFF  # deliberately corrupted for the test
    data = data[: whole[-1].stop - 5]
    (tmp_path / "bad.warc.gz").write_bytes(data)
    plain = b"".join(  # the same damage in an archive without compression
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-page:%d>\r\nContent-Length: %d\r\n\r\nabc\r\n\r\n" % (i, 9 if i == 1 else 3)
        for i in range(4)
    )
    (tmp_path / "bad.warc").write_bytes(b"junk" + plain)
    (tmp_path / "empty.warc").write_bytes(b"")
    paths = spark.createDataFrame([(f"file://{tmp_path}/{n}",) for n in ("bad.warc.gz", "bad.warc", "empty.warc")], "path string")
    entries = defaultdict(list)
    for r in read_archives(paths).collect():
        entries[os.path.basename(r.path)].append(r)
    squeezed = entries["bad.warc.gz"]
    assert {r.record_id for r in squeezed if r.problem is None} == {r.record_id for r in whole} - {whole[2].record_id, whole[-1].record_id}
    assert {(r.start, r.stop) for r in squeezed if r.problem} == {(whole[2].start, whole[2].stop), (whole[-1].start, len(data))}
    assert [r.record_id for r in sorted(entries["bad.warc"], key=lambda r: r.start) if r.problem is None] == ["0", "2", "3"]
    assert sum(r.problem is not None for r in entries["bad.warc"]) == 2


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, html string")
    results = [
        pack_documents(no_docs, default_tokenizer()), shuffle_into_shards(no_docs, 3), with_contamination(no_docs, items),
        score_quality(no_docs, labels), extract_main_text(pages), with_first_capture(pages),
    ]
    assert all(r.collect() == [] for r in results)
