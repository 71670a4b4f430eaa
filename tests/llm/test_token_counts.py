"""Token counts against the tokenizer library itself."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from panelfold.llm import token_counts
from panelfold.llm.token_counts import TokensOf, default_model, whole_tokens, with_token_counts

BITS = ["a", "the", "ing", " ", "  ", "▁", "\n", "\t", "\r", "<s>", "<unk>", "<0x0A>", "é", "漢", "\x00", "😀", "1", ".", "\xa0"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model())


def test_counts_equal_the_library(spark, docs, texts, no_docs, library):
    rows = with_token_counts(docs, default_model(), limit=500).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 500)
    assert with_token_counts(no_docs, default_model()).collect() == []


def test_counts_of_odd_texts_and_small_memory(library, monkeypatch):
    monkeypatch.setattr(token_counts, "CHARACTERS_AT_ONCE", 5)
    monkeypatch.setattr(token_counts, "REMEMBERED", 0)
    model = Path(default_model()).read_bytes()
    tokens = TokensOf(model, whole_tokens(model)[:1000])
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(BITS, k=rng.randint(0, 12)))
        assert tokens.count(text) == len(library.encode(text)), repr(text)
    long = "x" * 100_000 + " y" * 100_000
    assert tokens.count(long) == len(library.encode(long))
