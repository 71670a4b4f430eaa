"""Count the tokens of texts, tokenising only what is not a token as a whole.

Tokens of the model never reach across the start of a run of spaces, so a text
falls into pre-tokens, spaces with the word behind them, that can be counted one
by one.  Before the job starts, every such string of the vocabulary is encoded
alone; those that give one token are the whole tokens.  A task adds one for each
of them and lets the library merge only the other pre-tokens, each once as long
as it remembers it.

The model is a SentencePiece file whose tokens keep spaces as they are, which is
checked.  Defined cases: a missing or empty text has no tokens; strings that
look like special tokens are ordinary text; repeated rows get equal counts; an
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ..functions.shipping import ship_package
from ..sources.tables import read_table

SPACE = "▁"  # stands for a space in the vocabulary
PRE_TOKEN = re.compile(" +[^ ]*")
BEFORE_PRE_TOKEN = re.compile("[^ ](?= )")
CHARACTERS_AT_ONCE = 1 << 20
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64


def whole_tokens(model: bytes) -> list[str]:
    """The pre-tokens, written with spaces, that the model encodes as one token."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    pieces = [p.piece for p in spec.pieces if p.type == p.NORMAL]
    normal = spec.normalizer_spec
    if (
        normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix
        or any(p.type == p.USER_DEFINED for p in spec.pieces) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
    ):
        raise ValueError("tokens of this model may reach across spaces or change the text")
    encoder = SentencePieceProcessor(model_proto=model)
    alone = [p.replace(SPACE, " ") for p in pieces if p[0] == SPACE and p != SPACE]
    # The encoder puts a space before each text, so it gets the string without its first one.
    counts = map(len, encoder.encode([p[1:] for p in alone], num_threads=1))
    return [" ", *(p for p, n in zip(alone, counts) if n == 1)]


class TokensOf(dict):
    """Tokens by pre-token: one for whole tokens, what the library says for others."""

    def __init__(self, model: bytes, whole: list[str]):
        self.encoder, self.whole = SentencePieceProcessor(model_proto=model), whole
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.whole, 1))

    def __missing__(self, pre_token: str) -> int:
        n = len(self.encoder.encode(pre_token[1:]))
        if len(pre_token) <= LONGEST_REMEMBERED:
            if len(self) > REMEMBERED:
                self.forget()
            self[pre_token] = n
        return n

    def count(self, text: str) -> int:
        spaced = " " * bool(text) + text.replace(SPACE, " ")
        n = at = 0
        while at < len(spaced):
            cut = BEFORE_PRE_TOKEN.search(spaced, at + CHARACTERS_AT_ONCE)
            to = cut.end() if cut else len(spaced)
            n += sum(map(self.__getitem__, PRE_TOKEN.findall(spaced, at, to)))
            at = to
        return n


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens of ``text``, without begin and end tokens."""
    ship_package()
    model = Path(model_file).read_bytes()
    whole = whole_tokens(model)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = TokensOf(model, whole)
        for texts in batches:
            yield pd.Series([tokens.count(t or "") for t in texts], dtype="int64")

    return count(text.cast("string"))


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` of UTF-8, ``n_tokens``, and ``over_limit`` where those are more than ``limit``."""
    n_bytes = F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long")
    counted = docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count(F.col(text), model_file)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts_job(spark, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than 4096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, model_file or default_model()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
