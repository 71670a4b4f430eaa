"""Small made-up corpora for the text operators."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, source string, n_lines long, shard string, score string, _doc string"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Texts with shared lines and passages, copies, near copies, odd white space, and one very long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    passage, line = prose(60), "A line that many documents hold"
    texts: list[str | None] = [None, "", " \t\n", "\n\n", "one", "one", "tie a\nb", "tie a\n b "]
    for i in range(60):
        text = "\n".join(prose(rng.randint(1, 40)) for _ in range(rng.randint(1, 6)))
        if i % 3 == 0:
            text = f"{line.upper() if i % 2 else line}\n{text}\n  {line} \n"
        if i % 7 == 0:
            text += " " + passage.replace(" ", "\x0b" if i % 2 else "  ", 3) + " " + prose(5)
        texts.append(text)
    texts += [texts[20], texts[20], texts[21] + " ", texts[22].replace("a", "A", 1), prose(6000), (passage + "\n") * 4]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    ids = list(range(len(made_up_texts())))
    random.Random(1).shuffle(ids)
    return dict(zip(ids, made_up_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, some named like results of the operators."""
    rows = [(i, t, None, 7, "own", "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
