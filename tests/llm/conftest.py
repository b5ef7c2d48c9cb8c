"""Small corpora made up for the tests, with odd rows in them."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sa", "no") for b in ("da", "pe", "li", "so", "vu", "ne", "")]
SCHEMA = "doc_id long, text string, lang string, score string, owner long"


def prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, periodic text, empty and null texts, a repeated row and null ids."""
    shared = prose(1, 70)
    rows = [(i, prose(100 + i, 30 + 7 * i)) for i in range(20)]
    rows += [(30, rows[3][1]), (31, rows[3][1].replace("ka", "xo", 1)), (5_000_000_000, rows[3][1])]
    rows += [(40 + i, f"{prose(200 + i, 12)} {shared} {prose(300 + i, 9)}") for i in range(6)]
    rows += [(50, "la la " * 200), (51, "la la " * 150), (52, f"{shared}\n{shared}\n{shared}"), (53, "é ü " * 90)]
    rows += [(60, None), (61, ""), (62, " \n\t "), (63, "!!! 42"), (64, "word"), (None, prose(103, 51)), (None, None)]
    return rows + [rows[4], rows[4]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The made-up corpus with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx" if (i or 0) % 2 else None, "s", 7) for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
