"""Repeated word passages across documents by recompression.

Rounds of naming shrink each text: runs of one symbol get a common name, then neighbouring symbols of which the
first is of the left half and the second of the right half. Names are hashes of what they stand for, so the same
words get the same names in every document, except near the ends of a passage. Each window of words is filed under
the highest symbol that its own words decide; documents that share that symbol are then compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import ODD, SPACE, StretchHashes, hash_words, read_documents, table_of
from carteira.llm.repeats import Runs, collect_runs, cover, remove_repeats, repeated_ranges, texts_of

WINDOW = 13
ROUNDS = 1
_KEPT = pa.schema([("owner", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * ODD
    return x ^ x >> np.uint64(29)


def name_symbols(words: np.ndarray, size: np.ndarray, row: np.ndarray, rounds: int = ROUNDS):
    """Symbols named in each round, as (bytes named, first word, end); the words from first to end decide the name.

    ``row`` numbers the text of each word; a symbol whose neighbour lies in another text is decided by no window
    and is left out.
    """
    name, text = words, row
    begin, end = np.arange(len(words)), np.arange(len(words)) + 1
    yield size, begin, end
    for number in range(1, rounds + 1):
        # A run ends where the symbol changes, which the symbols beside it show.
        starts = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1])))
        length = np.diff(np.append(starts, len(name)))
        before, after = np.maximum(starts - 1, 0), np.minimum(starts + length, len(name) - 1)
        begin = np.where((starts > 0) & (text[before] == text[starts]), begin[before], -1 << 40)
        end = np.where((starts + length < len(name)) & (text[after] == text[starts]), end[after], 1 << 40)
        size = size[starts] * length
        name, text = _mixed(name[starts] + length.astype(np.uint64) * ODD), text[starts]
        # A pair needs nothing beyond its two symbols; a single one needs to see that it has no partner.
        left = (name * np.uint64(2 * number + 1) >> np.uint64(40) & np.uint64(1)).astype(bool)
        pairs = np.flatnonzero(left[:-1] & ~left[1:] & (text[1:] == text[:-1]))
        second = np.zeros(len(name), bool)
        second[pairs + 1] = True
        first = np.flatnonzero(~second)
        paired = np.zeros(len(name), bool)
        paired[pairs] = True
        partner = np.minimum(first + 1, len(name) - 1)
        joined = paired[first]
        lone_begin = np.where(left[first], begin[first], np.minimum(begin[first], begin[np.maximum(first - 1, 0)]))
        lone_end = np.where(left[first], np.maximum(end[first], end[partner]), end[first])
        new_end = np.where(joined, np.maximum(end[first], end[partner]), lone_end)
        new_begin = np.where(joined, np.minimum(begin[first], begin[partner]), lone_begin)
        name = np.where(joined, _mixed(name[first] * np.uint64(3) + name[partner]), name[first])
        size = np.where(joined, size[first] + size[partner], size[first])
        begin, end, text = new_begin, new_end, text[first]
        yield size[joined], begin[joined], end[joined]


def decisive_symbols(words: np.ndarray, size: np.ndarray, row: np.ndarray) -> np.ndarray:
    """For each window, the rank of the highest symbol that its words decide: long names first, as they are rare.

    A rank ends in the hash of all words that decide the symbol, so equal ranks share more than the symbol itself.
    The best symbol within w words from a place is the best within w - 1 from there or from the next place, or the
    symbol that needs exactly these w words.
    """
    exact = np.zeros((WINDOW + 1, len(words)), np.uint64)
    hashes = StretchHashes(words)
    for level, (length, begin, end) in enumerate(name_symbols(words, size, row)):
        fits = np.flatnonzero(end - begin <= WINDOW)
        need, place = (end - begin)[fits], begin[fits]
        rank = (_mixed(hashes(place, end[fits])) >> np.uint64(10) | np.uint64(level > 0) << np.uint64(62)
                | np.minimum(length[fits], 255).astype(np.uint64) << np.uint64(54))
        exact[need, place] = np.maximum(exact[need, place], rank)
    best = exact[1]
    for width in range(2, WINDOW + 1):
        best = np.maximum(np.maximum(best[:-1], best[1:]), exact[width, :len(best) - 1])
    return best


def word_runs(data: np.ndarray, at: np.ndarray) -> Runs:
    """Runs of word windows in a block of texts."""
    starts, words, first = hash_words(data, at)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(words) < WINDOW:
        return Runs(*[np.zeros(0, np.int64)] * 5)
    size = np.add.reduceat((~SPACE[data]).astype(np.int64), starts)
    return collect_runs(decisive_symbols(words, size, row), row, first, StretchHashes(words), WINDOW)


def word_windows(data: np.ndarray) -> np.ndarray:
    """Hash of every window of a text."""
    words = hash_words(data, np.array([0, len(data)]))[1]
    return StretchHashes(words).every(WINDOW) if len(words) >= WINDOW else words[:0]


def _run_words(text: bytes, start: np.ndarray, width: np.ndarray) -> list[bytes]:
    places = np.append(hash_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0], len(text)).tolist()
    return [text[places[a]:places[b]] for a, b in zip(start.tolist(), (start + width + WINDOW - 1).tolist())]


def earlier_windows(keys: np.ndarray, owners: np.ndarray, widths: np.ndarray,
                    strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of runs that also stand in a run with a smaller owner: (run, window's place in it)."""
    at = np.cumsum([0, *map(len, strings)])
    _, words, first = hash_words(np.frombuffer(b"".join(strings), np.uint8), at)
    run = np.repeat(np.arange(len(widths)), widths)
    place = np.arange(len(run)) - np.repeat(np.cumsum(widths) - widths, widths)
    start = first[run] + place
    window = StretchHashes(words)(start, start + WINDOW)
    order = np.lexsort((owners[run], window))
    new = np.append(True, window[order][1:] != window[order][:-1])
    lowest = owners[run[order[new]]][np.cumsum(new) - 1]
    later = order[lowest < owners[run[order]]]
    return run[later], place[later]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for owner, _, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.split()
            removed = np.zeros(len(words), bool)
            if runs:
                removed = cover([r["start"] for r in runs], [r["width"] + WINDOW - 1 for r in runs], len(words))
            kept = [words[i] for i in np.flatnonzero(~removed)] if runs else words
            rows.append((owner, len(words), int(removed.sum()), b" ".join(kept).decode("utf-8", "replace")))
        yield table_of(dict(zip(_KEPT.names, zip(*rows))), _KEPT)


def drop_repeated_words(docs: DataFrame) -> DataFrame:
    """Remove every word in a window of 13 words that also starts in a document with a smaller id.

    Returns doc_id, n_words, n_removed and kept, the other words joined by one space. Windows are judged on the
    texts as they come. A null text has no words. Rows with one id are one document to the others and never lose
    words to each other; a null id comes before all others; an empty table gives no rows.
    """
    texts = texts_of(docs)
    return remove_repeats(texts, repeated_ranges(texts, word_runs, word_windows, _run_words, earlier_windows), _cut,
                          "n_words long, n_removed long, kept string")


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    return drop_repeated_words(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
