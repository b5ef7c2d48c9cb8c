"""Removal of repeated words and bytes against brute force."""

from __future__ import annotations

from collections import Counter

import pytest

from carteira.llm import recompression, repeats, suffixes

LOW = -(1 << 63)


def _words_left(texts):
    rows = [(LOW if i is None else i, (t or "").split()) for i, t in texts]
    first = {}
    for i, words in rows:
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(first.get(window, i), i)
    for i, words in rows:
        gone = {p for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for p in range(k, k + 13)}
        yield i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)


def _bytes_left(texts):
    rows = [(LOW if i is None else i, (t or "").encode()) for i, t in texts]
    first = {}
    for i, text in rows:
        for k in range(len(text) - 99):
            first[text[k:k + 100]] = min(first.get(text[k:k + 100], i), i)
    for i, text in rows:
        gone = {p for k in range(len(text) - 99)
                if first[text[k:k + 100]] < i or text.find(text[k:k + 100]) < k for p in range(k, k + 100)}
        spans = sum(p - 1 not in gone for p in gone)
        yield i, len(text), len(gone), spans, bytes(b for p, b in enumerate(text) if p not in gone)


def _plain(rows):
    return Counter((LOW if r[0] is None else r[0], *(bytes(v) if isinstance(v, bytearray) else v for v in r[1:]))
                   for r in rows)


@pytest.mark.parametrize("runs_a_key", [0, repeats.RUNS_A_KEY])
def test_repeated_words_and_bytes(docs, texts, monkeypatch, runs_a_key):
    monkeypatch.setattr(repeats.repeated_ranges, "__defaults__", (runs_a_key,))
    assert _plain(recompression.drop_repeated_words(docs).collect()) == Counter(_words_left(texts))
    assert _plain(suffixes.drop_repeated_bytes(docs).collect()) == Counter(_bytes_left(texts))


def test_nothing_in_nothing_out(empty):
    assert recompression.drop_repeated_words(empty).count() == 0
    assert suffixes.drop_repeated_bytes(empty).count() == 0
