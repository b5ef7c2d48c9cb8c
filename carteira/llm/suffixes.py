"""Repeated byte strings across and within documents by sorting suffixes with hashes.

Prefix hashes give the hash of any stretch in constant time, so a binary search finds how far two suffixes agree and
comparing them takes logarithmic time. Only suffixes that can matter are sorted: each 100-byte window is filed under
the rarest-looking short string in it, and only strings that several documents share are looked at. Agreements found
by sorting are checked against the bytes; runs that are equal as a whole, and windows of very common short strings, are
matched by a 64-bit hash alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import ODD, StretchHashes, read_documents, table_of, text_blocks
from carteira.llm.repeats import Runs, collect_runs, cover, remove_repeats, repeated_ranges, texts_of

WINDOW = 100
ANCHOR = 32
#: An anchor's possible places in a window.
PLACES = WINDOW - ANCHOR + 1
_CODES = np.random.default_rng(23).integers(0, 1 << 64, 256, np.uint64)
_MASK = (1 << 64) - 1
_KEPT = pa.schema([("owner", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                   ("kept", pa.binary())])


def anchor_ranks(hashes: StretchHashes) -> np.ndarray:
    """Rank of the short string at each place; a window's anchor is its lowest, the leftmost if several are."""
    short = hashes.every(ANCHOR)
    return (short ^ short >> np.uint64(32)) * ODD


def byte_runs(data: np.ndarray, at: np.ndarray) -> Runs:
    """Runs of byte windows in a block of texts; each run has one anchor in one place."""
    if len(data) < WINDOW:
        return Runs(*[np.zeros(0, np.int64)] * 5)
    hashes = StretchHashes(_CODES[data])
    ranks = anchor_ranks(hashes)
    lowest, reach = ranks, 1
    while 2 * reach <= PLACES:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), 2 * reach
    count = len(data) - WINDOW + 1
    lowest = np.minimum(lowest[:count], lowest[PLACES - reach:][:count])
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    return collect_runs(lowest, row, at, hashes, WINDOW, ends=ranks[:count] == lowest)


def byte_windows(data: np.ndarray) -> np.ndarray:
    """Hash of every window of a text."""
    return StretchHashes(_CODES[data]).every(WINDOW) if len(data) >= WINDOW else np.zeros(0, np.uint64)


def common_extension(hashes: StretchHashes, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many units agree from each place a and b on, up to ``limit``, by binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), limit.astype(np.int64)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes(a, a + middle) == hashes(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(blob: bytes, hashes: StretchHashes, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Order of the suffixes blob[start:end] within each group (equal numbers in a row), by mergesort."""
    prefix, down = hashes.prefix.tolist(), hashes.down[:len(blob) + 1].tolist()
    starts, ends = starts.tolist(), ends.tolist()

    def compare(i: int, j: int) -> int:
        a, b = starts[i], starts[j]
        low, limit = 0, min(ends[i] - a, ends[j] - b)
        high = limit
        while low < high:
            middle = (low + high + 1) // 2
            if ((prefix[a + middle] - prefix[a]) * down[a] - (prefix[b + middle] - prefix[b]) * down[b]) & _MASK:
                high = middle - 1
            else:
                low = middle
        if low < limit:
            return blob[a + low] - blob[b + low]
        return (ends[i] - a) - (ends[j] - b)

    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist() + [len(groups)]
    order: list[int] = []
    for first, last in zip(cuts, cuts[1:]):
        order += sorted(range(first, last), key=cmp_to_key(compare))
    return np.array(order, np.int64)


def earlier_windows(keys: np.ndarray, owners: np.ndarray, widths: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Windows of runs that also stand in a run of the same key with a smaller owner: (run, window's place in it).

    All runs of a key come in a row. Suffixes are sorted from the anchor on; those that agree far enough are
    neighbours, and windows are equal if what stands before the anchor agrees too.
    """
    blob = b"".join(strings)
    data = np.frombuffer(blob, np.uint8)
    hashes = StretchHashes(_CODES[data])
    ends = np.cumsum([len(s) for s in strings])
    begins = ends - [len(s) for s in strings]
    last = begins + widths - 1
    anchors = last + anchor_ranks(hashes)[last[:, None] + np.arange(PLACES)].argmin(axis=1)
    order = sort_suffixes(blob, hashes, anchors, ends, keys)
    a, b = anchors[order[:-1]], anchors[order[1:]]
    agree = common_extension(hashes, a, b, np.minimum(ends[order[:-1]] - a, ends[order[1:]] - b))
    agree[keys[order[:-1]] != keys[order[1:]]] = -1
    for i in np.flatnonzero(agree > 0).tolist():
        x, y, n = int(a[i]), int(b[i]), int(agree[i])
        if blob[x:x + n] != blob[y:y + n]:
            agree[i] = next(k for k in range(n) if blob[x + k] != blob[y + k])
    runs, sources, before = [], [], []
    for left in range(PLACES):
        part = np.cumsum(np.append(0, agree < WINDOW - left)).astype(np.uint64)
        valid = np.flatnonzero((anchors[order] - left >= begins[order]) & (anchors[order] - left <= last[order]))
        if not len(valid):
            continue
        run = order[valid]
        group = (hashes(anchors[run] - left, anchors[run]) + part[valid] * ODD) * ODD
        ranked = np.lexsort((owners[run], group))
        run, group = run[ranked], group[ranked]
        new = np.append(True, group[1:] != group[:-1])
        source = run[np.flatnonzero(new)[np.cumsum(new) - 1]]
        later = owners[source] < owners[run]
        runs.append(run[later])
        sources.append(source[later])
        before.append(np.full(int(later.sum()), left))
    run, source, left = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (runs, sources, before))
    order = np.lexsort((left, source, run))
    run, source, left = run[order], source[order], left[order]
    final = np.append((run[1:] != run[:-1]) | (source[1:] != source[:-1]), True)[:len(run)]
    good = np.ones(len(run), bool)
    for i in np.flatnonzero(final).tolist():
        same = lambda k: (blob[anchors[run[k]] - left[k]:anchors[run[k]]]
                          == blob[anchors[source[k]] - left[k]:anchors[source[k]]])
        while i >= 0 and not same(i):
            good[i] = False
            i = i - 1 if i and run[i - 1] == run[i] and source[i - 1] == source[i] else -1
    run, left = run[good], left[good]
    return run, anchors[run] - left - begins[run]


def _run_bytes(text: bytes, start: np.ndarray, width: np.ndarray) -> list[bytes]:
    return [text[a:b] for a, b in zip(start.tolist(), (start + width + WINDOW - 1).tolist())]


def repeated_within(text: bytes) -> np.ndarray:
    """Window starts of a text whose window also starts earlier in it."""
    windows = byte_windows(np.frombuffer(text, np.uint8))
    order = np.argsort(windows, kind="stable")
    new = np.append(True, windows[order][1:] != windows[order][:-1])[:len(order)]
    source = np.empty(len(order), np.int64)
    source[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    at = np.flatnonzero(source < np.arange(len(source)))
    new = np.append(True, (at[1:] != at[:-1] + 1) | (source[at[1:]] != source[at[:-1]] + 1))[:len(at)]
    first = at[new]
    good = []
    for start, count in zip(first.tolist(), np.diff(np.append(np.flatnonzero(new), len(at))).tolist()):
        size, origin = count + WINDOW - 1, int(source[start])
        if text[start:start + size] == text[origin:origin + size]:
            good.append(np.arange(start, start + count))
        else:
            good.append(np.array([p for p in range(start, start + count)
                                  if text.find(text[p:p + WINDOW], 0, p + WINDOW - 1) >= 0], np.int64))
    return np.concatenate(good) if good else at


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        again = np.zeros(len(batch), bool)
        for low, high, data, at in text_blocks(batch.column(2)):
            found = byte_runs(data, at)
            order = np.lexsort((found.key, found.row))
            same = (np.diff(found.key[order]) == 0) & (np.diff(found.row[order]) == 0)
            again[low + found.row[order[1:]][same]] = True
        rows = []
        for i, (owner, text, runs) in enumerate(zip(*(batch.column(c) for c in (0, 2, 3)))):
            text, runs = text.as_py(), runs.as_py() or []
            inner = repeated_within(text) if again[i] else np.zeros(0, np.int64)
            if runs or len(inner):
                starts = np.concatenate([[r["start"] for r in runs], inner])
                widths = np.concatenate([[r["width"] for r in runs], np.ones(len(inner))]) + WINDOW - 1
                removed = cover(starts, widths, len(text))
                spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
            else:
                spans, kept = 0, text
            rows.append((owner.as_py(), len(text), len(text) - len(kept), spans, kept))
        yield table_of(dict(zip(_KEPT.names, zip(*rows))), _KEPT)


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte in a 100-byte string that starts earlier too: in a smaller id, or before it in its own text.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept, the other bytes. Strings are
    judged on the texts as they come and never cross documents. A null text is empty. Rows with one id never lose
    bytes to each other; a null id comes before all others; an empty table gives no rows.
    """
    texts = texts_of(docs)
    return remove_repeats(texts, repeated_ranges(texts, byte_runs, byte_windows, _run_bytes, earlier_windows), _cut,
                          "n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and a digest of what is left of every document."""
    return drop_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
