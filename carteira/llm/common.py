"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.sources.storage import shared_location

BLOCK_BYTES = 1 << 20
#: ASCII white space by byte value.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
ODD = np.uint64(0x9E3779B97F4A7C15)
_KEYS = np.random.default_rng(11).integers(0, 1 << 64, (64, 256), np.uint64)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table ``documents`` of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and scan it from there.

    Later steps start from the written rows, so a lost executor costs a re-read and no recomputation.
    """
    path = f"{shared_location(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: str | Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a split that holds whatever the order of rows (null id: 0)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % divisor, F.lit(0))


def bounded_sample(df: DataFrame, bound: int, total: int, key: str = "doc_id") -> DataFrame:
    """About ``bound`` of ``total`` rows, chosen by a hash of ``key``, so a rerun takes the same ones."""
    if total <= bound:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < int((1 << 30) * bound / total))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Walk a batch of texts (null: empty) in runs of rows that hold about ``limit`` bytes.

    Yields (first row, last row + 1, UTF-8 bytes, row offsets into them); a longer text comes alone.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def table_of(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of ``schema`` from columns by name."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def hash_words(data: np.ndarray, at: np.ndarray, space: np.ndarray = SPACE,
               keys: np.ndarray = _KEYS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a run of texts: start byte and 64-bit hash of each word, and each row's first word (one more at the end).

    ``space`` marks the bytes between words; a word never crosses rows. Each byte adds a random key of its value and
    its place in the word.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    solid = ~space[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = at[:-1][at[:-1] < len(data)]
    begins[rows] = solid[rows]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    mixed = keys[place & 63, data]
    if place.max() > 63:
        mixed *= (place >> 6).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    mixed[~solid] = 0
    hashes = np.add.reduceat(mixed, starts)
    return starts, (hashes ^ hashes >> np.uint64(31)) * ODD, np.searchsorted(starts, at)


_STEP_BACK = np.uint64(pow(int(ODD), -1, 1 << 64))
_powers: list[np.ndarray] = []


def _powers_to(count: int) -> list[np.ndarray]:
    """Powers of ODD and of its inverse, modulo 2**64, at least ``count`` of each."""
    if not _powers or len(_powers[0]) < count:
        _powers[:] = []
        for base in (ODD, _STEP_BACK):
            table = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers


class StretchHashes:
    """Polynomial prefix hashes of 64-bit values: the hash of any stretch of them in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        up, self.down = _powers_to(len(values) + 1)
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * self.down[start]

    def every(self, width: int) -> np.ndarray:
        """Hash of each stretch of ``width`` values."""
        return (self.prefix[width:] - self.prefix[:-width]) * self.down[:len(self.prefix) - width]
