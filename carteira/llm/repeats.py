"""Stretches of text that stand in an earlier document too, whatever their unit (words or bytes).

Every window of a fixed width is filed under a key that its own content decides. Windows in a row with one key form
a run, and only runs travel: a run that equals one of an earlier document is repeated as a whole. Where runs with
one key differ, as at the ends of a copied passage, the windows themselves are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.llm.common import ODD, StretchHashes, stored, table_of, text_blocks

#: Stands for a null id, which comes before every other.
NO_ID = -(1 << 63)
#: Keys with more different runs than this compare their windows by a shuffle of hashes.
RUNS_A_KEY = 2_000
_RUNS = pa.schema([("key", pa.int32()), ("span", pa.int64()), ("owner", pa.int64()), ("version", pa.int32()),
                   ("start", pa.int32()), ("width", pa.int32())])
_WINDOWS = pa.schema([("window", pa.int64()), ("owner", pa.int64()), ("version", pa.int32()), ("start", pa.int32())])
_STRINGS = pa.schema([("key", pa.int32()), ("owner", pa.int64()), ("version", pa.int32()), ("start", pa.int32()),
                      ("width", pa.int32()), ("bytes", pa.binary())])
_RANGES = pa.schema([("owner", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("width", pa.int32())])
#: Differing runs that are compared at a time, besides those of the last key among them.
RUNS_AT_ONCE = 20_000
RUNS_TYPE = "key int, span long, owner long, version int, start int, width int"
WINDOWS_TYPE = "window long, owner long, version int, start int"


class Runs(NamedTuple):
    """Runs of windows in a block of texts: text, key, hash of all units, first window and number of windows."""

    row: np.ndarray
    key: np.ndarray
    span: np.ndarray
    start: np.ndarray
    width: np.ndarray


def collect_runs(keys: np.ndarray, row: np.ndarray, first: np.ndarray, hashes: StretchHashes, window: int,
                 ends: np.ndarray | None = None) -> Runs:
    """Group windows in a row that share a key. ``keys`` has one per window start, ``row`` the text of each unit and
    ``first`` each text's first unit; ``ends`` marks windows after which a run must end."""
    at = np.flatnonzero(row[:len(keys)] == row[window - 1:])
    key = keys[at]
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1)
    if ends is not None:
        new[1:] |= ends[at[:-1]]
    start = at[new]
    width = np.diff(np.append(np.flatnonzero(new), len(at)))
    span = hashes(start, start + width + window - 1)
    span = (span ^ width.astype(np.uint64)) * ODD
    return Runs(row[start], (key[new] >> np.uint64(8)).astype(np.uint32).view(np.int32), span.view(np.int64),
                start - first[row[start]], width)


def texts_of(docs: DataFrame) -> DataFrame:
    """Each row's owner (its id), version (a hash of the text, for rows that share an id) and text as bytes."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("owner"),
                       F.hash(text).alias("version"), text.cast("binary").alias("text"))


def _file_runs(find: Callable[[np.ndarray, np.ndarray], Runs]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, version = (c.to_numpy() for c in batch.columns[:2])
            for low, _, data, at in text_blocks(batch.column(2)):
                found = find(data, at)
                yield table_of({"key": found.key, "span": found.span, "owner": owner[low + found.row],
                                "version": version[low + found.row], "start": found.start, "width": found.width}, _RUNS)
    return run


def _list_windows(hash_text: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, version, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = hash_text(np.frombuffer(text, np.uint8))
                at = cover([r["start"] for r in runs], [r["width"] for r in runs], len(hashes))
                starts = np.flatnonzero(at)
                yield table_of({"window": hashes[starts].view(np.int64), "owner": np.full(len(starts), owner),
                                "version": np.full(len(starts), version), "start": starts}, _WINDOWS)
    return run


def _cut_runs(text_of_runs):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list] = {name: [] for name in _STRINGS.names}
            for owner, version, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                start, width = (np.array([r[name] for r in runs]) for name in ("start", "width"))
                for name, values in (("key", [r["key"] for r in runs]), ("owner", [owner] * len(runs)),
                                     ("version", [version] * len(runs)), ("start", start), ("width", width),
                                     ("bytes", text_of_runs(text, start, width))):
                    parts[name].extend(values)
            yield table_of(parts, _STRINGS)
    return run


def _compare_runs(earlier):
    """Ranges of repeated windows from runs sorted by key; a key's runs are held until all have come."""
    def resolve(rows: pa.Table) -> pa.RecordBatch:
        key, owner, version, start, width = (rows.column(i).to_numpy() for i in range(5))
        run, place = earlier(key, owner, width, rows.column(5).to_pylist())
        order = np.lexsort((place, run))
        run, place = run[order], place[order]
        new = np.append(True, (run[1:] != run[:-1]) | (place[1:] != place[:-1] + 1))[:len(run)]
        count = np.diff(np.append(np.flatnonzero(new), len(run)))
        run, place = run[new], place[new]
        return table_of({"owner": owner[run], "version": version[run], "start": start[run] + place, "width": count}, _RANGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch], _STRINGS)
            held = rows if held is None else pa.concat_tables([held, rows])
            if len(held) >= RUNS_AT_ONCE:
                keys = held.column(0).to_numpy()
                done = int(np.searchsorted(keys, keys[-1]))
                if done:
                    yield resolve(held.slice(0, done))
                    held = held.slice(done)
        if held is not None:
            yield resolve(held)
    return run


def cover(starts, widths, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges."""
    starts = np.asarray(starts, np.int64)
    change = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(
        np.minimum(starts + np.asarray(widths, np.int64), size), minlength=size + 1)[:size + 1]
    return np.cumsum(change)[:size] > 0


def repeated_ranges(texts: DataFrame, find: Callable[[np.ndarray, np.ndarray], Runs],
                    hash_text: Callable[[np.ndarray], np.ndarray],
                    text_of_runs: Callable[[bytes, np.ndarray, np.ndarray], list[bytes]],
                    earlier: Callable[[np.ndarray, np.ndarray, np.ndarray, list[bytes]], tuple[np.ndarray, np.ndarray]],
                    runs_a_key: int = RUNS_A_KEY) -> DataFrame:
    """Ranges of window starts whose window also stands in a text with a smaller owner: owner, version, start, width.

    ``find`` files the runs of a block of texts. Where runs of one key differ, ``text_of_runs`` cuts them out and
    ``earlier`` compares them, all runs of a key in one task. Keys with more than ``runs_a_key`` different runs would
    outgrow a task; their windows, hashed by ``hash_text``, are compared by a grouped minimum instead.
    """
    runs = texts.mapInArrow(_file_runs(find), RUNS_TYPE)
    keys = (runs.groupBy("key").agg(F.min("owner").alias("low"), F.max("owner").alias("high"))
            .where("low < high").select("key"))
    shared = stored(runs.join(keys, "key"))
    classes = stored(shared.groupBy("key", "span").agg(F.min("owner").alias("first")))
    differing = classes.groupBy("key").agg(F.count("*").alias("classes")).where("classes > 1")
    known = shared.join(classes, ["key", "span"])
    whole = known.where("owner > first").select("owner", "version", "start", "width")
    open_runs = known.where("owner = first").join(differing, "key")
    few = (with_runs(texts, open_runs.where(F.col("classes") <= runs_a_key), "key", "start", "width")
           .mapInArrow(_cut_runs(text_of_runs), "key int, owner long, version int, start int, width int, bytes binary")
           .repartition("key").sortWithinPartitions("key")
           .mapInArrow(_compare_runs(earlier), "owner long, version int, start int, width int"))
    windows = with_runs(texts, open_runs.where(F.col("classes") > runs_a_key), "key", "start", "width").mapInArrow(
        _list_windows(hash_text), WINDOWS_TYPE)
    first = windows.groupBy("window").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last")
    many = (windows.join(first, "window").where("owner > first")
            .select("owner", "version", "start", F.lit(1).alias("width")))
    return whole.unionByName(few).unionByName(many)


def with_runs(texts: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Texts that have any of ``runs``, with those runs as an array."""
    lists = runs.groupBy("owner", "version").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    return texts.join(lists, ["owner", "version"]).select("owner", "version", "text", "runs")


def remove_repeats(texts: DataFrame, ranges: DataFrame, cut, result: str) -> DataFrame:
    """Apply ``cut`` (for mapInArrow) to every text with its ranges, null where it has none."""
    lists = ranges.groupBy("owner", "version").agg(F.collect_list(F.struct("start", "width")).alias("runs"))
    return (texts.join(lists, ["owner", "version"], "left").select("owner", "version", "text", "runs")
            .mapInArrow(cut, f"owner long, {result}").withColumn("owner", F.nullif("owner", F.lit(NO_ID)))
            .withColumnRenamed("owner", "doc_id"))
