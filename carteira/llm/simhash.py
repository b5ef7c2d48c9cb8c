"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints that differ in few bits agree on several of their blocks of bits, so candidates meet by an
exact match on those blocks. There they are compared in vertical form: one machine word holds the same bit
of 64 fingerprints, carry-save counters add up 64 distances at once, and a word is abandoned once all of its
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import read_documents, stored, table_of
from carteira.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BITS = 64
#: Larger groups of candidates are linked by their one-bit neighbours instead of by comparison.
GROUP_LIMIT = 4_096
_PRINTS = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, words_a_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingle hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < words_a_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_a_shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 4_096):
        counts += np.unpackbits(hashes[i:i + 4_096].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(b) for b in np.flatnonzero(2 * counts > len(hashes)))


def near_links(queries: np.ndarray, planes: np.ndarray, blocks: np.ndarray, radius: int) -> np.ndarray:
    """Bit masks of the fingerprints within ``radius`` of each query, in the block of 64 that it is held against.

    ``planes[j, k]`` has bit j of the 64 fingerprints of block k; ``blocks`` names each query's block.
    Counters start so that the first distance over the radius makes them overflow.
    """
    width = max(1, radius.bit_length())
    near = np.zeros(len(queries), np.uint64)
    live = np.arange(len(queries))
    start = (1 << width) - 1 - radius
    counters = [np.full(len(queries), _ALL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    over = np.zeros(len(queries), np.uint64)
    for bit in range(BITS):
        wanted = (queries[live] >> np.uint64(bit) & np.uint64(1)) * _ALL
        carry = planes[bit, blocks[live]] ^ wanted
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        over |= carry
        if bit % 8 == 7:
            keep = over != _ALL
            if not keep.all():
                live, over = live[keep], over[keep]
                counters = [c[keep] for c in counters]
            if not len(live):
                return near
    near[live] = ~over
    return near


def link_group_members(prints: np.ndarray, starts: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within the radius in each group; ``starts`` has the groups' first rows."""
    ends = np.append(starts[1:], len(prints))
    first_block = np.concatenate([[0], np.cumsum((ends - starts + 63) // 64)])
    sizes = ends - starts
    group = np.repeat(np.arange(len(starts)), sizes)
    inside = np.arange(len(prints)) - starts[group]
    planes = np.zeros((BITS, first_block[-1]), np.uint64)
    held = np.zeros(first_block[-1], np.uint64)
    block, lane = first_block[group] + inside // 64, (inside % 64).astype(np.uint64)
    np.bitwise_or.at(held, block, np.uint64(1) << lane)
    for bit in range(BITS):
        np.bitwise_or.at(planes[bit], block, (prints >> np.uint64(bit) & np.uint64(1)) << lane)
    spans = np.diff(first_block)[group]
    query = np.repeat(np.arange(len(prints)), spans)
    against = np.arange(len(query)) - np.repeat(np.cumsum(spans) - spans, spans) + first_block[group[query]]
    near = near_links(prints[query], planes, against, radius) & held[against]
    links = []
    neighbours: dict[int, int] = {}
    for q, k, mask in zip(query.tolist(), against.tolist(), near.tolist()):
        g = int(group[q])
        neighbours[q] = neighbours.get(q, 0) | mask << 64 * (k - int(first_block[g]))
    for g, (first, last) in enumerate(zip(starts.tolist(), ends.tolist())):
        rest = (1 << (last - first)) - 1
        while rest:
            root = (rest & -rest).bit_length() - 1
            found, todo = 1 << root, 1 << root
            while todo:
                at = (todo & -todo).bit_length() - 1
                new = neighbours[first + at] & ~found
                found |= new
                todo = (todo | new) & ~(1 << at)
            rest &= ~found
            found &= ~(1 << root)
            while found:
                at = (found & -found).bit_length() - 1
                links.append((int(prints[first + root]), int(prints[first + at])))
                found &= found - 1
    return links


def _fingerprints(words_a_shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", words_a_shingle) for t in batch.column(1)),
                                np.uint64, len(batch))
            yield table_of({"doc_id": batch.column(0), "print": found.view(np.int64)}, _PRINTS)
    return run


def _compare_groups(radius: int, group_limit: int):
    """Link candidates from rows sorted by (table, key); rows of groups over the limit come back as (print, null)."""
    def links_of(prints: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        found = np.array(link_group_members(prints, starts, radius), np.uint64).reshape(-1, 2)
        return table_of({"a": found[:, 0].copy().view(np.int64), "b": found[:, 1].copy().view(np.int64)}, _LINKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.zeros((3, 0), np.int64)
        large = None
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if large is not None:
                same = int(np.argmax(np.append((rows[:2] != large).any(axis=0), True)))
                yield table_of({"a": rows[2, :same], "b": [None] * same}, _LINKS)
                rows = rows[:, same:]
                if not rows.shape[1]:
                    continue
                large = None
            rows = np.concatenate([keep, rows], axis=1)
            starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)))
            last = int(starts[-1])
            if last:
                yield from _small_and_large(rows[2, :last], starts[:-1], links_of, group_limit)
            keep = rows[:, last:]
            if keep.shape[1] > group_limit:
                yield table_of({"a": keep[2], "b": [None] * keep.shape[1]}, _LINKS)
                large, keep = keep[:2, :1], keep[:, :0]
        if keep.shape[1]:
            yield from _small_and_large(keep[2], np.zeros(1, np.int64), links_of, group_limit)
    return run


def _small_and_large(prints: np.ndarray, starts: np.ndarray, links_of, group_limit: int) -> Iterator[pa.RecordBatch]:
    sizes = np.diff(np.append(starts, len(prints)))
    of_row = np.repeat(sizes, sizes)
    large = prints[of_row > group_limit]
    if len(large):
        yield table_of({"a": large, "b": [None] * len(large)}, _LINKS)
    some = (of_row > 1) & (of_row <= group_limit)
    if some.any():
        counts = sizes[(sizes > 1) & (sizes <= group_limit)]
        yield links_of(prints[some].view(np.uint64), np.cumsum(counts) - counts)


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints ``print`` with at most ``radius`` (2) differing bits.

    Fingerprints are cut into ``radius + 2`` blocks; near ones agree on two of them at least, so each pair of
    blocks makes a table of candidates. In a group beyond ``group_limit``, fingerprints that share a one-bit
    neighbour are linked: for a radius of 2 these are exactly the near ones.
    """
    if radius != 2:
        raise ValueError("one-bit neighbours link large groups at a radius of 2 only")
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    mask = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(radius + 2)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    keys = F.array(*[F.struct(F.lit(t).alias("table"), F.col("print").bitwiseAND(F.lit(signed(mask[i] | mask[j])))
                              .alias("key")) for t, (i, j) in enumerate(combinations(range(radius + 2), 2))])
    found = stored(prints.select("print", F.inline(keys)).select("table", "key", "print")
                   .repartition("table", "key").sortWithinPartitions("table", "key", "print")
                   .mapInArrow(_compare_groups(radius, group_limit), "a long, b long"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << i)) for i in range(BITS)])
    flipped = (found.where("b is null").select("a").distinct()
               .select("a", F.explode(F.transform(flips, lambda f: F.col("a").bitwiseXOR(f))).alias("shared")))
    meet = flipped.groupBy("shared").agg(F.min("a").alias("low"))
    return (found.where("b is not null")
            .unionByName(flipped.join(meet, "shared").select("a", F.col("low").alias("b")).where("a <> b"))
            .distinct())


def simhash_components(docs: DataFrame, words_a_shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint each document and number the groups that near fingerprints connect.

    Returns doc_id, print (the 64-bit fingerprint as a signed long) and component_id, the smallest doc_id that
    links reach. Null and empty texts have fingerprint 0 and are linked like any other; repeated rows keep a row
    each; a null id takes its group's smallest id and is null if the group has none; an empty table gives no rows.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
                    .mapInArrow(_fingerprints(words_a_shingle), "doc_id long, print long"))
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("print"), radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id."""
    return simhash_components(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
