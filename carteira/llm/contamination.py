"""Benchmark passages in a corpus, found through random-walk embeddings and verified by edit distance.

A random walk reads a window word by word and repeats a word or moves on by a coin that the word itself decides.
Two windows a few edits apart fall back into step, so edit distance becomes Hamming distance between their walks.
Sampling a few steps of each walk gives a hash that such windows share with fair chance; independent repetitions
raise that chance. How long walks are and how often they are repeated follows from the share of edited items that
must be found, tried out for items of each length at the most edits that still count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import ODD, hash_words, read_documents, table_of, text_blocks

#: Share of items with the most edits allowed, spread evenly, that the walks must lead to.
RECALL = 0.995
TRIALS = 2_000
#: Walks are shortened where this many repetitions do not reach the recall.
REPETITIONS = 6
LONGEST_WALK = 10
#: Longer items are planned for as if they had this many words: some stretch of them has no more than its share of edits.
LONGEST_TRIAL = 240
SAMPLED_STEPS = 5
SIMILARITY = 0.8
MIN_WORDS = 5
ITEMS_A_BLOCK = 20_000
#: Places of items in texts that are looked at together.
PLACES_AT_ONCE = 50_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes between words: all of ASCII but letters and digits.
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32()), ("words", pa.int32())])


class Walk(NamedTuple):
    """One repetition for windows of one length: coins and sampled steps, and the items' hashes with their places.

    ``known`` marks hashes of begun walks, ``members`` the words of each item, both by top bits.
    """

    width: int
    stride: int
    coins: np.ndarray
    sampled: tuple[int, ...]
    known: np.ndarray
    members: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    offset: np.ndarray


def words_of(texts: list[str]) -> list[np.ndarray]:
    """Hashed words of each text, without case and ASCII punctuation."""
    raw = [t.encode() for t in texts]
    at = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
    _, hashes, first = hash_words(_LOWER[np.frombuffer(b"".join(raw), np.uint8)], at, _BETWEEN)
    return [hashes[a:b] for a, b in zip(first, first[1:])]


def top_bits(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each hash in a table whose size is a power of two."""
    return (hashes >> np.uint64(65 - len(table).bit_length())).astype(np.int64)


def sample_walks(words: np.ndarray, starts: np.ndarray, coins: np.ndarray, sampled: tuple[int, ...],
                 known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Walk from each start and hash the words met at the sampled steps: (index of start, hash).

    Walks whose hash so far is not in ``known`` (a table over the top bits of hashes) are dropped on the way.
    """
    index, at = np.arange(len(starts)), starts.copy()
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(sampled[-1] + 1):
        word = words[at]
        if step in sampled:
            hashes = (hashes ^ word) * ODD
            hashes ^= hashes >> np.uint64(32)
            if known is not None:
                keep = np.flatnonzero(known[top_bits(hashes, known)])
                index, at, hashes, word = index[keep], at[keep], hashes[keep], word[keep]
        at += (word * coins[step] >> np.uint64(63)).astype(np.int64)
    return index, hashes


def word_of_item(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Hash of each word together with the number of an item."""
    return (words ^ item.astype(np.uint64) * ODD) * ODD


def edits_allowed(size, similarity: float):
    """Most word edits with which an item of ``size`` words (a number or an array) still counts as found."""
    return np.floor(size * (1 - similarity) + 1e-9).astype(np.int64)


def plan_walks(low: int, similarity: float, recall: float = RECALL) -> tuple[int, int, list[tuple[np.ndarray, tuple[int, ...]]]]:
    """Width, stride, and coins and sampled steps of each repetition, for items of ``low`` to 2 * ``low`` - 1 words.

    They are tried on random items of the hardest length among these: the one whose words left between evenly spread
    edits are fewest. Walks get shorter and closer until a share of ``recall`` of the trials is found.
    """
    rng = np.random.default_rng(5)
    draw = lambda *shape: rng.integers(0, 1 << 64, shape, np.uint64)
    edits = {n: edits_allowed(n, similarity) for n in range(low, 2 * low)}
    size = min(edits, key=lambda n: ((n - edits[n]) // (edits[n] + 1), n))
    items = draw(TRIALS, size)
    edited = items.copy()
    edited[:, np.arange(1, edits[size] + 1) * size // (edits[size] + 1)] = draw(TRIALS, edits[size])
    width, stride = min(low, LONGEST_WALK), max(1, low // 12)
    while True:
        trial, place = np.divmod(np.arange(TRIALS * (size - width + 1)), size - width + 1)
        met = place % stride == trial % stride
        walks, found = [], np.zeros(TRIALS, bool)
        while found.mean() < recall and len(walks) < REPETITIONS:
            coins = draw(width) | np.uint64(1)
            cuts = np.linspace(0, width, min(SAMPLED_STEPS, width) + 1).astype(int)
            walks.append((coins, tuple(int(rng.integers(a, b)) for a, b in zip(cuts, cuts[1:]))))
            known, seen = (sample_walks(words.ravel(), trial * size + place, *walks[-1])[1] for words in (items, edited))
            found[trial[met & np.isin(seen, known)]] = True
        if found.mean() >= recall or width == stride == 1:
            return width, stride, walks
        width, stride = max(1, width - 1), max(1, stride // 2)


def prepare_walks(items: list[np.ndarray], similarity: float = SIMILARITY) -> list[Walk]:
    """Walks for items grouped by length; each group spans a factor of two."""
    sizes = np.array([len(w) for w in items])
    walks = []
    low = MIN_WORDS
    while (sizes >= low).any():
        low = int(sizes[sizes >= low].min())
        group = np.flatnonzero((sizes >= low) & (sizes < 2 * low))
        width, stride, plan = plan_walks(min(low, LONGEST_TRIAL), similarity)
        words = np.concatenate([items[g] for g in group])
        first = np.cumsum(sizes[group]) - sizes[group]
        places = [np.arange(n - width + 1) for n in sizes[group]]
        item = np.repeat(group, [len(p) for p in places])
        offset = np.concatenate(places)
        starts = np.repeat(first, [len(p) for p in places]) + offset
        members = np.zeros(1 << (16 * len(words)).bit_length(), bool)
        members[top_bits(word_of_item(words, np.repeat(group, sizes[group])), members)] = True
        for coins, sampled in plan:
            known = np.zeros(1 << (16 * len(starts)).bit_length(), bool)
            for count in range(1, len(sampled) + 1):
                _, hashes = sample_walks(words, starts, coins, sampled[:count])
                known[top_bits(hashes, known)] = True
            order = np.argsort(hashes, kind="stable")
            walks.append(Walk(width, stride, coins, sampled, known, members, hashes[order], item[order], offset[order]))
        low *= 2
    return walks


def edit_distance_within(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some stretch of ``region``."""
    place = np.arange(len(region) + 1)
    best = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item):
        step = np.minimum(best[1:] + 1, best[:-1] + (region != word))
        best = np.minimum.accumulate(np.append(i + 1, step) - place) + place
    return int(best.min())


def likely_places(words: np.ndarray, first: np.ndarray, row: np.ndarray, at: np.ndarray, low: np.ndarray,
                  high: np.ndarray, walk: Walk, sizes: np.ndarray, similarity: float) -> Iterator[tuple[int, int, int, int]]:
    """(row, item, start, end) of regions that hold enough of an item's words, for walks that met hashes low to high."""
    ends = np.cumsum(high - low)
    for begun in range(0, int(ends[-1]) if len(ends) else 0, PLACES_AT_ONCE):
        pair = np.arange(begun, min(begun + PLACES_AT_ONCE, int(ends[-1])))
        hit = np.searchsorted(ends, pair, "right")
        match = high[hit] - ends[hit] + pair
        item, text = walk.item[match], row[hit]
        size, slack = sizes[item], edits_allowed(sizes[item], similarity)
        # Places up to slack words apart are looked at together.
        begin = (at[hit] - walk.offset[match]) // (slack + 1) * (slack + 1)
        start, end = np.maximum(begin - slack, first[text]), np.minimum(begin + size + 2 * slack, first[text + 1])
        before = np.cumsum(end - start) - (end - start)
        place = np.arange(int((end - start).sum())) + np.repeat(start - before, end - start)
        inside = walk.members[top_bits(word_of_item(words[place], np.repeat(item, end - start)), walk.members)]
        good = np.add.reduceat(inside.astype(np.int64), before) >= size - slack
        yield from zip(*(x[good].tolist() for x in (text, item, start, end)))


def search_texts(words: np.ndarray, first: np.ndarray, items: list[np.ndarray], walks: list[Walk],
                 similarity: float) -> dict[tuple[int, int], int]:
    """Verified (row, item) pairs with their edit distance, for texts given as words and each row's first word."""
    found: dict[tuple[int, int], int] = {}
    tried = set()
    sizes = np.array([len(w) for w in items])
    for walk in walks:
        counts = np.maximum((np.diff(first) - walk.width) // walk.stride + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        starts = first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * walk.stride
        index, hashes = sample_walks(words, starts, walk.coins, walk.sampled, walk.known)
        low, high = np.searchsorted(walk.hashes, hashes), np.searchsorted(walk.hashes, hashes, "right")
        met = np.flatnonzero(high > low)
        for place in likely_places(words, first, row[index[met]], starts[index[met]], low[met], high[met], walk, sizes,
                                   similarity):
            r, item, start, end = place
            if place in tried or found.get((r, item)) == 0:
                continue
            tried.add(place)
            region, slack = words[start:end], edits_allowed(len(items[item]), similarity)
            if len(items[item]) - sum(map(set(region.tolist()).__contains__, items[item].tolist())) > slack:
                continue
            distance = edit_distance_within(items[item], region)
            if distance <= slack:
                found[r, item] = min(distance, found.get((r, item), distance))
    return found


def _search(shared, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items, walks = shared.value
        for batch in batches:
            for low, _, data, at in text_blocks(batch.column(1)):
                _, words, first = hash_words(_LOWER[data], at, _BETWEEN)
                found = search_texts(words, first, items, walks, similarity)
                if found:
                    yield table_of({"doc_id": [batch.column(0)[low + r].as_py() for r, _ in found],
                                    "item_id": [ids[i] for _, i in found], "distance": list(found.values()),
                                    "words": [len(items[i]) for _, i in found]}, _FOUND)
    return run


def _searchers(benchmark: DataFrame, similarity: float, items_a_block: int) -> Iterator:
    """Broadcast (ids, words, walks) of the benchmark's items, in blocks of bounded size."""
    known = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = -(-known.count() // items_a_block) or 1
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = words_of([r["text"] for r in rows])
        yield benchmark.sparkSession.sparkContext.broadcast(
            ([r["item_id"] for r in rows], items, prepare_walks(items, similarity)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                            items_a_block: int = ITEMS_A_BLOCK) -> DataFrame:
    """Documents that hold a benchmark item nearly word for word: doc_id, item_id, distance, words.

    An item counts as found where at most a share of 1 - ``similarity`` of its words is edited. Of items with the most
    edits allowed, a share of about ``RECALL`` is found; exact copies always are. Case and ASCII
    punctuation do not matter. Items with fewer than five words (null and empty ones too) say too little to be
    looked for. Null and empty texts hold no item; repeated rows give repeated results; a null id is kept; an empty
    table on either side gives no rows. Items travel to the executors in blocks of bounded size, one search each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return reduce(DataFrame.unionByName, [
        texts.mapInArrow(_search(shared, similarity), "doc_id long, item_id long, distance int, words int")
        for shared in _searchers(benchmark, similarity, items_a_block)])


def _keep_clean(shared, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, items, walks = shared.value
        for batch in batches:
            clean = np.ones(len(batch), bool)
            for low, _, data, at in text_blocks(batch.column(batch.schema.get_field_index("text"))):
                _, words, first = hash_words(_LOWER[data], at, _BETWEEN)
                clean[[low + r for r, _ in search_texts(words, first, items, walks, similarity)]] = False
            yield batch.filter(pa.array(clean))
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                      items_a_block: int = ITEMS_A_BLOCK) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, by the same search; all columns stay as they are."""
    for shared in _searchers(benchmark, similarity, items_a_block):
        docs = docs.mapInArrow(_keep_clean(shared, similarity), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_benchmark_passages(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
