"""Which tokens of two vocabularies stand for the same ends of text, counted over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at one byte the two are linked, and the text up to there
closes a group. Every distinct pair of linked ids gets a place by minimal perfect hashing; tasks count into plain vectors
over these places, which are summed as a tree. A second pass aligns the documents again and looks the counts up.

Of two tokens that end together the shorter one is an ending of the longer one. So the distinct pairs are no more than
the endings of all tokens, well under a million for common vocabularies, however large the corpus is.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carteira.llm.common import ODD, read_documents, stored, table_of, text_blocks
from carteira.llm.packing import byte_level_tokens, encoder, vocabulary

#: Vectors that one task of the tree adds up.
FAN_IN = 8
#: Tokens that are aligned together, besides those of the last document among them.
TOKENS_AT_ONCE = 1 << 18
_TOKENS = pa.schema([("doc_id", pa.int64()), ("a", pa.binary()), ("b", pa.binary())])
_PAIRS = pa.schema([("pair", pa.int64())])
_VECTOR = pa.schema([("node", pa.int32()), ("counts", pa.binary())])
_LINKED = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in (
    "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")], ("groups", pa.string())])


class Vocabularies(NamedTuple):
    """A byte-level ``tokenizers`` definition (A), a ``sentencepiece`` model (B) and the bytes of all their tokens.

    Ids are stored as whole numbers of type ``dtype``.
    """

    definition: str
    model: bytes
    tokens_a: list[bytes]
    tokens_b: list[bytes]
    dtype: str


class PerfectHash:
    """Places 0 to n - 1 for n distinct 64-bit keys, without gaps.

    Keys that meet no other in a table of bits are placed by it, in the order of their bits; the others go on to the
    next table. ``keys`` holds each place's key, so that unknown ones are told apart.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed, left = 0, keys
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            slot = self._slot(left, len(self.levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            count = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((size, bits, placed + np.cumsum(count) - count))
            placed += int(count.sum())
            left = left[~alone[slot]]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._places(keys)] = keys

    @staticmethod
    def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level)) * ODD
        mixed = (mixed ^ mixed >> np.uint64(29)) * ODD
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            slot = self._slot(keys[left], level, size)
            word, bit = bits[slot >> 6], (slot & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            rank = np.bitwise_count(word & (np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (before[slot >> 6] + rank)[here]
            left = left[~here]
        return found

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 for keys that are not among those known."""
        found = self._places(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def open_vocabularies(definition: str, model: bytes) -> Vocabularies:
    """The bytes of every token: byte-level ones decoded, pieces as UTF-8 with their space sign and <0xHH> resolved."""
    known = byte_level_tokens({t: i for t, i in json.loads(definition)["model"]["vocab"].items()})
    pieces = SentencePieceProcessor(model_proto=model)
    spelt = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return Vocabularies(definition, model, [known.get(i, b"") for i in range(max(known) + 1)], [
        bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelt)],
        "<u2" if max(max(known), len(spelt)) < 1 << 16 else "<u4")


def _tokenise(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = shared.value
        encode_a, pieces = encoder(both.definition, plain=True), SentencePieceProcessor(model_proto=both.model)
        for batch in batches:
            for low, high, data, at in text_blocks(batch.column(1)):
                raw, found = data.tobytes(), ([], [])
                for first, last in zip(at.tolist(), at[1:].tolist()):
                    text = raw[first:last].decode("utf-8", "replace")
                    ids, whole = (encode_a(f" {text}").tolist(), pieces.encode(text, num_threads=1)), b" " + raw[first:last]
                    good = text and all(b"".join([names[i] for i in side]) == whole
                                        for names, side in zip((both.tokens_a, both.tokens_b), ids))
                    for column, side in zip(found, ids):
                        column.append(np.array(side if good else [], both.dtype).tobytes())
                yield table_of({"doc_id": batch.column(0)[low:high], "a": found[0], "b": found[1]}, _TOKENS)
    return run


def _runs(batch: pa.RecordBatch, dtype: str) -> Iterator[tuple[int, int, tuple[np.ndarray, np.ndarray], list[np.ndarray]]]:
    """First row, last row + 1, and the ids of A and B with each row's first place in them, about TOKENS_AT_ONCE at a time."""
    width = np.dtype(dtype).itemsize
    for low, high, a, at_a in text_blocks(batch.column("a"), TOKENS_AT_ONCE * width):
        _, _, b, at_b = next(text_blocks(batch.column("b")[low:high], 1 << 62))
        yield low, high, tuple(x.view(dtype).astype(np.int64) for x in (a, b)), [at_a // width, at_b // width]


def align(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the tokens that end together, given how many bytes each id stands for.

    Both sides spell the same bytes, document after document, so one sum over all of them stays in step.
    """
    ends_a, ends_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
    at = np.searchsorted(ends_b, ends_a)
    met = np.flatnonzero(ends_b[at] == ends_a) if len(b) else at
    return met, at[met]


def _pairs(a: np.ndarray, b: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of tokens that end together, both in one number."""
    met_a, met_b = align(a, b, *sizes)
    return a[met_a] << 32 | b[met_b]


def _distinct_pairs(shared, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, ids, _ in _runs(batch, dtype):
                known = np.union1d(known, _pairs(*ids, shared.value))
        yield table_of({"pair": known}, _PAIRS)
    return run


def _count_pairs(shared, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, places = shared.value
        counts, node = np.zeros(len(places.keys), np.int64), None
        for batch in batches:
            for low, _, ids, _ in _runs(batch, dtype):
                node = batch.column("node")[low].as_py()
                counts += np.bincount(places(_pairs(*ids, sizes)), minlength=len(counts))
        if node is not None:
            yield table_of({"node": [node], "counts": [counts.tobytes()]}, _VECTOR)
    return run


def _add(vectors: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_py(), np.int64) for v in vectors.column("counts"))
    return pa.table({"node": vectors.column("node")[:1], "counts": [total.tobytes()]}, _VECTOR)


def tree_sum(vectors: DataFrame, nodes: int, size: int, fan_in: int = FAN_IN) -> np.ndarray:
    """Sum of the vectors (node, counts) of nodes 0 to ``nodes`` - 1, ``fan_in`` at a time."""
    while nodes > 1:
        vectors = (vectors.withColumn("node", F.floor(F.col("node") / fan_in).cast("int")).groupBy("node")
                   .applyInArrow(_add, "node int, counts binary"))
        nodes = -(-nodes // fan_in)
    found = vectors.collect()
    return np.frombuffer(found[0]["counts"], np.int64) if found else np.zeros(size, np.int64)


def _spell_groups(a: np.ndarray, b: np.ndarray, met_a: np.ndarray, met_b: np.ndarray, names) -> np.ndarray:
    """Every token's id with the sign that follows it, in the order of the groups: first those of A, then those of B."""
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[met_a] = last_b[met_b] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    spelt = np.empty(len(a) + len(b), object)
    spelt[np.arange(len(a)) + np.append(0, met_b + 1)[group_a]] = names[0][last_a, a]
    spelt[np.arange(len(b)) + met_a[group_b] + 1] = names[1][last_b, b]
    return spelt


def _look_up(shared, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, places, counts, best = shared.value
        names = [np.array([[f"{i}{sign}" for i in range(len(s))] for sign in ("," + end)], object)
                 for s, end in zip(sizes, "|;")]
        for batch in batches:
            for low, high, (a, b), (ends_a, ends_b) in _runs(batch, dtype):
                met_a, met_b = align(a, b, *sizes)
                links = np.searchsorted(met_a, ends_a)
                place = places(a[met_a] << 32 | b[met_b])
                total = lambda values: np.diff(np.append(0, np.cumsum(values))[links])
                spelt, ends = _spell_groups(a, b, met_a, met_b, names).tolist(), (ends_a + ends_b).tolist()
                yield table_of({"doc_id": batch.column("doc_id")[low:high], "n_a": np.diff(ends_a), "n_b": np.diff(ends_b),
                                "n_groups": np.diff(links), "n_links": np.diff(links), "n_best": total(best[place]),
                                "count_sum": total(counts[place]),
                                "groups": ["".join(spelt[x:y])[:-1] for x, y in zip(ends, ends[1:])]}, _LINKED)
    return run


def align_tokens(docs: DataFrame, both: Vocabularies) -> DataFrame:
    """How the tokens of each document under two vocabularies match, and how common its links are in the corpus.

    A reads a space and the text, B the text, to which it adds that space itself; names of special tokens are plain
    text. Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the most frequent of its B id, ties
    included), count_sum (corpus-wide counts of all links' pairs) and groups (``a1,a2|b1;a3|b2,b3``). Texts that are
    null or empty, or that a vocabulary does not give back byte for byte, have no tokens: zeros and an empty string.
    Repeated rows and null ids are counted like any other; an empty table gives no rows. A text of any length is
    aligned as a whole.
    """
    context = docs.sparkSession.sparkContext
    tokens = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(_tokenise(context.broadcast(both)), "doc_id long, a binary, b binary"))
    sizes = tuple(np.array([len(t) for t in names]) for names in (both.tokens_a, both.tokens_b))
    pairs = tokens.mapInArrow(_distinct_pairs(context.broadcast(sizes), both.dtype), "pair long").distinct().toArrow()
    places = PerfectHash(np.sort(pairs["pair"].to_numpy()))
    counted = tokens.withColumn("node", F.spark_partition_id()).mapInArrow(
        _count_pairs(context.broadcast((sizes, places)), both.dtype), "node int, counts binary")
    counts = tree_sum(counted, tokens.rdd.getNumPartitions(), len(places.keys))
    most = np.zeros(len(both.tokens_b), np.int64)
    np.maximum.at(most, places.keys & 0xFFFFFFFF, counts)
    shared = context.broadcast((sizes, places, counts, counts == most[places.keys & 0xFFFFFFFF]))
    return tokens.mapInArrow(_look_up(shared, both.dtype), "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                               "n_best long, count_sum long, groups string")


def piece_model(name: str = "piece_bpe_32k.model") -> bytes:
    """A ``sentencepiece`` model file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of every document between a byte-level and a piece vocabulary, with a digest of its groups."""
    found = align_tokens(read_documents(spark, folder), open_vocabularies(vocabulary(), piece_model()))
    return found.select("*", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")).drop("groups")
