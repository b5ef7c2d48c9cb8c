"""Pack token sequences of a fixed length with the sum-of-squares rule.

Each piece goes into the open sequence for which the sum, over all residual gaps, of the squared number of
open sequences with that gap becomes smallest. That keeps the gaps varied, so later pieces find one they fill.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carteira.llm.common import read_documents, stored, table_of

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
PIECES_A_BLOCK = 50_000
#: How a byte-level vocabulary cuts text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64())])


def byte_level_tokens(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes that each id of a byte-level vocabulary stands for."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}


def encoder(definition: str, plain: bool = False) -> Callable[[str], np.ndarray]:
    """Token ids of a text under a ``tokenizers`` JSON definition, without special tokens added.

    A plain byte-level BPE vocabulary whose ids follow its merges runs in ``tiktoken``, which gives the same ids
    several times faster. Texts with an added token's name in them, and other kinds of vocabulary, go through
    ``tokenizers`` itself. With ``plain``, such names are ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = plain
    exact = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    parts = json.loads(definition)
    model, before = parts["model"], parts.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or parts.get("normalizer") or before.get("type") != "ByteLevel"
            or before.get("add_prefix_space") or not before.get("use_regex", True) or model.get("ignore_merges")):
        return exact
    added = [t["content"] for t in parts.get("added_tokens", [])]
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return exact
    known = {token: i for token, i in model["vocab"].items() if token not in added}
    ranks = {token: i for i, token in byte_level_tokens(known).items()}
    fast = tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = [] if plain else added
    return lambda text: exact(text) if any(a in text for a in slow) else np.array(fast.encode_ordinary(text), np.uint32)


def cut(ids: np.ndarray, length: int) -> list[tuple[int, np.ndarray]]:
    """(start, ids) of a document's pieces: only the first may be shorter than ``length``."""
    first = len(ids) % length or min(len(ids), length)
    starts = [0, *range(first, len(ids), length)]
    return [(a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]


def _tokenise(definition, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(SEPARATOR)).astype("<u4")
                rows += [(doc_id, i, start, len(part), zlib.crc32(part.tobytes()))
                         for i, (start, part) in enumerate(cut(ids, length))]
            yield table_of(dict(zip(_PIECES.names, zip(*rows))), _PIECES)
    return run


def pack_lengths(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length (at most ``room``), the longest placed first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(room + 1)]
    counts = np.zeros(room + 1, np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        before, after = counts[size:], counts[:room + 1 - size]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        change[0] -= change[0] < np.iinfo(np.int64).max
        gap = int(change.argmin()) + size
        if counts[gap]:
            sequence[i], offset[i] = open_at[gap].pop(), room - gap
            counts[gap] -= 1
        else:
            sequence[i], gap = opened, room
            opened += 1
        if gap > size:
            open_at[gap - size].append(int(sequence[i]))
            counts[gap - size] += 1
    return sequence, offset


def _pack_block(blocks: int, length: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece", "ids_crc32"]).drop(columns="block")
        sequence, offset = pack_lengths(pieces["length"].to_numpy(), length)
        return pieces.assign(sequence_id=sequence * blocks + key[0], offset=offset)
    return pack


def pack_documents(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS,
                   pieces_a_block: int = PIECES_A_BLOCK) -> DataFrame:
    """Tokenise every document and pack all of them into sequences of at most ``length`` tokens.

    ``definition`` is the JSON text of a ``tokenizers`` vocabulary; each document ends with the separator id.
    Longer documents are cut into full pieces after a first, shorter one. Returns a row per piece: doc_id, piece,
    start, length, ids_crc32, sequence_id and offset. A null or empty text is one separator; repeated rows and
    null ids are packed like any other; an empty table gives no rows. Pieces are dealt by hash into blocks that
    are packed on their own, which leaves a few sequences of each block part empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    pieces = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(_tokenise(shared, length),
                                "doc_id long, piece int, start long, length long, ids_crc32 long"))
    blocks = -(-pieces.count() // pieces_a_block) or 1
    return (pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
            .groupBy("block").applyInPandas(
                _pack_block(blocks, length), "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                             "sequence_id long, offset long"))


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names, as text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name)) as file:
        return file.read()


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, a row per piece."""
    return pack_documents(read_documents(spark, folder), vocabulary())
