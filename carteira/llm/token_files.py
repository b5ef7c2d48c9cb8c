"""Token ids of a corpus in compact files, and reading them back.

Ids that are frequent in the whole corpus get short codes: a canonical Huffman code of limited length, so that one
look into a table decodes an id. Files are made of blocks that can be read alone. A block notes the bit at which each
stretch of ids begins; all its stretches are decoded side by side.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carteira.llm.common import read_documents, stored, table_of, text_blocks
from carteira.llm.packing import vocabulary
from carteira.sources.storage import shared_location

END = 2
LONGEST_CODE = 20
#: A block holds whole documents with about this many ids.
BLOCK_IDS = 1 << 18
#: Ids from one noted bit to the next.
STRETCH = 128
#: Encoded words that a task remembers.
WORDS_KNOWN = 400_000
#: Words that are encoded in one call.
ROW_WORDS = 300
#: Marks that may follow a word.
MARKS = b"!#$%&*,.:;?|"
LAST_LETTER_OR_MARK = re.compile(rb"[A-Za-z!#$%&*,.:;?|]$")
_IDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
_COUNTS = pa.schema([("id", pa.int32()), ("n", pa.int64())])
_BLOCKS = pa.schema([("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                     ("offsets", pa.list_(pa.int64())), ("bits", pa.binary())])


@lru_cache(2)
def word_encoder(definition: str, known: int = WORDS_KNOWN, dtype: str = "<u4") -> Callable[[list[bytes]], list[bytes]]:
    """Token ids (as bytes of ``dtype``) of UTF-8 texts under a ``tokenizers`` JSON definition.

    Where the vocabulary drops white space, the ids of a text are those of its words in a row, and each word is
    encoded once; where it also drops case and parts words from the marks behind them, each word is encoded once for
    all its cases and marks. Other vocabularies get whole texts. The tasks of a Python worker share the words known.
    """
    tokenizer = Tokenizer.from_str(definition)
    width = np.dtype(dtype).itemsize

    def fresh(texts: list[bytes]) -> list[bytes]:
        found = [tokenizer.encode(t.decode("utf-8", "replace"), add_special_tokens=False).ids for t in texts]
        return [array(np.dtype(dtype).char, ids).tobytes() for ids in found]

    whole, first, second = fresh([b" it's  one\n", b"it's", b"one"])
    if whole != first + second:
        return fresh
    marked, marks, upper = fresh([b"one.!", b".!", b"ONE"])
    # A token of its own, such as <|end|>, must not come about or be cut in two.
    own = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    parted = marked == second + marks and upper == second and not any(LAST_LETTER_OR_MARK.search(t) for t in own)
    ids: dict[bytes, bytes] = {}
    parts: dict[bytes, bytes] = {}

    def in_rows(words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word; one call encodes a row of words, and the places of its tokens tell them apart."""
        for low in range(0, len(words), ROW_WORDS):
            row = [w.decode("utf-8", "replace") for w in words[low:low + ROW_WORDS]]
            found = tokenizer.encode(" ".join(row), add_special_tokens=False)
            data, begin = np.array(found.ids, dtype).tobytes(), [a for a, _ in found.offsets]
            cuts = (np.searchsorted(begin, np.cumsum([0] + [len(w) + 1 for w in row])) * width).tolist()
            yield from [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def split(word: bytes) -> tuple[bytes, bytes]:
        stem = word.rstrip(MARKS)
        if not stem[-1:].isalpha():
            return word, b""
        return stem.lower() if stem.isalpha() else stem, word[len(stem):]

    def encode(texts: list[bytes]) -> list[bytes]:
        words = [t.split() for t in texts]
        for memory in (ids, parts):
            if len(memory) > known:
                memory.clear()
        new = list(set(chain.from_iterable(words)).difference(ids))
        if parted:
            pairs = [split(w) for w in new]
            fragments = list(set(chain.from_iterable(pairs)).difference(parts, [b""]))
            parts.update(zip(fragments, in_rows(fragments)))
            parts[b""] = b""
            ids.update(zip(new, [parts[a] + parts[b] for a, b in pairs]))
        else:
            ids.update(zip(new, in_rows(new)))
        return [b"".join(map(ids.__getitem__, part)) for part in words]
    return encode


def _tokenise(definition, end: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition.value, dtype=dtype)
        start, last = 0, np.array([end], dtype).tobytes()
        for batch in batches:
            for low, high, data, at in text_blocks(batch.column(1)):
                raw = data.tobytes()
                parts = [e + last for e in encode([raw[a:b] for a, b in zip(at.tolist(), at[1:].tolist())])]
                ends = np.cumsum([0] + [len(p) // len(last) for p in parts])
                yield table_of({"doc_id": batch.column(0)[low:high], "start": start + ends[:-1],
                                "n_tokens": np.diff(ends), "ids": parts}, _IDS)
                start += int(ends[-1])
    return run


def _count_ids(dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, data, _ in text_blocks(batch.column(0)):
                part = np.bincount(data.view(dtype), minlength=len(total))
                part[:len(total)] += total
                total = part
        seen = np.flatnonzero(total)
        yield table_of({"id": seen, "n": total[seen]}, _COUNTS)
    return run


def code_lengths(counts: np.ndarray, limit: int = LONGEST_CODE) -> np.ndarray:
    """Bits for each symbol so that the whole is shortest with no code above ``limit``, by merging packages.

    More symbols than such codes can tell apart raise the limit.
    """
    size = len(counts)
    if size < 2:
        return np.ones(size, np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order]
    merged, levels = weights, [np.ones(size, bool)]
    for _ in range(max(limit, (size - 1).bit_length()) - 1):
        both = np.concatenate([weights, merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        place = np.argsort(both, kind="stable")
        merged = both[place]
        levels.append(place < size)
    lengths, taken = np.zeros(size, np.int64), 2 * size - 2
    for single in reversed(levels):
        own = int(single[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class Codebook:
    """Canonical codes of ids: by length, then by id. Lengths alone define them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.longest = int(lengths[-1]) if len(ids) else 1
        room = 1 << (self.longest - lengths)
        self.length = np.zeros(int(ids.max()) + 1 if len(ids) else 0, np.int64)
        self.code = np.zeros(len(self.length), np.uint64)
        self.length[ids] = lengths
        self.code[ids] = (np.cumsum(room) - room) >> (self.longest - lengths)
        #: Id and length of the code that begins with each pattern of ``longest`` bits.
        self.table = np.zeros(1 << self.longest, np.int64)
        self.table[:room.sum()] = np.repeat(ids.astype(np.int64) << 6 | lengths, room)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code bits as big-endian 32-bit words, and the bit at which each stretch begins."""
        length = self.length[ids]
        end = np.cumsum(length)
        begin = end - length
        value = self.code[ids] << (64 - (begin & 31) - length).astype(np.uint64)
        word, size = begin >> 5, (int(end[-1]) >> 5) + 2
        # Codes never share bits, so sums of their parts stay below 2**32, which doubles hold exactly.
        words = (np.bincount(word, (value >> np.uint64(32)).astype(np.float64), size)
                 + np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), size))
        return words.astype(">u4"), begin[::STRETCH]

    def decode(self, words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
        """The first ``size`` ids; each step reads one id of every stretch."""
        wide = words.astype(np.uint64)
        wide = np.append(wide[:-1] << np.uint64(32) | wide[1:], np.uint64(0))
        at, ids = offsets.astype(np.int64), np.empty((min(STRETCH, size), len(offsets)), "<u4")
        for step in range(len(ids)):
            place = np.minimum(at >> 5, len(wide) - 1)
            seen = wide[place] << (at & 31).astype(np.uint64) >> np.uint64(64 - self.longest)
            entry = self.table[seen.astype(np.int64)]
            ids[step] = entry >> 6
            at += entry & 63
        return ids.T.ravel()[:size]


def _encode(shared, dtype: str):
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = shared.value
        for batch in batches:
            for low, high, data, at in text_blocks(batch.column(2), BLOCK_IDS * width):
                doc_id, start, ends = batch.column(0)[low:high], batch.column(1)[low:high].to_numpy(), at // width
                # Rows of another file may follow in the same batch; a block holds one run of the order.
                cuts = np.flatnonzero(np.diff(start) != np.diff(ends)[:-1]) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), high - low]):
                    words, offsets = book.encode(data.view(dtype)[ends[a]:ends[b]])
                    yield table_of({"start": [start[a]], "doc_ids": [doc_id[a:b].to_pylist()],
                                    "sizes": [np.diff(ends[a:b + 1])], "offsets": [offsets], "bits": [words.tobytes()]}, _BLOCKS)
    return run


def _decode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = shared.value
        for batch in batches:
            for start, doc_ids, sizes, offsets, bits in zip(*batch.columns):
                ends = np.cumsum(np.append(0, sizes.values.to_numpy()))
                raw = book.decode(np.frombuffer(bits.as_py(), ">u4"), offsets.values.to_numpy(), int(ends[-1])).tobytes()
                yield table_of({"doc_id": doc_ids.values, "start": start.as_py() + ends[:-1], "n_tokens": np.diff(ends),
                                "ids": [raw[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())]}, _IDS)
    return run


def write_token_files(docs: DataFrame, definition: str, folder: str, end: int = END) -> None:
    """Tokenise every document and write all ids to ``folder``, by ascending doc_id; ``end`` closes each document.

    ``definition`` is the JSON text of a ``tokenizers`` vocabulary. ``folder/codes`` has the length of each id's code,
    ``folder/blocks`` the ids. A null or empty text has the closing id alone; null ids come first; rows with one id
    come in an open order; an empty table gives files without rows. A text of any length is one document in one block.
    """
    context = docs.sparkSession.sparkContext
    dtype = "<u2" if max(end, Tokenizer.from_str(definition).get_vocab_size()) <= 1 << 16 else "<u4"
    ids = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                 .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
                 .mapInArrow(_tokenise(context.broadcast(definition), end, dtype),
                             "doc_id long, start long, n_tokens long, ids binary")
                 .withColumn("part", F.spark_partition_id()))
    # One row for each id of the vocabulary, and one for each part.
    counts = ids.select("ids").mapInArrow(_count_ids(dtype), "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    sizes = dict(ids.groupBy("part").agg(F.sum("n_tokens")).collect())
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    docs.sparkSession.createDataFrame(list(zip(counts["id"].tolist(), lengths.tolist())), "id int, bits int").write.parquet(
        f"{folder}/codes")
    book = context.broadcast(Codebook(counts["id"].to_numpy(np.int64), lengths))
    offset = docs.sparkSession.createDataFrame(list(before.items()), "part int, before long")
    (ids.join(F.broadcast(offset), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")
     .mapInArrow(_encode(book, dtype), "start long, doc_ids array<long>, sizes array<long>, offsets array<long>, bits binary")
     .repartitionByRange("start").sortWithinPartitions("start").write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids (32-bit, little-endian)."""
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    book = spark.sparkContext.broadcast(Codebook(codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)))
    return spark.read.parquet(f"{folder}/blocks").mapInArrow(_decode(book), "doc_id long, start long, n_tokens long, ids binary")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and return each document's place, size and checksum as read back."""
    files = f"{shared_location(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_documents(spark, folder), vocabulary("word_bpe_49k.json"), files)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
