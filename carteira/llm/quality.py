"""Quality scores from a factorisation machine over words, text structure and length.

Every pair of features interacts through low-rank factors. Scoring takes time linear in the features of a text:
the sum over pairs of <v_i, v_j> x_i x_j is half of (sum of v_i x_i) squared less the sum of (v_i x_i) squared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import bounded_sample, hash_words, id_remainder, read_documents, table_of

WORD_BUCKETS = 1 << 14
FACTORS = 8
TRAINING_DOCUMENTS = 12_000
HELD_OUT = (5, 0)
THRESHOLD = 0.3
_GROUPS = (rb"[A-Z]", rb"[0-9]", rb"[#*$%&|<>]", rb"[!?]", rb"[.,;:]", rb"\n", rb"[^\x00-\x7f]")
_COUNTED = [np.array([bool(re.match(g, bytes([b]))) for b in range(256)]) for g in _GROUPS]
STRUCTURE = len(_GROUPS) + 5
LEVELS = 8
FEATURES = WORD_BUCKETS + STRUCTURE * LEVELS
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text: distinct hashed words, and levels of its structure and length.

    Word values share a norm of 1; each structure statistic sets the one level that it falls in.
    """
    data = np.frombuffer(text, np.uint8)
    n = max(len(data), 1)
    starts, hashes, _ = hash_words(_LOWER[data], np.array([0, len(data)]))
    words, times = np.unique((hashes >> np.uint64(64 - 14)).astype(np.int64), return_counts=True)
    hist = np.bincount(data, minlength=256)
    shares = [hist[c].sum() / n for c in _COUNTED]
    length = n / max(len(starts), 1)
    repeated = 1 - len(words) / max(len(starts), 1)
    levels = [min(LEVELS - 1, int(np.ceil(max(0.0, np.log2(s * 512 + 1)) * 0.9))) for s in shares]
    levels += [min(LEVELS - 1, int(length / 2)), min(LEVELS - 1, int(repeated * LEVELS)),
               min(LEVELS - 1, int(np.log10(n) * 1.6)), min(LEVELS - 1, int(np.log2(len(starts) + 1) / 2)),
               min(LEVELS - 1, int(times.max(initial=0) / max(len(starts), 1) * 16))]
    at = np.concatenate([words, WORD_BUCKETS + np.arange(STRUCTURE) * LEVELS + np.array(levels)])
    value = np.concatenate([np.full(len(words), 1 / max(1.0, len(words) ** 0.5)), np.full(STRUCTURE, 0.5)])
    return at, value


def interact(at: np.ndarray, value: np.ndarray, bias: float, linear: np.ndarray, factors: np.ndarray) -> float:
    """Output of the machine for one text, in time linear in its features."""
    parts = factors[at] * value[:, None]
    return float(bias + linear[at] @ value + 0.5 * (parts.sum(axis=0) ** 2 - (parts ** 2).sum(axis=0)).sum())


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, rate: float = 0.1,
        decay: float = 1e-5, seed: int = 7) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the machine to 0/1 labels by adaptive gradient steps on the log loss, one text at a time."""
    rng = np.random.default_rng(seed)
    linear, factors = np.zeros(FEATURES), rng.normal(0, 0.02, (FEATURES, FACTORS))
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    seen, seen_factors = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for _ in range(epochs if len(rows) else 0):
        for i in rng.permutation(len(rows)):
            at, value = rows[i]
            parts = factors[at] * value[:, None]
            total = parts.sum(axis=0)
            out = bias + linear[at] @ value + 0.5 * (total ** 2 - (parts ** 2).sum(axis=0)).sum()
            error = 1 / (1 + np.exp(-np.clip(out, -30, 30))) - labels[i]
            step = error * value + decay * linear[at]
            seen[at] += step ** 2
            linear[at] -= rate * step / np.sqrt(seen[at])
            step = error * value[:, None] * (total - parts) + decay * factors[at]
            seen_factors[at] += step ** 2
            factors[at] -= rate * step / np.sqrt(seen_factors[at])
            bias -= 0.01 * error
    return bias, linear, factors


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("quality", pa.int32()), ("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))])
    for batch in batches:
        found = [features(t.as_py() or b"") for t in batch.column(1)]
        yield table_of({"quality": batch.column(0), "at": [a for a, _ in found], "value": [v for _, v in found]}, schema)


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the machine on about ``documents`` of the rows (doc_id, text, quality), chosen by a hash of the id."""
    rows = bounded_sample(labelled, documents, labelled.count()).select("quality", F.col("text").cast("binary"))
    found = rows.mapInArrow(_featurise, "quality int, at array<int>, value array<float>").toArrow()
    sample = [(np.array(a, np.int64), np.array(v)) for a, v in zip(found["at"].to_numpy(), found["value"].to_numpy())]
    return fit(sample, found["quality"].to_numpy().astype(float))


def _score(shared):
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            out = np.array([interact(*features(t.as_py() or b""), *machine) for t in batch.column(2)])
            yield table_of({"doc_id": batch.column(0), "held_out": batch.column(1),
                            "score": 1 / (1 + np.exp(-np.clip(out, -50, 50)))}, schema)
    return run


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 to 1; higher means that the label 1 is likelier.

    Learns from labelled documents whose crc32(doc_id) mod 5 is not 0; the others are held out. Returns doc_id,
    held_out, score and predicted (1 from 0.3 on). Null and empty texts are scored by their structure alone;
    rows with a null id, or a null label, are not learnt from; repeated rows keep a row each; an empty table
    gives no rows, and without labels every text scores near 0.5.
    """
    divisor, held = HELD_OUT
    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality").cast("int")).alias("quality"))
    machine = train(known.join(marks, "doc_id").where(id_remainder("doc_id", divisor) != held))
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    scored = known.select("doc_id", (id_remainder("doc_id", divisor) == held).alias("held_out"),
                          F.col("text").cast("binary")).mapInArrow(_score(shared), "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
