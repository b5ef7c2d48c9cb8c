"""Language identification in two steps: the language family first, then the language within it.

Texts are described by hashed byte trigrams. Linear support vector machines are trained one against one: between
the families, and between the languages of each family. A text goes to the family with the most votes and then
to the language with the most votes there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import id_remainder, read_documents, table_of, text_blocks

BUCKETS = 4_096
DOCUMENTS_A_LANGUAGE = 500
HELD_OUT = (3, 1)
UNKNOWN = "und"
#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
}
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language.split("-")[0] in members), language)


def trigrams(data: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Hashed bucket of the byte trigram at each position, A-Z in lower case."""
    low = _LOWER[data]
    code = low[:-2] << np.uint32(16) | low[1:-1] << np.uint32(8) | low[2:]
    return code * np.uint32(2654435761) >> np.uint32(32 - (buckets - 1).bit_length())


def trigram_shares(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """Share of each bucket among a text's trigrams, times the square root of the bucket count."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < 3:
        return np.zeros(buckets)
    return np.bincount(trigrams(data, buckets), minlength=buckets) * (buckets ** 0.5 / (len(data) - 2))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("lang", pa.string()), ("shares", pa.list_(pa.float32()))])
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.slice(i, 500)
            yield table_of({"lang": part.column(0),
                            "shares": [trigram_shares(t.as_py()) for t in part.column(1)]}, schema)


def separate(rows: np.ndarray, sides: np.ndarray, cost: float = 10.0, passes: int = 20) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine for sides +1 and -1, by dual coordinate descent."""
    weights, intercept = np.zeros(rows.shape[1]), 0.0
    strength = np.zeros(len(rows))
    norms = (rows ** 2).sum(axis=1) + 1
    rng = np.random.default_rng(3)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gap = sides[i] * (rows[i] @ weights + intercept) - 1
            new = min(max(strength[i] - gap / norms[i], 0.0), cost)
            if new != strength[i]:
                change = (new - strength[i]) * sides[i]
                weights += change * rows[i]
                intercept += change
                strength[i] = new
    return weights, intercept


def train(labelled: DataFrame, documents_a_language: int = DOCUMENTS_A_LANGUAGE) -> list[tuple[str, str, np.ndarray, float]]:
    """Fit the machines on rows (doc_id, text, lang), about ``documents_a_language`` of each language.

    Returns (a, b, weights, intercept) for each pair of families ("family:..." names) and each pair of languages
    within one family; a positive value speaks for a. Languages without a pair appear with themselves.
    """
    known = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, documents_a_language / n)])
    sample = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    found = sample.select("lang", F.col("text").cast("binary")).mapInArrow(
        _features, "lang string, shares array<float>").toArrow()
    langs = np.array(found["lang"].to_pylist(), object)
    shares = np.stack(found["shares"].to_numpy()).astype(float) if len(langs) else np.zeros((0, BUCKETS))
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(f"family:{family_of(lang)}", []).append(lang)
    tasks = [(a, b, families[a], families[b]) for a, b in combinations(sorted(families), 2)]
    tasks += [(a, b, [a], [b]) for members in families.values() for a, b in combinations(members, 2)]
    machines = []
    for a, b, ours, theirs in tasks:
        pair = np.isin(langs, ours + theirs)
        machines.append((a, b, *separate(shares[pair], np.where(np.isin(langs[pair], ours), 1.0, -1.0))))
    alone = [(lang, lang, np.zeros(BUCKETS), 0.0) for lang in counts]
    return machines + alone


def _choose(names: list[str], pairs: list[tuple[str, str]], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winner of one-against-one votes in each row, ties broken by margin, and its weakest win as 0 to 1."""
    index = {n: i for i, n in enumerate(names)}
    votes, weakest = np.zeros((len(margins), len(names))), np.full((len(margins), len(names)), 50.0)
    for k, (a, b) in enumerate(pairs):
        for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
            votes[:, index[name]] += (margin > 0) + 1e-3 * np.tanh(margin)
            weakest[:, index[name]] = np.minimum(weakest[:, index[name]], margin)
    best = votes.argmax(axis=1)
    return best, 1 / (1 + np.exp(-2 * np.clip(weakest[np.arange(len(best)), best], -50, 50)))


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machines = shared.value
        languages = sorted({a for a, b, _, _ in machines if a == b})
        families: dict[str, list[str]] = {}
        for lang in languages:
            families.setdefault(f"family:{family_of(lang)}", []).append(lang)
        levels = [(sorted(families), families)] + [(members, None) for members in families.values()]
        pairs = [(a, b) for a, b, _, _ in machines if a != b]
        weights = np.stack([w for a, b, w, _ in machines if a != b] or [np.zeros(BUCKETS)]).T.copy()
        intercepts = np.array([c for a, b, _, c in machines if a != b])
        for batch in batches:
            margins = np.zeros((len(batch), len(pairs)))
            for first, last, data, at in text_blocks(batch.column(1)):
                if len(data) < 3:
                    continue
                hashed = trigrams(data)
                for k in range(len(pairs)):
                    sums = np.concatenate([[0.0], np.cumsum(weights[hashed, k])])
                    starts, ends = np.minimum(at[:-1], len(hashed)), np.minimum(np.maximum(at[1:] - 2, at[:-1]), len(hashed))
                    margins[first:last, k] = (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)
            margins = margins * BUCKETS ** 0.5 + intercepts
            picked = np.full(len(batch), UNKNOWN, object)
            score = np.zeros(len(batch))
            if languages:
                chosen = {}
                for names, _ in levels:
                    columns = [k for k, (a, b) in enumerate(pairs) if a in names and b in names]
                    chosen[tuple(names)] = _choose(names, [pairs[k] for k in columns], margins[:, columns])
                family, sure = chosen[tuple(sorted(families))]
                for f, name in enumerate(sorted(families)):
                    rows = family == f
                    lang, part = chosen[tuple(families[name])]
                    picked[rows] = np.array(families[name], object)[lang[rows]]
                    score[rows] = np.minimum(sure[rows], part[rows])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(picked, pa.string()), pa.array(score, pa.float64())],
                names=[*batch.schema.names[2:], "lang_pred", "score"])
    return run


def predict(docs: DataFrame, machines: list, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with lang_pred and score (0 to 1, the weakest decision on the way).

    A null text, or one without any letter, gets ``und`` and score 0; so does every text if nothing was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machines)
    text = F.col("text").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.lit(0).alias("unused"), F.when(lettered, text).cast("binary").alias("text_bytes"),
                       *[F.col(c) for c in keep], lettered.alias("lettered"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    found = rows.mapInArrow(_predict(shared), f"{fields}, lang_pred string, score double")
    return found.select(*[F.col(c) for c in keep],
                        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Train on the documents outside the held-out third and predict the language of all of them.

    Rows whose crc32(doc_id) mod 3 is 1 are held out. Returns doc_id, held_out, lang_pred and score. Repeated rows
    keep a row each, a null id counts as not held out, and an empty table gives no rows.
    """
    divisor, held = HELD_OUT
    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang").withColumn(
        "held_out", id_remainder("doc_id", divisor) == held)
    machines = train(rows.where("not held_out"))
    return predict(rows, machines, ["doc_id", "held_out"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_documents(spark, folder))
