"""Personal data in texts: format rules, and a skip-chain conditional random field for what they miss.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers. The field labels every token with
a digit or an @ (all others are fixed as ordinary words). Neighbouring tokens share a potential, and so do distant
tokens that are equal or of the same shape; loopy belief propagation over these links makes a document label the
same entity alike wherever it stands.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carteira.llm.common import read_documents, table_of

KINDS = ("email", "ip", "card", "phone")
STATES = len(KINDS) + 1
SHAPES = 4_096
ROUNDS = 8
#: A token found by the field alone must be this likely to be personal data of one kind.
CERTAIN = 0.9
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\s,;:!?\"'<>|#*$%&=]+")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) << (i & 1)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each @ is looked at once, however long the run before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > free and text[first - 1] in _LOCAL:
            first -= 1
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", first, free
        at = text.find("@", free)


def find_by_format(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans that a format rule accepts, by start and kind, and the places that match a pattern but fail its check."""
    found = list(_emails(text))
    failed = []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            good = all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts)
            found.append(("ip", *m.span())) if good else failed.append(m.span())
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                good = 12 <= len(digits) <= 19 and luhn(digits)
                found.append(("card", *m.span())) if good else failed.append(m.span())
        for m in _PHONE.finditer(text):
            good = 9 <= sum(map(str.isdigit, m[0])) <= 15
            found.append(("phone", *m.span())) if good else failed.append(m.span())
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))), failed


def shape_of(token: str) -> int:
    """Bucket of a token's shape: digits as 9, letters as a, runs of letters as one."""
    return zlib.crc32(re.sub(r"a+", "a", re.sub(r"[^\W\d_]", "a", _DIGIT.sub("9", token))).encode()) % SHAPES


def tokens_of(text: str) -> list[tuple[int, int, str]]:
    """Tokens with a digit or an @, with their places; a text without any costs one search."""
    if "@" not in text and not _DIGIT.search(text):
        return []
    return [(m.start(), m.end(), m[0]) for m in _TOKEN.finditer(text) if "@" in m[0] or _DIGIT.search(m[0])]


def links_of(tokens: list[tuple[int, int, str]]) -> list[tuple[int, int, int]]:
    """Pairs of tokens that share a potential: 0 neighbours in the text, 1 equal tokens, 2 tokens of one shape.

    Each token is linked to the nearest earlier one of each sort, so links grow with the tokens, not their pairs.
    """
    links, equal, alike = [], {}, {}
    for i, (start, _, token) in enumerate(tokens):
        if i and start - tokens[i - 1][1] <= 2:
            links.append((i - 1, i, 0))
        shape = shape_of(token)
        if token in equal:
            links.append((equal[token], i, 1))
        elif shape in alike:
            links.append((alike[shape], i, 2))
        equal[token] = alike[shape] = i
    return links


def labels_of(tokens: list[tuple[int, int, str]], found: list[Span], failed: list[tuple[int, int]]) -> np.ndarray:
    """State of each token by the rules: 0 ordinary, k the k-th kind, -1 open (it looks like data but fails a check)."""
    labels = np.zeros(len(tokens), np.int64)
    starts, ends = [t[0] for t in tokens], [t[1] for t in tokens]
    marks = [(KINDS.index(kind) + 1, a, b) for kind, a, b in found] + [(-1, a, b) for a, b in failed]
    for state, a, b in marks:
        touched = labels[bisect_right(ends, a):bisect_left(starts, b)]
        touched[touched == 0] = state
    return labels


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("what", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
    for batch in batches:
        counts: dict[tuple[int, int, int], int] = {}
        for text in batch.column(0).to_pylist():
            tokens = tokens_of(text or "")
            if not tokens:
                continue
            labels = labels_of(tokens, *find_by_format(text)).tolist()
            keys = [(3, shape_of(t[2]), y) for t, y in zip(tokens, labels) if y >= 0]
            keys += [(sort, labels[i], labels[j]) for i, j, sort in links_of(tokens) if min(labels[i], labels[j]) >= 0]
            for key in keys:
                counts[key] = counts.get(key, 0) + 1
        what, a, b = zip(*counts) if counts else ((), (), ())
        yield table_of({"what": what, "a": a, "b": b, "n": list(counts.values())}, schema)


def train(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Log potentials of (shape, state) and of (sort of link, state, state), from what the format rules label.

    Each factor is fitted on its own from counts over all texts. The counts have a fixed number of cells, whatever
    the input.
    """
    found = (docs.select(F.col("text").cast("string")).mapInArrow(_count, "what int, a int, b int, n long").groupBy("what", "a", "b")
             .agg(F.sum("n").alias("n")).collect())
    shapes, links = np.full((SHAPES, STATES), 0.02), np.full((3, STATES, STATES), 0.5)
    shapes[:, 0] = 0.5
    for what, a, b, n in found:
        if what == 3:
            shapes[a, b] += n
        else:
            links[what, a, b] += n
    joint = links / links.sum(axis=(1, 2), keepdims=True)
    alone = joint.sum(axis=2, keepdims=True) * joint.sum(axis=1, keepdims=True)
    return np.log(shapes / shapes.sum(axis=1, keepdims=True)), np.clip(np.log(joint / alone), -3, 3)


def beliefs(own: np.ndarray, links: list[tuple[int, int, int]], shared: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Probability of each state of each token after ``rounds`` of loopy belief propagation."""
    total = own.copy()
    if links:
        a, b, sort = np.array(links).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        table = np.concatenate([shared[sort], shared[sort].transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        message = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            into = (total[source] - message[back])[:, :, None] + table
            top = into.max(axis=1, keepdims=True)
            new = np.log(np.exp(into - top).sum(axis=1)) + top[:, 0]
            message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
            total = own.copy()
            np.add.at(total, target, message)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def find_personal_data(text: str, potentials: tuple[np.ndarray, np.ndarray]) -> tuple[list[Span], list[Span]]:
    """Spans by format, and the spans that the field adds: tokens outside those, as ``likely_<kind>``."""
    found, failed = find_by_format(text)
    tokens = tokens_of(text)
    if not tokens:
        return found, []
    shapes, shared = potentials
    own = shapes[[shape_of(t[2]) for t in tokens]].copy()
    labels = labels_of(tokens, found, failed)
    fixed = labels > 0
    own[fixed] = -20.0
    own[fixed, labels[fixed]] = 0.0
    chance = beliefs(own, links_of(tokens), shared)
    state = chance.argmax(axis=1)
    return found, [(f"likely_{KINDS[k - 1]}", start, end) for (start, end, _), k, p, sure
                   in zip(tokens, state.tolist(), chance.max(axis=1), fixed) if k and not sure and p >= CERTAIN]


def _find(shared):
    schema = pa.schema([("doc_id", pa.int64()), ("kinds", pa.list_(pa.string())), ("starts", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = shared.value
        for batch in batches:
            spans = []
            for text in batch.column(1):
                found, more = find_personal_data(text.as_py() or "", potentials)
                spans.append(sorted(found + more, key=lambda s: (s[1], KINDS.index(s[0]) if s[0] in KINDS else 9, s[0])))
            yield table_of({"doc_id": batch.column(0), "kinds": [[s[0] for s in x] for x in spans],
                            "starts": [[s[1] for s in x] for x in spans], "ends": [[s[2] for s in x] for x in spans]}, schema)
    return run


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Every span of personal data: doc_id and spans, an array of (kind, start, end) in code points, end exclusive.

    A null text has no spans; repeated rows and null ids keep a row each; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_find(shared), "doc_id long, kinds array<string>, starts array<long>, ends array<long>")
            .select("doc_id", F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.struct(
                s["kinds"].alias("kind"), s["starts"].alias("start"), s["ends"].alias("end"))).alias("spans")))


def _mask(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        potentials = shared.value
        for batch in batches:
            at = batch.schema.get_field_index("text")
            out = []
            for text in batch.column(at).to_pylist():
                found, more = find_personal_data(text or "", potentials)
                parts, free = [], 0
                for kind, start, end in sorted(found + more, key=lambda s: (s[1], -s[2])):
                    if start >= free:
                        parts += [text[free:start], f"<{kind.removeprefix('likely_').upper()}>"]
                    free = max(free, end)
                out.append("".join(parts) + text[free:] if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))
    return run


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))
    return docs.mapInArrow(_mask(shared), docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the spans by format, and all spans as text."""
    spans = personal_data_spans(read_documents(spark, folder))
    by_format = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    text_of = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", *[
        s[name].cast("string") for name in ("kind", "start", "end")])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, KINDS), F.sha2(text_of(by_format), 256).alias("base_sha256"),
                        text_of(F.col("spans")).alias("spans"))
