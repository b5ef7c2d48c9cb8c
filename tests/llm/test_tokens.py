"""Token files and token alignment against plain versions of both."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carteira.llm import alignment, token_files
from carteira.llm.packing import vocabulary

from .conftest import prose


@pytest.fixture(scope="module")
def both():
    return alignment.open_vocabularies(vocabulary(), alignment.piece_model())


def _round_trip(spark, docs, folder):
    token_files.write_token_files(docs, vocabulary("word_bpe_49k.json"), folder)
    return token_files.read_token_files(spark, folder)


def test_files_give_back_all_ids_in_order(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 500)
    plain = Tokenizer.from_str(vocabulary("word_bpe_49k.json"))
    rows = sorted(_round_trip(spark, docs, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    at = 0
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (at, len(row["ids"]) // 4)
        at += row["n_tokens"]
    order = [r["doc_id"] for r in rows]
    assert order == sorted(order, key=lambda i: (i is not None, i or 0))
    expected = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids + [token_files.END])) for i, t in texts)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in rows) == expected


def test_a_text_above_a_block_and_an_empty_table(spark, empty, tmp_path):
    long = prose(8, 400_000)
    made = spark.createDataFrame([(2, long), (1, "ka")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in _round_trip(spark, made, str(tmp_path / "long")).collect()}
    plain = Tokenizer.from_str(vocabulary("word_bpe_49k.json")).encode(long, add_special_tokens=False).ids
    assert len(long) > 1 << 20 and np.frombuffer(found[2]["ids"], "<u4").tolist() == plain + [token_files.END]
    assert found[2]["start"] == found[1]["n_tokens"]
    assert _round_trip(spark, empty, str(tmp_path / "none")).count() == 0


def test_ids_of_words_are_those_of_the_text():
    odd = ["It's  ΟΔΟΣ x\u0085y\x1cz", "é ́a", "<|endoftext|> a<|startoftext|>b", "漢字🙂\r\n\tİ don't", " ", "é" * 999]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain, encode = Tokenizer.from_str(vocabulary(name)), token_files.word_encoder(vocabulary(name), known=3)
        for _ in range(2):
            found = encode([t.encode() for t in odd])
            assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
                plain.encode(t, add_special_tokens=False).ids for t in odd]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 10 ** 6), min_size=1, max_size=60), st.integers(1, 12))
def test_codes_are_short_limited_and_decodable(counts, limit):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts, limit)
    limit = max(limit, (len(counts) - 1).bit_length(), 1)
    assert lengths.max() <= limit and (0.5 ** lengths).sum() <= 1
    unlimited = token_files.code_lengths(counts, 64)
    best, heap = 0, sorted(counts.tolist())
    while len(heap) > 1:
        best += heap[0] + heap[1]
        heap = sorted([heap[0] + heap[1], *heap[2:]])
    assert (unlimited * counts).sum() == max(best, counts[0] if len(counts) == 1 else 0)
    book = token_files.Codebook(np.arange(len(counts)) * 3, lengths)
    ids = np.random.default_rng(1).integers(0, len(counts), 700) * 3
    words, offsets = book.encode(ids)
    assert book.decode(words, offsets, len(ids)).tolist() == ids.tolist()


def _plain_alignment(texts, both):
    a, b = Tokenizer.from_str(both.definition), SentencePieceProcessor(model_proto=both.model)
    a.encode_special_tokens = True
    found, counts = [], Counter()
    for i, text in texts:
        x, y = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        if not text or any(b"".join(names[k] for k in ids) != f" {text}".encode()
                           for names, ids in ((both.tokens_a, x), (both.tokens_b, y))):
            x = y = []
        ends = [dict(zip(np.cumsum([len(names[k]) for k in ids]).tolist(), range(1, len(ids) + 1)))
                for names, ids in ((both.tokens_a, x), (both.tokens_b, y))]
        groups, p, q = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((x[p:ends[0][end]], y[q:ends[1][end]]))
            p, q = ends[0][end], ends[1][end]
        counts.update((g[-1], h[-1]) for g, h in groups)
        found.append((i, len(x), len(y), groups))
    best = {}
    for (_, k), n in counts.items():
        best[k] = max(n, best.get(k, 0))
    for i, n, m, groups in found:
        links = [counts[g[-1], h[-1]] for g, h in groups]
        yield (i, n, m, len(groups), len(groups), sum(c == best[h[-1]] for c, (_, h) in zip(links, groups)), sum(links),
               ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups))


@pytest.mark.parametrize("at_once", [50, alignment.TOKENS_AT_ONCE])
def test_alignment_matches_a_plain_one(spark, texts, both, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "TOKENS_AT_ONCE", at_once)
    odd = [(70, "naïve  café\t漢字🙂 <|endoftext|> <s>"), (71, "a\u0000b"), (72, "ﬁ ① é"), (73, "x" * 2_000)]
    made = spark.createDataFrame([(i, t, "a") for i, t in texts + odd], "doc_id long, text string, b string").repartition(11)
    assert Counter(map(tuple, alignment.align_tokens(made, both).collect())) == Counter(_plain_alignment(texts + odd, both))


def test_long_texts_and_empty_tables_are_aligned(spark, empty, both):
    long = prose(9, 300_000)
    found = alignment.align_tokens(spark.createDataFrame([(1, long)], "doc_id long, text string"), both).first()
    assert len(long) > 1 << 20 and found["n_links"] == found["n_groups"] > 300_000
    assert alignment.align_tokens(empty, both).count() == 0


def test_perfect_hash_places_every_key_once():
    keys = np.unique(np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 20_000))
    places = alignment.PerfectHash(keys)
    assert sorted(places(keys).tolist()) == list(range(len(keys)))
    assert (places(keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert alignment.PerfectHash(keys[:0])(keys[:5]).tolist() == [-1] * 5


def test_words_are_encoded_in_rows_whatever_their_case_and_marks(monkeypatch):
    definition, calls = vocabulary("word_bpe_49k.json"), []
    plain = Tokenizer.from_str(definition)

    class Watched:
        get_added_tokens_decoder = plain.get_added_tokens_decoder

        def encode(self, text, **options):
            calls.append(text)
            return plain.encode(text, **options)

    monkeypatch.setattr(token_files, "Tokenizer", type("Made", (), {"from_str": staticmethod(lambda _: Watched())}))
    encode = token_files.word_encoder.__wrapped__(definition)
    calls.clear()
    # made-up texts: names of special tokens in other cases and beside marks, accents that combine, marks of several kinds
    texts = ["Corpus corpus, CORPUS!? word.", "<|ENDOFTEXT|>. x<|endoftext|>, a<|endoftext|", "it's. IT'S one's, x—, e\u0301. H\u0331. 12."]
    got = encode([texts[0].encode()])
    assert len(calls) == 1 and sorted(calls[0].split()) == ["!?", ",", ".", "corpus", "word"]
    got += encode([t.encode() for t in texts[1:]])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
