"""Rules, personal data, languages, quality and benchmark passages. All personal data here is made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carteira.llm import contamination, langid, pii, quality, rules

from ..conftest import data_dir
from .conftest import prose

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _accepted(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 12 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


@settings(max_examples=1_500, deadline=None)
@given(st.text("a1290@.+- (", max_size=45))
def test_formats_match_plain_patterns(text):
    expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _accepted(k, m[0])]
    assert pii.find_by_format(text)[0] == sorted(expected, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_parts_of_an_address_may_have_any_number_of_zeros():
    zeros = "0" * 5_000
    kinds = lambda text: [s for s in pii.find_by_format(text)[0] if s[0] == "ip"]
    assert kinds(f"{zeros}.1.1.1") == [("ip", 0, 5_006)] and kinds(f"{zeros}255.1.1.{zeros}") == [("ip", 0, 10_008)]
    assert kinds(f"{zeros}256.1.1.1") == kinds("1.1.1.1000") == []


def test_the_field_adds_look_alikes_and_keeps_ordinary_numbers(spark):
    cards = ["4539578763621486", "6011000990139424", "5555555555554444", "4111111111111111"]
    rows = [(i, f"{prose(i, 9)} {cards[i % 4]} {prose(i + 1, 5)} in {i} of 2019") for i in range(200)]
    odd = "pay with 4111111111111112 and again 4111111111111112 in 2019"
    found = dict(pii.personal_data_spans(spark.createDataFrame(rows + [(999, odd), (1_000, None)],
                                                               "doc_id long, text string")).collect())
    assert [(s["kind"], odd[s["start"]:s["end"]]) for s in found[999]] == [("likely_card", "4111111111111112")] * 2
    assert [s["kind"] for s in found[5]] == ["card"] and found[1_000] == []
    masked = pii.mask_personal_data(spark.createDataFrame([(1, "to a.b@c.example now", 3)], "doc_id long, text string, kinds int"))
    assert masked.collect() == [(1, "to <EMAIL> now", 3)]


def test_the_field_learns_from_every_document(spark):
    rows = spark.range(60_000).selectExpr("id as doc_id", "if(id % 1000 = 7, 'write to a.b@c.example', 'page 12') as text")
    shapes, _ = pii.train(rows)
    for token, state, other, count in (("12", 0, 1, 59_940), ("a.b@c.example", 1, 2, 60)):
        odds = np.exp(shapes[pii.shape_of(token), state] - shapes[pii.shape_of(token), other])
        assert round(odds * 0.02 - (0.02 if state else 0.5)) == count


def test_measurements_match_a_plain_count(docs, texts):
    def count(text):
        words = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {p for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for p in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside)

    entries = rules.ledger(docs)
    rows = entries.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, rows)) == Counter((i, *count(t)) for i, t in texts)
    failing = {r["rule"]: r["failing"] for r in rules.ablation(entries).collect()}
    assert failing["few_words"] == sum(count(t)[0] < 20 for _, t in texts)
    assert not re.search("Python|Arrow|Pandas", entries._jdf.queryExecution().toString())


def test_benchmark_passages_survive_edits(spark, docs):
    items = [(i, prose(900 + i, 18 + 3 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "ka lo")]
    edited = [t.split() for _, t in items[:12]]
    for words in edited:
        words[7] = "changed"
    rows = [(i, f"{prose(i, 33)} {' '.join(w)} {prose(i + 50, 20)}") for i, w in enumerate(edited)]
    made = spark.createDataFrame(rows + [(77, prose(5, 400)), (78, None), (79, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_benchmark_passages(made, benchmark, items_a_block=5).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(12)}
    assert {r["distance"] for r in found} == {1}
    assert {r["doc_id"] for r in contamination.drop_contaminated(made, benchmark).collect()} == {77, 78, 79}
    assert contamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [5, 10, 15, 30, 59])
def test_benchmark_passages_with_the_most_edits_allowed_are_found(size):
    """Random words made up for the test; the edits are spread evenly or fall anywhere."""
    draw = random.Random(size)
    word = lambda: f"w{draw.randrange(10 ** 9)}"
    items, texts = [], []
    for i in range(400):
        words = [word() for _ in range(size)]
        items.append(" ".join(words))
        edits = size // 5
        places = [(k + 1) * size // (edits + 1) for k in range(edits)] if i % 2 else draw.sample(range(size), edits)
        for place in sorted(places, reverse=True):
            words[place:place + 1] = draw.choice([[word()], [], [word(), words[place]]])
        texts.append(" ".join([word() for _ in range(20 + i % 9)] + words + [word() for _ in range(20)]))
    known, texts = contamination.words_of(items), contamination.words_of(texts)
    first = np.cumsum([0, *map(len, texts)])
    found = contamination.search_texts(np.concatenate(texts), first, known, contamination.prepare_walks(known), 0.8)
    assert {r for r, i in found if r != i} == set()
    assert len(found) >= 0.99 * len(items)


def test_held_out_languages_and_quality(spark, empty, docs):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held = langid.identify_languages(documents).where("held_out").join(documents, "doc_id").toPandas()
    assert (held["lang"] == held["lang_pred"]).mean() > 0.97
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    scored = quality.score_quality(documents, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["quality"] == scored["predicted"]).mean() > 0.9
    odd = langid.identify_languages(docs).toPandas()
    assert set(odd[odd["doc_id"].isin([60, 61, 62, 63])]["lang_pred"]) == {langid.UNKNOWN}
    assert langid.identify_languages(empty).count() == quality.score_quality(empty, labels).count() == 0
    assert quality.score_quality(docs, labels.limit(0)).where("score between 0 and 1").count() == docs.count()
