"""Near duplicates, shards and packing on made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from carteira.llm import graph, packing, sharding, simhash

from .conftest import prose


def _roots(prints, radius=2):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= radius:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_components_match_all_pairs(docs, texts):
    found = simhash.simhash_components(docs).collect()
    prints = {r["print"] & (1 << 64) - 1 for r in found}
    roots = _roots(prints)
    smallest = defaultdict(lambda: None)
    for r in found:
        root = roots[r["print"] & (1 << 64) - 1]
        if r["doc_id"] is not None:
            smallest[root] = min(r["doc_id"], smallest[root] if smallest[root] is not None else r["doc_id"])
    assert len(found) == len(texts)
    assert all(r["component_id"] == smallest[roots[r["print"] & (1 << 64) - 1]] for r in found)


@pytest.mark.parametrize("limit", [3, simhash.GROUP_LIMIT])
def test_links_connect_what_is_near(spark, limit):
    draw = random.Random(4)
    seeds = [draw.getrandbits(64) for _ in range(15)]
    prints = {0, (1 << 64) - 1, *seeds}
    for seed in seeds:
        for _ in range(25):
            seed ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(seed)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    frame = spark.createDataFrame([(signed(p),) for p in prints], "print long")
    links = [(a & (1 << 64) - 1, b & (1 << 64) - 1) for a, b in simhash.fingerprint_links(frame, group_limit=limit).collect()]
    groups = defaultdict(set)
    for p, root in _roots(prints).items():
        groups[root].add(p)
    joined = {p: {p} for p in prints}
    for a, b in links:
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for p in joined[b]:
                joined[p] = joined[a]
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in joined.values()}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = {name: prose(seed, 80) for seed, name in enumerate("abcde", 700)}
    rows = [(1, "a"), (1, "b"), (2, "b"), (3, "a"), (4, "c"), (4, "c"), (None, "c"), (None, "d"), (None, "d"), (None, "e")]
    made = spark.createDataFrame([(i, texts[t], t) for i, t in rows], "doc_id long, text string, lang string").repartition(4)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, made, "").select("doc_id", "lang").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "a"), (1, "b"), (4, "c"), (None, "d"), (None, "e")])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


@pytest.mark.parametrize("block", [4, 50_000])
def test_shards_are_even_and_keep_equal_texts(docs, texts, monkeypatch, block):
    monkeypatch.setattr(sharding, "FAN_IN", 3)
    rows = sharding.balance_shards(docs, shards=3, groups_a_block=block).collect()
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode()) + 1 for _, t in texts)
    shards, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r["shard"]].append(r)
        by_text[r["text_crc32"]].add(r["shard"])
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in shards.values())
    assert all(len(found) == 1 for found in by_text.values())
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert len(sizes) == 3 and max(sizes) - min(sizes) < 0.05 * sum(sizes)


def test_pieces_hold_the_tokens_and_fill_sequences(docs, texts):
    definition = packing.vocabulary()
    encode = packing.encoder(definition)
    rows = packing.pack_documents(docs, definition, length=64, pieces_a_block=30).collect()
    assert sum(r["length"] for r in rows) == sum(len(encode(t or "")) + 1 for _, t in texts)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        free = 0
        for offset, length in sorted(parts):
            assert offset == free
            free += length
        assert free <= 64


def test_token_ids_equal_those_of_the_tokenizer():
    from tokenizers import Tokenizer
    definition = packing.vocabulary()
    plain, encode = Tokenizer.from_str(definition), packing.encoder(definition)
    for text in ["", "  a  b\n\n c", "It's 12 o'clock — é漢字🙂 　x", "<|endoftext|> in a text", "a" * 3_000]:
        assert encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert [(s, len(p)) for s, p in packing.cut(np.arange(10), 4)] == [(0, 2), (2, 4), (6, 4)]


def test_empty_tables(empty):
    assert simhash.simhash_components(empty).count() == 0
    assert sharding.balance_shards(empty).count() == 0
    assert packing.pack_documents(empty, packing.vocabulary()).count() == 0
