"""Even shards of a corpus by multi-way Karmarkar-Karp differencing.

Documents with the same text form one indivisible group. Each block of groups is partitioned by
differencing: the two partial partitions with the largest spread are combined, the heaviest part of
one with the lightest of the other, until one is left. The blocks' partitions are then combined in
the same way, level by level, so no task ever holds more than a bounded number of groups.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carteira.llm.common import read_documents, stored

SHARDS = 16
GROUPS_A_BLOCK = 50_000
FAN_IN = 4_096
ROWS_A_BUCKET = 100_000


def difference(partitions: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions (the weight of each part) into one.

    Returns, for each input, where each of its parts went, and the weights of the combined parts.
    """
    nodes = []
    heap = []
    for i, weights in enumerate(partitions):
        order = sorted(range(len(weights)), key=weights.__getitem__, reverse=True)
        ranked = [weights[p] for p in order]
        nodes.append((None, None, order))
        heap.append((ranked[-1] - ranked[0], i, ranked))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, heavy = heapq.heappop(heap)
        _, b, light = heapq.heappop(heap)
        sums = [x + y for x, y in zip(heavy, reversed(light))]
        order = sorted(range(len(sums)), key=sums.__getitem__, reverse=True)
        ranked = [sums[p] for p in order]
        nodes.append((a, b, order))
        heapq.heappush(heap, (ranked[-1] - ranked[0], len(nodes) - 1, ranked))
    _, root, total = heap[0]
    goes: list[list[int] | None] = [None] * len(nodes)
    goes[root] = list(range(len(total)))
    for node in range(root, -1, -1):
        a, b, order = nodes[node]
        target = goes[node]
        placed = [0] * len(order)
        for rank, part in enumerate(order):
            placed[part] = target[rank]
        if a is None:
            goes[node] = placed
        else:
            goes[a], goes[b] = placed, placed[::-1]
            goes[node] = None
    return goes[:len(partitions)], total


def _split_groups(shards: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def split(key: tuple, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("text_hash")
        goes, total = difference([[size] + [0] * (shards - 1) for size in groups["size"].tolist()])
        out = pd.DataFrame({"node": key[0], "text_hash": groups["text_hash"].to_numpy(), "part": [g[0] for g in goes],
                            "weights": None}, dtype="object")
        out.iat[0, 3] = total
        return out
    return split


def _merge_nodes(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("node")
    goes, total = difference([list(map(int, w)) for w in nodes["weights"]])
    out = pd.DataFrame({"node": nodes["node"].to_numpy(), "parent": key[0], "goes": goes, "weights": None},
                       dtype="object")
    out.iat[0, 3] = total
    return out


def balance_shards(docs: DataFrame, shards: int = SHARDS, groups_a_block: int = GROUPS_A_BLOCK) -> DataFrame:
    """Give each document a shard so that shards hold near-equal bytes and equal texts stay together.

    A document weighs the UTF-8 bytes of its text plus 1; a null text counts as empty and joins the group
    of empty texts. Returns doc_id, size, text_crc32, shard and slot (0, 1, ... within each shard). Repeated
    rows and null ids each keep a row and a slot of their own; an empty table gives no rows. A single group
    that outweighs an even share stays whole, and its shard is larger by that much.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    count = rows.count()
    blocks = -(-count // groups_a_block) or 1
    split = stored(
        rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
        .groupBy(F.pmod(F.xxhash64("text_hash"), F.lit(blocks)).alias("node"))
        .applyInPandas(_split_groups(shards), "node long, text_hash long, part int, weights array<long>"))

    nodes = split.where("weights is not null").select("node", "weights")
    routes = nodes.select(F.col("node").alias("leaf"), "node",
                          F.array(*[F.lit(i) for i in range(shards)]).alias("route"))
    width = blocks
    while width > 1:
        merged = stored(nodes.groupBy(F.floor(F.col("node") / FAN_IN).alias("parent"))
                        .applyInPandas(_merge_nodes, "node long, parent long, goes array<int>, weights array<long>"))
        routes = routes.join(merged.select("node", "parent", "goes"), "node").select(
            "leaf", F.col("parent").alias("node"), F.transform("route", lambda p: F.get("goes", p)).alias("route"))
        nodes = merged.where("weights is not null").select(F.col("parent").alias("node"), "weights")
        width = -(-width // FAN_IN)

    groups = (split.select("text_hash", F.col("node").alias("leaf"), "part").join(routes, "leaf")
              .select("text_hash", F.get("route", F.col("part")).alias("shard")))
    buckets = max(1, count // ROWS_A_BUCKET)
    placed = stored(rows.join(groups, "text_hash").select(
        "doc_id", "size", "text_crc32", "shard",
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets)).alias("bucket")))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("nth", F.row_number().over(inside)).join(offsets, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot")))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    return balance_shards(read_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
