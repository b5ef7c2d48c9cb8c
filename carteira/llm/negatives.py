"""Hard negatives for training embeddings: rows of another label that score close below a positive.

Each positive of an anchor allows negatives up to a share of its own score. These upper limits cut the scores into
slots that do not overlap. Every task keeps the best few rows of each slot, and slots merged from the lowest limit
upwards answer the windows of all positives, which do overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carteira.llm.common import stored

#: Rows are dealt into slices for about this many tasks, of no fewer and no more rows than these.
TASKS, FEWEST_ROWS, MOST_ROWS = 64, 4_096, 200_000
ANCHORS_A_BLOCK = 16_384
#: Scores held at once.
CELLS = 1 << 22
_FOUND = pa.schema([("anchor_id", pa.int64()), ("ceiling", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_FOUND_TYPE = "anchor_id long, ceiling long, vec_id long, score long"


def _rows_of(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, labels and whole-numbered vectors; of rows with one id the least counts."""
    rows = rows.combine_chunks()
    ids, labels = (rows.column(name).to_numpy() for name in ("vec_id", "label"))
    values = rows.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    values = np.floor(values * scale)
    order = np.argsort(ids)
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*values.T[::-1], labels, ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], labels[order], values[order]


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Inner products of each anchor with all rows, exact in doubles unless they could pass 2**53."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * rows.shape[1]
    if most >= 1 << 53:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)
    step = max(1, CELLS // max(1, len(rows)))
    for first in range(0, len(anchors), step):
        yield from anchors[first:first + step] @ rows.T


def first_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the earliest among equal ones."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:count - len(above)]])


def _table(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    anchor, ceiling, ids, scores = zip(*found) if found else ([], [], [np.zeros(0)], [np.zeros(0)])
    counts = [len(i) for i in ids] if found else []
    columns = (np.repeat(anchor, counts), np.repeat(ceiling, counts), np.concatenate(ids), np.concatenate(scores))
    return pa.table([pa.array(np.asarray(c).astype(np.int64)) for c in columns], schema=_FOUND)


def _nearest_of_label(count: int, scale: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return _table([])
        ids, labels, values = _rows_of(rows, scale)
        names, own, asked = _rows_of(anchors, scale)
        found = []
        for anchor, label, scores in zip(names, own, _scores(asked, values)):
            fit = np.flatnonzero((labels == label) & (ids != anchor))
            fit = fit[first_places(scores[fit], count)]
            found.append((anchor, 0, ids[fit], scores[fit]))
        return _table(found)
    return find


def _best_of_slots(count: int, scale: int, low: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return _table([])
        ids, labels, values = _rows_of(rows, scale)
        names, own, asked = _rows_of(anchors, scale)
        limits = dict(zip(anchors.column("vec_id").to_pylist(), zip(anchors.column("limits"), anchors.column("least"))))
        found = []
        for anchor, label, scores in zip(names, own, _scores(asked, values)):
            ceilings, least = limits[int(anchor)]
            ceilings = ceilings.values.to_numpy()
            fit = np.flatnonzero((labels != label) & (scores <= ceilings[-1]) & (100 * scores >= low * least.as_py()))
            slot = np.searchsorted(ceilings, scores[fit])
            for i, ceiling in enumerate(ceilings):
                best = fit[slot == i]
                best = best[first_places(scores[best], count)]
                found.append((anchor, ceiling, ids[best], scores[best]))
        return _table(found)
    return find


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id. Components become whole numbers,
    floor(``scale`` * x), and a score is the inner product with the anchor, which must fit a long. Higher scores come
    first, then smaller ids. An anchor's positives are its first other rows of the same label; their negatives are the
    first rows of other labels with ``low`` to ``high`` percent of the positive's score, all of them if there are fewer.

    Rows without id, label or vector, and vectors with a null, NaN or infinite component, take no part. Of rows that
    share an id one counts. Vectors of different lengths never meet. Other columns are ignored; an empty table gives
    no rows. Rows and anchors meet block by block, each pair of blocks in a task of its own.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & vector.isNotNull() & finite)
              .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"),
                      F.size(vector).alias("length")))
    total, asked = usable.agg(F.count("*"), F.count_if(is_anchor)).first()
    slices = max(total // MOST_ROWS, min(total // FEWEST_ROWS, TASKS)) + 1
    blocks = asked // ANCHORS_A_BLOCK + 1
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    rows = usable.withColumn("slice", dealt(slices)).withColumn("block", every(blocks)).groupBy("length", "slice", "block")
    anchors = usable.where(is_anchor).withColumn("block", dealt(blocks))
    # toDF gives the anchors columns of their own beside those of the rows they come from.
    meet = lambda side, find: rows.cogroup(side.withColumn("slice", every(slices)).toDF(*side.columns, "slice").groupBy(
        "length", "slice", "block")).applyInArrow(find, _FOUND_TYPE)
    first = lambda found, count: (found.withColumn("place", F.row_number().over(
        Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= count))

    near = stored(first(meet(anchors, _nearest_of_label(positives, scale)), positives).where("score >= 0")
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                          F.expr(f"score * {high} div 100").alias("ceiling")))
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("ceiling")).alias("limits"), F.min("positive_score").alias("least"))
    slots = (first(meet(anchors.join(limits, "vec_id"), _best_of_slots(negatives, scale, low)), negatives)
             .groupBy("anchor_id", "ceiling").agg(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id")).alias("top")))
    upwards = Window.partitionBy("anchor_id").orderBy("ceiling")
    merged = (near.select("anchor_id", "ceiling").distinct().join(slots, ["anchor_id", "ceiling"], "left")
              .withColumn("best", F.slice(F.sort_array(F.flatten(F.collect_list("top").over(upwards))), 1, negatives)))
    fitting = F.filter("best", lambda n: -100 * n["order"] >= low * F.col("positive_score"))
    return (near.join(merged, ["anchor_id", "ceiling"])
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(fitting).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                    "positive_score", (-F.col("negative.order")).alias("negative_score")))
