"""Hard negatives against a plain search over all pairs. The vectors are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carteira.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, block string"


def _plain(rows, positives=5, count=10):
    rows = sorted({i: (i, label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows}.values(), key=lambda r: r[0])
    for anchor, own, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, label) for i, label, v in rows if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fit = [(n, i) for n, i, label in scored if label != own and 30 * -p <= 100 * -n <= 90 * -p][:count]
            yield from ((anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fit))


@pytest.mark.parametrize("fewest, most, block, cells", [(4_096, 200_000, 16_384, 1 << 22), (40, 70, 9, 150)])
def test_negatives_match_all_pairs(spark, monkeypatch, fewest, most, block, cells):
    for name, value in (("FEWEST_ROWS", fewest), ("MOST_ROWS", most), ("ANCHORS_A_BLOCK", block), ("CELLS", cells)):
        monkeypatch.setattr(negatives, name, value)
    draw = random.Random(2)
    vector = lambda size=6: [draw.randrange(-64, 200) / 256 for _ in range(size)]
    same = vector()
    rows = [(i, draw.randrange(4), same if i % 3 == 0 else vector()) for i in range(400)]
    rows += [(1_000 + i, i % 2, vector(3)) for i in range(40)] + [(-20, 1, [-0.5] * 6), (5_000_000_000, 2, vector())]
    odd = [(None, 1, same), (2_000, None, same), (2_010, 1, None), (2_020, 1, [None] * 6), (2_030, 1, [float("nan")] * 6),
           (2_040, 1, [float("inf")] * 6), (2_050, 7, [])]
    made = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:30] + odd], SCHEMA).repartition(5)
    found = negatives.mine_hard_negatives(made, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(_plain(rows)) and found


def test_large_components_are_scored_exactly():
    big = np.array([[float(1 << 30), 1.0]])
    assert next(negatives._scores(big, big))[0] == (1 << 60) + 1


def test_no_vectors_no_negatives(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
