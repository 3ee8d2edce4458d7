"""Hard negatives against a search through all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from panelworks.llm import hard_negatives as module
from panelworks.llm.hard_negatives import hard_negatives, products


def by_hand(rows, anchors, positives=5, negatives=10):
    found = []
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, own in usable:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in usable if i != anchor and len(v) == len(own))
        for positive, i, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [(n, -s) for s, n, other in scored if other != label and -30 * positive <= -100 * s <= -90 * positive]
            found += [(anchor, i, rank, n, -positive, s) for rank, (n, s) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def test_equals_a_search_through_all_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHOR_BLOCK", 10)  # several blocks of anchors
    draw = random.Random(5)
    rows = [(i, draw.choice([0, 0, 0, 1, 2]), [draw.randint(-2, 6) / 4 for _ in range(4)]) for i in range(600)]  # many ties
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    anchors = set(range(0, 600, 20))
    found = hard_negatives(frame, frame.where("vec_id % 20 = 0"))
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, anchors)
    assert len(by_hand(rows, anchors)) > 500


def test_products_beyond_double_precision():
    left = np.array([[3.0, -1.0], [2.0**40, 1.0], [2.0**62, 2.0**62]])
    found = products(left, left)
    assert found[0].tolist() == [10, 3 * 2**40 - 1, 2**63 - 1]
    assert found[1].tolist() == [3 * 2**40 - 1, 2**63 - 1, 2**63 - 1]


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (2, 2, [0.5, 0.0]), (3, None, [1.0, 0.0]), (4, 2, None),
            (5, 2, [float("nan"), 0.0]), (6, 2, [None, 0.5]), (None, 2, [0.5, 0.5]), (7, 2, [0.5]), (8, 2, []), (9, 2, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").select(
        "*", *[F.lit("extra").alias(name) for name in ("id", "cell", "slot", "rank", "score")])
    found = hard_negatives(frame, frame.where("vec_id IN (0, 3, 4, 8)")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 2, 65536, 32768)]
    assert hard_negatives(frame.limit(0), frame.limit(0)).collect() == []
