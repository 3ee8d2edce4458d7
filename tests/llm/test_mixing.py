"""Mixing: targets, exact quotas and the distribution of the splitting tree."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from panelworks.llm.mixing import mixed_documents, mixed_shares, source_targets, split_tickets


def by_hand(sizes, weights=(1, 2, 3)):
    """Give out shares by weight; cap what is over three times its source; share the excess again."""
    total, open_ = float(sum(sizes)), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        unit = left / sum(weights[i % 3] for i in open_)
        over = {i for i in open_ if unit * weights[i % 3] > 3 * sizes[i]}
        for i in over or open_:
            targets[i] = 3.0 * sizes[i] if over else unit * weights[i % 3]
        open_ -= over or open_
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 1], [5], [0, 7, 50, 3, 900, 2, 2]])
def test_targets(spark, sizes):
    names = [*"abcdefg"[: len(sizes) - 1], None]
    found = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")).orderBy("place").collect()
    assert [r.source for r in found] == names
    assert [r.target for r in found] == pytest.approx(by_hand(sizes))


def test_tree_hands_out_every_ticket_like_a_shuffle(spark):
    counts = [40, 7, 0, 17]
    tries = 300
    halves = None
    for seed in range(tries):
        part = split_tickets(spark.createDataFrame([(counts,)], "counts array<long>"), 1, seed).withColumn("seed", F.lit(seed))
        halves = part if halves is None else halves.unionAll(part)
    rows = halves.coalesce(4).collect()
    left = [r.counts for r in rows if r.shard == 0]
    assert all(sum(c) == 32 for c in left) and len(left) == tries
    total = sum(counts)
    for source, count in enumerate(counts):
        drawn = [c[source] for c in left]
        mean = 32 * count / total
        variance = mean * (1 - count / total) * (total - 32) / (total - 1)
        assert sum(drawn) / tries == pytest.approx(mean, abs=4 * (variance / tries) ** 0.5 + 1e-9)
        assert sum((x - mean) ** 2 for x in drawn) / tries == pytest.approx(variance, rel=0.4, abs=1e-9)
    whole = split_tickets(spark.createDataFrame([(counts,)], "counts array<long>"), 4, 1).collect()
    assert [sum(c) for c in zip(*(r.counts for r in whole))] == counts and len(whole) == 16


@pytest.mark.parametrize("number", [1, 2, 10])
def test_small_sources_end_as_near_as_their_documents_allow(spark, number):
    draw = random.Random(number)
    sizes = {(source, i): draw.randint(20, 200) for source in "abcd" for i in range(number)}
    rows = [(i, "word " * size, source) for i, ((source, _), size) in enumerate(sizes.items())]
    found = mixed_shares(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "abcd":
        own = [r for r in found if rows[r.doc_id][2] == source]
        target, whole = own[0].target, own[0].source_size
        passes = int(target // whole)
        gap = target - passes * whole
        nearest = min(abs(gap - sum(s)) for n in range(number + 1) for s in itertools.combinations([r["size"] for r in own], n))
        missed = abs(target - sum(r.taken for r in own))
        assert missed == pytest.approx(nearest) if number < 3 else missed <= nearest + 15


def test_shards_are_shuffled(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'some words' AS text", "'a' AS source")
    rows = mixed_documents(docs, shards=4).collect()
    assert [r.mix_shard for r in rows] == sorted(r.mix_shard for r in rows) and {r.mix_shard for r in rows} == {0, 1, 2, 3}
    first = [r.doc_id for r in rows if r.mix_shard == 0]
    assert 0.4 < sum(a < b for a, b in zip(first, first[1:])) / len(first) < 0.6


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "word " * (1 + i % 50), "abc"[i % 3] if i % 7 else None, "x") for i in range(900)]
    rows += [(1000, None, "a", "x"), (1001, "", "d", "x"), (1002, "long " * 5000, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    found = mixed_shares(docs).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r["size"] for r in found)
    sources = {number: source for number, _, source, _ in rows}
    for source in {*"abcd", None}:
        own = [r for r in found if sources[r.doc_id] == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02, abs=1)
    assert sorted(mixed_shares(docs).collect()) == sorted(found)
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "mix_shard", "mix_order"]
    copies = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert {r.doc_id: r.taken // r["size"] for r in found if r.taken} == {k: n for k, n in copies.items() if k not in (1000, 1001)}
    assert mixed_shares(docs.limit(0)).count() == 0
