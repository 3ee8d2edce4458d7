"""Hard negatives for contrastive training: rows of another label that score high, but clearly below a positive.

Each positive of an anchor asks for the best negatives within a window of scores
below its own.  The windows overlap.  Their upper limits cut the scores into
disjoint slots, so every negative is kept once, for its slot, and each task
combines what it finds to the best ``k`` of a slot.  The windows are then answered
from the slots below their limits, the highest first.

Every anchor meets every row.  Anchors are held in blocks of bounded size while
rows stream by, so memory depends neither on the rows nor on a label's share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.tables import stored

#: Anchors that a task holds at a time; rows are sent once for each such block.
ANCHOR_BLOCK = 2**16
#: Components are rounded down to whole numbers of this fraction, which makes scores exact.
SCALE = 256
_LEAST = np.iinfo(np.int64).min


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; those beyond 64 bits become the nearest 64-bit number."""
    width = left.shape[1]
    safe = np.sqrt(2.0**53 / max(1, width))  # sums of such products are exact in double precision
    wide = [np.abs(side).max(axis=1, initial=0) > safe for side in (left, right)]
    found = np.where(wide[0][:, None], 0, left) @ np.where(wide[1][:, None], 0, right).T
    found = found.astype(np.int64)

    def exact(one: np.ndarray, many: np.ndarray) -> list[int]:
        numbers = [int(x) for x in one]
        return [min(max(sum(a * int(b) for a, b in zip(numbers, other)), _LEAST + 1), -_LEAST - 1) for other in many]

    for row in np.flatnonzero(wide[0]):
        found[row] = exact(left[row], right)
    for row in np.flatnonzero(wide[1]):
        found[:, row] = exact(right[row], left)
    return found


class BestBySlot:
    """The ``k`` best rows seen so far in every slot of some anchors; higher scores first, then smaller ids.

    ``limits`` holds the upper limits of each anchor's slots, falling, and one last limit below all of them.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray, same_label: bool, k: int):
        self.ids, self.labels, self.vectors, self.limits, self.same_label, self.k = ids, labels, vectors, limits, same_label, k
        self.enough = np.full((len(ids), limits.shape[1] - 1), _LEAST + 1)  # what a row must score to enter a slot
        self.best = [np.zeros(0, np.int64)] * 4  # anchor, slot, score, id

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        held, step = [self.best], max(1, 2**22 // max(1, len(ids)))
        for first in range(0, len(self.ids), step):
            part = slice(first, first + step)
            scores = products(self.vectors[part], vectors)
            allowed = ((self.labels[part, None] == labels) == self.same_label) & (self.ids[part, None] != ids)
            for slot in range(self.enough.shape[1]):
                lowest = np.maximum(self.limits[part, slot + 1] + 1, self.enough[part, slot])
                fitting = np.where(allowed & (scores <= self.limits[part, slot, None]) & (scores >= lowest[:, None]), scores, _LEAST)
                if len(ids) > self.k:
                    least = np.partition(fitting, -self.k, axis=1)[:, -self.k, None]
                    fitting[fitting < least] = _LEAST
                anchor, row = np.nonzero(fitting != _LEAST)
                held.append([anchor + first, np.full(len(row), slot), scores[anchor, row], ids[row]])
        anchor, slot, score, found = (np.concatenate(column) for column in zip(*held))
        order = np.lexsort((found, -score, slot, anchor))
        group = (anchor * self.enough.shape[1] + slot)[order]
        place = np.arange(len(order)) - np.searchsorted(group, group)
        self.best = [column[order[place < self.k]] for column in (anchor, slot, score, found)]
        last = order[place == self.k - 1]
        self.enough[anchor[last], slot[last]] = score[last]

    def rows(self) -> pa.RecordBatch:
        anchor, slot, score, found = self.best
        return pa.record_batch([pa.array(x) for x in (self.ids[anchor], slot, found, score)], ["anchor_id", "slot", "id", "score"])


def _combined(same_label: bool, k: int):
    """Anchors and the rows that they meet, in that order for every ``cell``, to the best rows of each slot."""
    def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        for size in np.unique(sizes):
            own = batch if (sizes == size).all() else batch.filter(pa.array(sizes == size))
            values = own.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield int(size), own, np.floor(values * SCALE).reshape(own.num_rows, size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, waiting, slots = None, [], {}
        for batch in batches:
            keys = batch.column("cell").to_numpy() * 2 + batch.column("is_row").to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for first, last in zip(bounds, bounds[1:]):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                if cell != keys[first] // 2:
                    yield from (best.rows() for best in slots.values())
                    cell, waiting, slots = keys[first] // 2, [], {}
                if keys[first] % 2 == 0:
                    waiting.append(part)
                    continue
                if waiting:
                    for size, own, vectors in by_length(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]):
                        limits = own.column("limits").flatten().to_numpy().reshape(own.num_rows, -1)
                        slots[size] = BestBySlot(own.column("id").to_numpy(), own.column("label").to_numpy(), vectors, limits, same_label, k)
                    waiting = []
                for size, own, vectors in by_length(part):
                    if size in slots:
                        slots[size].add(own.column("id").to_numpy(), own.column("label").to_numpy(), vectors)
        yield from (best.rows() for best in slots.values())

    return search


def _best_by_slot(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """``(anchor_id, slot, id, score)``: the best ``k`` rows of every slot in ``anchors.limits``."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripes = max(1, tasks // blocks)

    def dealt(df: DataFrame, block: Column, stripe: Column, is_row: bool) -> DataFrame:
        limits = F.lit(None).cast("array<bigint>") if is_row else F.col("limits")
        placed = df.withColumn("limits", limits).withColumn("block", block).withColumn("stripe", stripe)
        return placed.select((F.col("block") * stripes + F.col("stripe")).cast("int").alias("cell"), F.lit(is_row).alias("is_row"), "id", "label", "vector", "limits")

    def hashed(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    met = dealt(anchors, hashed(blocks), every(stripes), False).unionByName(dealt(rows, every(blocks), hashed(stripes), True))
    found = met.repartitionById(blocks * stripes, "cell").sortWithinPartitions("cell", "is_row").mapInArrow(
        _combined(same_label, k), "anchor_id long, slot long, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: float = 0.3, most: float = 0.9,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """The hardest negatives among ``rows`` for each of ``anchors`` and its best positives.

    A score is the inner product of two vectors in whole 1/256ths, rounded down.
    An anchor's positives are the ``positives`` best rows of its own label; their
    negatives are the ``negatives`` best rows of other labels that score between
    ``least`` and ``most`` times (two decimals count) what the positive does.
    Equal scores are ordered by id.  Returns ``(anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score)``.

    Rows without an id, label or vector or with a null or non-finite component
    take no part.  A row never meets rows of its own id, and only vectors of equal
    length meet.  Of anchors with one id a single one is used; other repeated rows
    are all ranked.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")).where(
            "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> coalesce(NOT isnan(x) AND abs(x) < double('infinity'), false))")

    rows = usable(rows)
    chosen = stored(usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select("id", "own.*"), "anchors")
    blocks = -(-max(1, chosen.count()) // ANCHOR_BLOCK)

    everything = chosen.withColumn("limits", F.array(F.lit(2**63 - 1), F.lit(-(2**63))))
    best = _best_by_slot(rows, everything, blocks, True, positives).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "place")

    def share(part: float, rounded: str) -> Column:
        return F.expr(f"cast({rounded}(positive_score * {round(100 * part)}BD / 100BD) AS bigint)")

    windows = stored(best.withColumn("lower", share(least, "ceil")).withColumn("upper", share(most, "floor")), "positives")
    # Positives come by falling score, so their upper limits fall too; anchors with few positives get empty slots.
    limits = windows.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list("upper"), asc=False).alias("uppers"), (F.min("lower") - 1).alias("end"))
    limits = limits.select("id", F.concat("uppers", F.array_repeat(F.least("end", F.array_min("uppers")), F.lit(positives + 1) - F.size("uppers"))).alias("limits"))
    slots = _best_by_slot(rows, chosen.join(limits, "id"), blocks, False, negatives).withColumnRenamed("anchor_id", "of")

    # A window takes the slots from its own limit down; they are disjoint, so their order is that of the scores.
    inside = (F.col("of") == F.col("anchor_id")) & (F.col("slot") >= F.col("place") - 1) & (F.col("score") >= F.col("lower"))
    order = Window.partitionBy("anchor_id", "place").orderBy("slot", F.desc("score"), "id")
    met = windows.join(slots.drop("place"), inside).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return met.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
