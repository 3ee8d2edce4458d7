"""Benchmark items that documents contain, found by greedy string tiling.

Documents and items that share a run of five words are compared.  The longest
common runs are marked first, and no word is marked twice, so an item is found
even when its parts stand in another order.
"""

from __future__ import annotations

import heapq
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.tables import stored
from panelworks.llm.words import WordCodes, plain_words, shingles, texts

SEED_WORDS = 5
COVERAGE = 0.6
#: Places of the seed filter (half a megabyte). A fuller filter only lets more documents through to the join.
FILTER_BITS = 2**22
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


#: Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
_PLANE = "".join(map(chr, range(0x10000)))
#: Vowel signs and other marks belong to the letter before them.
_MARKS = "".join(c for c in _PLANE if unicodedata.category(c)[0] == "M")
_LETTERS = "".join(re.findall(rf"[^\W_{_UNSPACED}]", _PLANE)) + re.sub(f"[{_UNSPACED}]", "", _MARKS)
_WORD = re.compile(rf"[{_UNSPACED}][{_MARKS}]*|[\U00020000-\U0003ffff]|(?:[{_LETTERS}]+|(?=[\U00010000-\U0001ffff])\w)+")
_SEPARATORS = re.compile(r"[\W_]+")
#: All but the Latin, Greek and Cyrillic scripts and signs: only there can be marks or scripts without spaces.
_SPECIAL = re.compile("[\u0300-\u036f\u0483-\u0489\u0530-\u1dff\u20d0-\u20ff\u2cef-\u2dff\u3005-\U0003ffff]")


def compared_words(text: bytes | None) -> list[bytes]:
    """Words of a text without letter case and punctuation; each character where a script has no spaces."""
    if not text or text.isascii():
        return plain_words(text)
    folded = unicodedata.normalize("NFKC", text.decode("utf-8", "replace")).casefold()
    plain = " ".join(_WORD.findall(folded)) if _SPECIAL.search(folded) else _SEPARATORS.sub(" ", folded)
    return plain.encode().split()


class RunningHash:
    """Karp-Rabin hashes of all runs of any given length of a word sequence."""

    def __init__(self, codes: np.ndarray):
        steps = np.full(len(codes), _BASE, np.uint64)
        steps[:1] = 1
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(steps), dtype=np.uint64)])
        back = np.full(len(codes) + 1, _INVERSE, np.uint64)
        back[0] = 1
        self.back = np.cumprod(back)

    def runs(self, length: int) -> np.ndarray:
        count = max(0, len(self.sums) - length)
        return (self.sums[length : length + count] - self.sums[:count]) * self.back[:count]


def tiles(text: np.ndarray, item: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs ``(start in text, start in item, length)``, the longest taken first."""
    used_text, used_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    text_hash, item_hash = RunningHash(text), RunningHash(item)
    taken = []

    def free_runs(i: int, j: int, length: int) -> Iterator[tuple[int, int, int]]:
        """The unmarked common runs within a stretch of the same diagonal."""
        same = (text[i : i + length] == item[j : j + length]) & ~used_text[i : i + length] & ~used_item[j : j + length]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
        for start, end in edges.reshape(-1, 2):
            yield -int(end - start), i + int(start), j + int(start)

    # Each pass finds the runs of at least `length` words; those of twice that length are marked already.
    length = max(shortest, 1 << max(0, min(len(text), len(item)).bit_length() - 1))
    while True:
        places: dict[int, list[int]] = {}
        for j, code in enumerate(item_hash.runs(length).tolist()):
            places.setdefault(code, []).append(j)
        runs = text_hash.runs(length)
        hits = np.flatnonzero(np.isin(runs, np.fromiter(places, np.uint64, len(places))))
        diagonals = {(i - j) for i in hits.tolist() for j in places[int(runs[i])]}
        queue = []
        for shift in diagonals:
            i, j = max(0, shift), max(0, -shift)
            queue += [run for run in free_runs(i, j, min(len(text) - i, len(item) - j)) if -run[0] >= length]
        heapq.heapify(queue)
        while queue:
            size, i, j = heapq.heappop(queue)
            if used_text[i : i - size].any() or used_item[j : j - size].any():
                for run in free_runs(i, j, -size):
                    if -run[0] >= length:
                        heapq.heappush(queue, run)
                continue
            used_text[i : i - size] = used_item[j : j - size] = True
            taken.append((i, j, -size))
        if length == shortest:
            return taken
        length = max(shortest, length // 2)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        found = []
        for text in texts(batch.column(1)):
            words = codes.of(compared_words(text))
            found.append(np.unique(shingles(words, SEED_WORDS)).view(np.int64) if len(words) >= SEED_WORDS else [])
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["item", "seeds"])


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit per place that some seed falls on; its size does not depend on the number of seeds."""
    place = F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.expr(f"shiftleft(1L, cast(seed & 63 AS int))")
    rows = seeds.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[rows["word"]] = rows["bits"]
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least ``coverage`` of an item's words in runs of five or more.

    Returns ``(id_col, item_col, n_tiles, covered_words, coverage)``, one row
    per document and item.  Letter case and punctuation do not count.  Null and
    empty texts match nothing, and neither do items of fewer than five words,
    which chance would find anywhere.  Rows without an id are passed over.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    items = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("item_text"))
    item_type = items.schema["item"].dataType.simpleString()
    seeds = stored(items.mapInArrow(_seeds, f"item {item_type}, seeds array<long>")
                   .select("item", F.explode("seeds").alias("seed")).distinct(), "item_seeds")
    known = docs.sparkSession.sparkContext.broadcast(_seed_filter(seeds))

    def with_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            found = []
            for text in texts(batch.column(1)):
                runs = shingles(codes.of(compared_words(text)), SEED_WORDS)
                runs = runs[known.value[(runs & np.uint64(FILTER_BITS - 1)).view(np.int64)]]
                found.append(np.unique(runs).view(np.int64) if len(runs) else None)
            column = pa.array(found, pa.list_(pa.int64()))
            yield pa.record_batch([*batch.columns, column], ["doc", "text", "seeds"]).filter(column.is_valid())

    candidates = stored(docs.mapInArrow(with_seeds, "doc long, text string, seeds array<long>"), "candidates")
    pairs = candidates.select("doc", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc", "item").distinct()

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            counts, covered, shares = [], [], []
            for text, item in zip(texts(batch.column(2)), texts(batch.column(3))):
                item_words = codes.of(compared_words(item))
                marked = tiles(codes.of(compared_words(text)), item_words)
                counts.append(len(marked))
                covered.append(sum(length for *_, length in marked))
                shares.append(covered[-1] / max(1, len(item_words)))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(covered, pa.int64()),
                 pa.array(shares, pa.float64())], ["doc", "item", "n_tiles", "covered_words", "coverage"])

    compared = (pairs.join(candidates.select("doc", "text"), "doc").join(items, "item")
                .select("doc", "item", "text", "item_text")
                .mapInArrow(tile, f"doc long, item {item_type}, n_tiles long, covered_words long, coverage double"))
    best = F.max(F.struct("coverage", "covered_words", "n_tiles")).alias("best")
    return (compared.where(F.col("coverage") >= coverage).groupBy("doc", "item").agg(best)
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.n_tiles", "best.covered_words",
                    "best.coverage"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    found = stored(contaminated(docs, items, id_col=id_col, text_col=text_col).select(id_col).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti").select(docs.columns)
