"""Scoring texts with a hashed maximum-entropy language model.

The model predicts each word from the words before it.  Features are the word
before, the one before that (a skip) and both together.  The softmax is factored
by nested classes: all words stand in a tree whose nodes have up to 16 about
equally frequent branches, and a word's probability is the product of one softmax
per node on the way to it.  Every feature has a row of 16 weights at every node,
in one hashed table.  A word costs as many steps as its frequency asks for, so the
tree can hold the whole vocabulary: every frequent word has a leaf, rare and unseen
words share leaves by their codes and split the leaf's probability by their counts.

Counting covers the whole training corpus.  Training is distributed: in every
round each task takes gradient steps on its own texts, starting from the common
weights, and the moves of each row are averaged over the tasks that moved it.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.tables import stored
from panelworks.llm.words import WordCodes, spaced_words, texts

FEATURES = 3
BRANCHES = 16
#: By default a word has a leaf of its own from this share of all tokens on.
FREQUENT_SHARE = 2.0**-20
#: By default the weights stop growing with the vocabulary at this many rows, a power of two.
MOST_ROWS = 2**18
#: Rows travel in blocks of this size.
BLOCK = 2**12
#: Tokens that one training task learns from, so that weights sent stay in proportion to the texts read.
TASK_TOKENS = 2**22
END = b"\n"  # white space, so no word equals it
STEP_TOKENS = 8192
RATE = 0.5


@dataclass
class Vocabulary:
    """Counts of the training corpus: its frequent words by code, the totals over all words, and the smoothed
    counts of the groups that all other words are dealt to by their codes."""

    codes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    groups: np.ndarray

    def __post_init__(self) -> None:
        weights = np.concatenate([self.counts + 0.5, self.groups])
        order = np.argsort(-weights, kind="stable")
        #: Leaf of each frequent word, then of each group.
        self.leaves = np.empty(len(order), np.int32)
        self.leaves[order] = np.arange(len(order), dtype=np.int32)
        self.leaf_weights = weights[order]
        # Codes are spread evenly, so their first bits lead to within a few places of each.
        bits = max(1, len(self.codes).bit_length())
        self.shift = np.uint64(64 - bits)
        self.near = np.searchsorted(self.codes, np.arange(2**bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.widest = int(np.diff(self.near, append=len(self.codes)).max(initial=0))

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Index of each word among the frequent ones, or their number plus its group for others."""
        others = len(self.codes) + codes.view(np.int64) % len(self.groups)
        if not len(self.codes):
            return others
        at, open_ = self.near[codes >> self.shift], np.arange(len(codes))
        for _ in range(self.widest):
            place = np.minimum(at[open_], len(self.codes) - 1)
            known, own = self.codes[place], codes[open_]
            others[open_[known == own]] = place[known == own]
            open_ = open_[known < own]
            at[open_] += 1
        return others


class MaxentModel:
    """The tree over the leaves and the hashed ``weights`` of its nodes.

    ``steps`` lists node and branch (``BRANCHES * node + branch``) on the way to
    each leaf; those of leaf ``i`` start at ``first_step[i]``.  ``bias`` holds the
    log share of each branch by the counts.
    """

    def __init__(self, vocabulary: Vocabulary, most_rows: int = MOST_ROWS):
        size = len(vocabulary.leaf_weights)
        sums = np.concatenate([[0.0], np.cumsum(vocabulary.leaf_weights)])
        self.weights = np.zeros((min(most_rows, 2 ** max(14, int(vocabulary.distinct).bit_length() - 1)), BRANCHES), np.float32)
        first, last, number = np.array([0]), np.array([size]), 0
        leaves, steps, bias = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        while len(first):
            # Inner bounds lie where the weight is shared out evenly, or at every leaf if there are few.
            share = np.arange(1, BRANCHES) / BRANCHES
            even = np.searchsorted(sums, sums[first, None] + (sums[last] - sums[first])[:, None] * share)
            few = first[:, None] + np.arange(1, BRANCHES)
            inner = np.where((last - first <= BRANCHES)[:, None], few, np.maximum(even, first[:, None] + 1))
            bounds = np.column_stack([first, np.minimum(inner, last[:, None]), last])
            begin, end = bounds[:, :-1], bounds[:, 1:]
            with np.errstate(divide="ignore"):
                bias.append(np.maximum(np.log((sums[end] - sums[begin]) / (sums[last] - sums[first])[:, None]), -30))
            node, branch = np.nonzero(end > begin)
            begin, end = begin[node, branch], end[node, branch]
            counts = end - begin
            leaves.append(np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
            steps.append(np.repeat((number + node) * BRANCHES + branch, counts))
            number += len(first)
            first, last = begin[counts > 1], end[counts > 1]
        leaves, steps = np.concatenate(leaves), np.concatenate(steps)
        self.steps = steps[np.argsort(leaves, kind="stable")].astype(np.int32)
        self.depth = np.bincount(leaves, minlength=size).astype(np.int32)
        self.first_step = np.cumsum(self.depth) - self.depth
        self.bias = np.concatenate(bias).astype(np.float32)

    @staticmethod
    def features(leaves: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Codes of the features at each position (FEATURES x tokens); ``starts`` marks the first word of a text."""
        before = np.concatenate([[-1], leaves[:-1]]).astype(np.int64)
        before[starts] = -1
        skipped = np.concatenate([[-1], before[:-1]])
        skipped[starts] = -2
        mixed = np.stack([before * 3, skipped * 3 + 1, (before * 1_000_000_007 + skipped) * 3 + 2]).astype(np.uint64)
        mixed = (mixed + np.uint64(7)) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> np.uint64(32))

    def choices(self, features: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        """All steps to some leaves: token, branch taken, rows of its features, and the probability of every branch."""
        depth = self.depth[leaves]
        token = np.repeat(np.arange(len(leaves)), depth)
        step = self.steps[np.arange(len(token)) + np.repeat(self.first_step[leaves] - np.cumsum(depth) + depth, depth)]
        node, branch = step // BRANCHES, step % BRANCHES
        rows = np.take(features, token, axis=1) + node.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        rows *= np.uint64(0xFF51AFD7ED558CCD)
        rows = ((rows >> np.uint64(32)) & np.uint64(len(self.weights) - 1)).view(np.int64)
        odds = np.take(self.bias, node, axis=0)
        for own in rows:
            odds += np.take(self.weights, own, axis=0)
        np.exp(np.minimum(odds, 60, out=odds), out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return token, branch, rows, odds

    def log_probabilities(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Base-10 logarithm of the probability of each token's leaf."""
        token, branch, _, chances = self.choices(features, leaves)
        chosen = np.maximum(chances[np.arange(len(branch)), branch], 1e-30)
        return np.bincount(token, np.log10(chosen), len(leaves))

    def step(self, features: np.ndarray, leaves: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step on some tokens; ``seen`` holds the squared slopes of each row so far, which shorten its steps."""
        _, branch, rows, slopes = self.choices(features, leaves)
        if not len(branch):
            return
        slopes[np.arange(len(branch)), branch] -= 1
        for own in rows:
            order = np.argsort(own)
            places = own[order]
            firsts = np.flatnonzero(np.diff(places, prepend=-1))
            places, counts = places[firsts], np.diff(firsts, append=len(order))
            total = np.take(slopes, order[firsts], axis=0)
            if (several := counts > 1).any():
                equal = np.take(slopes, order[np.repeat(several, counts)], axis=0)
                total[several] = np.add.reduceat(equal, np.cumsum(counts[several]) - counts[several], axis=0)
            squares = np.take(seen, places) + np.einsum("ij,ij->i", total, total)
            seen[places] = squares
            total *= (-RATE / np.sqrt(squares + 1))[:, None]
            total += np.take(self.weights, places, axis=0)
            self.weights[places] = total


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(code, n)``: how often each word stands in ``docs``, by its 64-bit code; every text ends with ``END``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held, size = WordCodes(), [], 0

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array(found.view(np.int64)), pa.array(counts)], ["code", "n"])

        for batch in batches:
            for text in texts(batch.column(0)):
                held.append(codes.of([*spaced_words(text), END]))
                size += len(held[-1])
                if size >= 2_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def vocabulary_of(counts: DataFrame, frequent_share: float = FREQUENT_SHARE) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1.0, tokens * frequent_share)
    frequent = counts.where(F.col("n") >= least).toArrow()
    codes, often = (frequent[name].to_numpy() for name in ("code", "n"))
    codes = codes.astype(np.int64).view(np.uint64)
    order = np.argsort(codes)
    # A group of rare words is about as frequent as the rarest frequent word; one at least is there for unseen words.
    number = max(1, int(np.ceil((tokens - int(often.sum())) / least)))
    rare = (counts.where(F.col("n") < least).groupBy(F.pmod("code", F.lit(number)).alias("group"))
            .agg((F.sum("n") + 0.5 * F.count("*")).alias("weight")).toArrow())
    groups = np.full(number, 0.5)
    groups[rare["group"].to_numpy()] += rare["weight"].to_numpy()
    return Vocabulary(codes[order], often.astype(np.int64)[order], tokens, distinct, groups)


def _sequences(contents: list[bytes | None], codes: WordCodes, vocabulary: Vocabulary, most: int):
    """Groups of texts of about ``most`` tokens: codes, frequent-word indices and the start of each text."""
    held, size = [], 0
    for number, text in enumerate(contents, 1):
        held.append(codes.of([*spaced_words(text), END]))
        size += len(held[-1])
        if size >= most or number == len(contents):
            whole = np.concatenate(held)
            yield whole, vocabulary.find(whole), np.cumsum([0] + [len(h) for h in held[:-1]])
            held, size = [], 0


def train(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", rounds: int = 2, most_rows: int = MOST_ROWS) -> MaxentModel:
    """Fit the model on all ``docs``; every text is used in one of the rounds."""
    model = MaxentModel(vocabulary, most_rows)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    docs = docs.select(F.col(text_col).cast("string").alias("text"))
    for number in range(rounds):
        common = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], common=common) -> Iterator[pa.RecordBatch]:
            own, words, codes = copy.copy(common.value), shared.value, WordCodes()
            own.weights, seen = own.weights.copy(), np.zeros(len(own.weights), np.float32)
            for batch in batches:
                for _, found, starts in _sequences(texts(batch.column(0)), codes, words, 8 * STEP_TOKENS):
                    leaves = words.leaves[found]
                    features = own.features(leaves, starts)
                    for first in range(0, len(found), STEP_TOKENS):
                        own.step(features[:, first : first + STEP_TOKENS], leaves[first : first + STEP_TOKENS], seen)
            for first in range(0, len(seen), BLOCK):
                moved = np.flatnonzero(seen[first : first + BLOCK])
                if len(moved):
                    change = (own.weights[first + moved] - common.value.weights[first + moved]).astype(np.float16)
                    yield pa.record_batch([pa.array([first], pa.int64()), pa.array([moved.astype(np.int16).tobytes()], pa.binary()),
                                           pa.array([change.tobytes()], pa.binary())], ["first", "rows", "change"])

        def opened(row) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
            total, times = np.zeros((BLOCK, BRANCHES), np.float32), np.zeros((BLOCK, 1), np.float32)
            rows = np.frombuffer(row.rows, np.int16)
            total[rows], times[rows] = np.frombuffer(row.change, np.float16).reshape(-1, BRANCHES), 1
            return row.first, (total, times)

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).coalesce(max(1, vocabulary.tokens // rounds // TASK_TOKENS))
        moves = (part.mapInArrow(learn, "first long, rows binary, change binary").rdd.map(opened)
                 .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).mapValues(lambda x: (x[0] / np.maximum(x[1], 1)).astype(np.float16)))
        model = copy.copy(model)
        model.weights = model.weights.copy()
        for first, moved in moves.collect():
            model.weights[first : first + BLOCK] += moved[: len(model.weights) - first]
    return model


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                frequent_share: float = FREQUENT_SHARE, most_rows: int = MOST_ROWS) -> DataFrame:
    """Log10 probability of every whole text under a model learned from ``training``.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end
    of text; a null or empty text is its end alone.  Returns one row per input row:
    ``(id_col, n_tokens, n_known, train_tokens, base_score, score)``.
    ``n_known`` counts tokens seen in training and ``base_score`` is the
    probability by smoothed word counts alone.

    Counts of frequent words are at hand in every task.  All other words are
    joined with their counts, so no table of the whole vocabulary is held anywhere.

    Two bounds keep the model within a task's memory: words below
    ``frequent_share`` of all tokens share leaves, and ``most_rows`` limits the
    weights.  A share of 0 and a limit above the number of words switch them off.
    """
    counts = stored(count_words(training, text_col), "word_counts")
    vocabulary = vocabulary_of(counts, frequent_share)
    model = train(training, vocabulary, text_col, most_rows=most_rows)
    context = docs.sparkSession.sparkContext
    shared, learned = context.broadcast(vocabulary), context.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codes, number = shared.value, WordCodes(), TaskContext.get().partitionId() << 33
        # Of a word in a group only the group's share is known here.
        logs = np.concatenate([np.log10(words.counts + 0.5), np.zeros(len(words.groups))])
        shares = np.concatenate([np.zeros(len(words.counts)), np.log10(words.groups)])
        for batch in batches:
            rows: list[tuple] = []
            for whole, found, starts in _sequences(texts(batch.column(1)), codes, words, 4 * STEP_TOKENS):
                leaves = words.leaves[found]
                features = MaxentModel.features(leaves, starts)
                chances = np.concatenate([
                    learned.value.log_probabilities(features[:, i : i + STEP_TOKENS], leaves[i : i + STEP_TOKENS])
                    for i in range(0, len(found), STEP_TOKENS)])
                rare = found >= len(words.codes)
                sums = [np.add.reduceat(x, starts) for x in (chances - shares[found], logs[found], (~rare).astype(np.int64))]
                ends = np.append(starts[1:], len(found))
                others = [whole[a:b][rare[a:b]].view(np.int64) for a, b in zip(starts, ends)]
                rows += zip(ends - starts, *sums, others)
            kinds = [pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64())]
            numbers = pa.array(np.arange(number, number + len(rows)))
            number += len(rows)
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.record_batch([numbers, batch.column(0), *columns],
                                  ["row", "id", "n_tokens", "chance", "logs", "n_frequent", "rare"])

    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        score, "row long, id long, n_tokens long, chance double, logs double, n_frequent long, rare array<long>"), "scored")
    rare = (rows.select("row", F.explode("rare").alias("code")).join(counts, "code", "left").groupBy("row")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("n_rare")))
    base = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("chance") + rare_logs).alias("score"))
