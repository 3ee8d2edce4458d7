"""The language model: exact count scores, held-out gain and probabilities that add up."""

import collections
import math
import random

import numpy as np
import pytest

from panelworks.llm.maxent import FEATURES, MaxentModel, Vocabulary, score_texts


def test_scores(spark):
    rng = random.Random(1)
    # Each word is followed by one of two others, which only a model of contexts can use.
    def text(length):
        words = [rng.randrange(60)]
        while len(words) < length:
            words.append((words[-1] * 7 + rng.choice([1, 5])) % 60)
        return " ".join(f"W{w}" for w in words)

    rows = [(i, text(rng.choice([5, 80])), "s") for i in range(1500)] + [(2000, None, "s"), (2001, "", "s"), (2002, "new words here " * 20_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    found = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 1200")).collect()}
    tokens = {number: [*(t or "").lower().split(), "\n"] for number, t, _ in rows}
    counts = collections.Counter(w for number, words in tokens.items() if number < 1200 for w in words)
    total = sum(counts.values())
    for number, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (found[number].n_tokens, found[number].n_known, found[number].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert found[number].base_score == pytest.approx(base)
    unseen = [found[i] for i in range(1200, 1500)]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_probabilities_add_up():
    vocabulary = Vocabulary(np.arange(10, dtype=np.uint64), np.arange(10, 0, -1), 80, 30, np.array([20.5, 15.0]))
    model = MaxentModel(vocabulary)
    model.weights = np.random.default_rng(0).normal(size=model.weights.shape).astype(np.float32) / 5
    features = np.tile(np.array([[3], [9], [27]], np.uint64), 12)
    chances = 10 ** model.log_probabilities(features, np.arange(12))
    assert chances.sum() == pytest.approx(1, abs=1e-5)


def test_context_tells_all_of_many_words_apart():
    size = 3000
    vocabulary = Vocabulary(np.arange(size, dtype=np.uint64), np.full(size, 50), 50 * size, size, np.array([0.5]))
    model = MaxentModel(vocabulary)
    # Every word is always followed by the same other one.
    leaves = np.tile(vocabulary.leaves[np.random.default_rng(1).permutation(size)], 40)
    features = model.features(leaves, np.array([0]))
    assert features.shape == (FEATURES, len(leaves))
    before = model.log_probabilities(features[:, -size:], leaves[-size:])
    seen = np.zeros(len(model.weights), np.float32)
    for first in range(0, len(leaves), size):
        model.step(features[:, first : first + size], leaves[first : first + size], seen)
    after = model.log_probabilities(features[:, -size:], leaves[-size:])
    assert np.mean(after > before + 1) > 0.99


def test_every_leaf_has_a_way_of_its_own():
    random = np.random.default_rng(4)
    for size in (1, 2, 16, 17, 700):
        counts = np.sort((random.pareto(1, size) * 9).astype(int) + 1)
        vocabulary = Vocabulary(np.arange(size, dtype=np.uint64), counts, int(counts.sum()), size, np.array([0.5]))
        model = MaxentModel(vocabulary)
        ways = {tuple(model.steps[first : first + depth]) for first, depth in zip(model.first_step, model.depth)}
        assert len(ways) == size + 1
        # Untrained, a leaf is as probable as its counts say.
        chances = 10 ** model.log_probabilities(np.zeros((FEATURES, size + 1), np.uint64), np.arange(size + 1))
        assert chances == pytest.approx(vocabulary.leaf_weights / vocabulary.leaf_weights.sum(), rel=1e-3)


def test_a_step_follows_the_slope():
    vocabulary = Vocabulary(np.arange(40, dtype=np.uint64), np.full(40, 5), 200, 40, np.array([0.5]))
    model = MaxentModel(vocabulary)
    leaves = np.random.default_rng(5).integers(0, 41, 500)
    features = model.features(leaves, np.array([0]))
    loss = -model.log_probabilities(features, leaves).sum()
    for _ in range(5):
        model.step(features, leaves, np.zeros(len(model.weights), np.float32))
        before, loss = loss, -model.log_probabilities(features, leaves).sum()
        assert loss < before
