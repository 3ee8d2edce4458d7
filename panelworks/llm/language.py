"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text byte by byte in both directions and gives every
position a probability for each language; a text's probabilities are the means
over its positions.  Training is backpropagation through time in numpy on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.words import texts

UNDETERMINED = "und"
UNITS = 8
WINDOW = 128
LANES = 4096
#: Byte 0 stands for "no input": its update gate is shut, so the state passes unchanged.
SHUT = 30.0
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


@dataclass
class ByteTagger:
    """``inputs[d]`` (3U x 256) and ``states[d]`` (3U x U) feed the update, reset and
    candidate gates of direction ``d``; ``outputs[d]`` (L x U) and ``bias`` give the scores."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, languages: list[str], units: int = UNITS, seed: int = 3) -> ByteTagger:
        random = np.random.default_rng(seed)

        def draw(*shape, scale):
            return (random.normal(size=shape) * scale).astype(np.float32)

        tagger = cls(languages, draw(2, 3 * units, 256, scale=0.3), draw(2, 3 * units, units, scale=units**-0.5),
                     draw(2, len(languages), units, scale=0.3), np.zeros((len(languages), 1), np.float32))
        tagger.shut()
        return tagger

    def shut(self) -> None:
        self.inputs[:, :, 0] = 0
        self.inputs[:, : self.states.shape[2], 0] = SHUT

    def step(self, side: int, column: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """One byte for every lane: new state, both gates, candidate and its recurrent part."""
        units = len(state)
        fed = np.take(self.inputs[side], column, axis=1, mode="clip")
        back = self.states[side] @ state
        gates = fed[: 2 * units]
        gates += back[: 2 * units]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:units], gates[units:]
        candidate = np.tanh(fed[2 * units :] + reset * back[2 * units :])
        return candidate + update * (state - candidate), update, reset, candidate, back[2 * units :]

    def order(self, side: int, length: int) -> range:
        return range(length) if side == 0 else range(length - 1, -1, -1)

    def probabilities(self, window: np.ndarray) -> np.ndarray:
        """Of every position of ``window`` (positions x lanes), by position, language and lane."""
        scores = np.repeat(self.bias[None], len(window), axis=0) + np.zeros((1, 1, window.shape[1]), np.float32)
        for side in (0, 1):
            state = np.zeros((self.states.shape[2], window.shape[1]), np.float32)
            for t in self.order(side, len(window)):
                state = self.step(side, window[t], state)[0]
                scores[t] += self.outputs[side] @ state
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, window: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        length, lanes = window.shape
        units = self.states.shape[2]
        runs, scores = [], np.repeat(self.bias[None], length, axis=0) + np.zeros((1, 1, lanes), np.float32)
        for side in (0, 1):
            state, run = np.zeros((units, lanes), np.float32), {}
            for t in self.order(side, length):
                run[t] = (state, *self.step(side, window[t], state))
                state = run[t][1]
                scores[t] += self.outputs[side] @ state
            runs.append(run)
        wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
        wrong /= wrong.sum(axis=1, keepdims=True)
        wrong[:, labels, np.arange(lanes)] -= 1
        wrong *= (window > 0)[:, None, :] / np.float32(max(1, np.count_nonzero(window)))
        inputs, states, outputs = (np.zeros_like(x) for x in (self.inputs, self.states, self.outputs))
        for side in (0, 1):
            ahead, fed = np.zeros((units, lanes), np.float32), np.empty((length, 3 * units, lanes), np.float32)
            for t in reversed(self.order(side, length)):
                before, after, update, reset, candidate, recurrent = runs[side][t]
                outputs[side] += wrong[t] @ after.T
                ahead = ahead + self.outputs[side].T @ wrong[t]
                inner = ahead * (1 - update) * (1 - candidate**2)
                fed[t, :units] = ahead * (before - candidate) * update * (1 - update)
                fed[t, units : 2 * units] = inner * recurrent * reset * (1 - reset)
                fed[t, 2 * units :] = inner * reset
                states[side] += fed[t] @ before.T
                ahead = ahead * update + self.states[side].T @ fed[t]
                fed[t, 2 * units :] = inner
            for gate in range(3 * units):
                inputs[side, gate] = np.bincount(window.ravel(), fed[:, gate].ravel(), minlength=256)
        return [inputs, states, outputs, wrong.sum(axis=(0, 2))[:, None]]

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int, lanes: int = 192, rate: float = 0.02) -> None:
        """Adam steps over shuffled windows (lanes x positions)."""
        weights = [self.inputs, self.states, self.outputs, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        random = np.random.default_rng(5)
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), lanes)
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(weights, self.gradients(windows[chosen].T, labels[chosen]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            self.shut()


def _pieces(length: int, most: int) -> np.ndarray:
    """Bounds that cut a text into windows of nearly equal length."""
    return np.linspace(0, length, -(-length // most) + 1).astype(np.int64)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = 400, windows: int = 6, window_bytes: int = 64,
          steps: int = 260) -> ByteTagger | None:
    """Fit a tagger on ``labelled`` rows; None if none has both text and language.

    The sample is bounded: ``per_language`` texts of each language, chosen by a
    hash of their id, with ``windows`` stretches of ``window_bytes`` spread over each.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (rows.where("lang is not null and text is not null and id is not null").select("id", "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("id"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, langs = [], []
            for text, lang in zip(texts(batch.column(1)), batch.column(2).to_pylist()):
                for start in np.unique(np.linspace(0, max(0, len(text) - window_bytes), windows).astype(int)):
                    parts.append(text[start : start + window_bytes])
                    langs.append(lang)
            yield pa.record_batch([pa.array(parts, pa.binary()), pa.array(langs, pa.string())], ["part", "lang"])

    sample = (rows.where("text is not null and lang is not null").join(F.broadcast(chosen), "id", "left_semi")
              .select("id", "text", "lang").mapInArrow(cut, "part binary, lang string").toPandas())
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "part"])
    languages = sorted(sample["lang"].unique())
    tagger = ByteTagger.initial(languages)
    stretches = np.stack([np.frombuffer(bytes(part).ljust(window_bytes, b"\0"), np.uint8) for part in sample["part"]])
    labels = np.searchsorted(languages, sample["lang"])
    # Every language gets the same weight, however many texts it has.
    counts = np.bincount(labels)
    repeated = np.concatenate([np.resize(np.flatnonzero(labels == k), counts.max()) for k in range(len(languages))])
    tagger.fit(stretches[repeated], labels[repeated], steps)
    return tagger


def has_letters(text: bytes | None) -> bool:
    """Whether a text has a letter of any script; signs for numbers, such as ½ or Ⅷ, are none."""
    return bool(text) and bool(_ASCII_LETTER.search(text) or (not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))))


def pooled(tagger: ByteTagger, contents: list[bytes]) -> np.ndarray:
    """Mean position probabilities of each whole text, by text and language."""
    bounds = [_pieces(len(text), WINDOW) for text in contents]
    offsets = np.cumsum([0] + [len(text) for text in contents])
    starts = np.concatenate([b[:-1] + o for b, o in zip(bounds, offsets)])
    lengths = np.concatenate([np.diff(b) for b in bounds])
    owners = np.repeat(np.arange(len(contents)), [len(b) - 1 for b in bounds])
    data = np.frombuffer(b"".join(contents) + bytes(WINDOW), np.uint8)
    totals = np.zeros((len(contents), len(tagger.languages)))
    order = np.argsort(lengths, kind="stable")
    for first in range(0, len(order), LANES):
        lanes = order[first : first + LANES]
        places = np.arange(lengths[lanes].max())[:, None]
        inside = places < lengths[lanes]
        window = np.where(inside, data[starts[lanes] + places], 0)
        chances = np.einsum("tlb,tb->bl", tagger.probabilities(window), inside.astype(np.float32))
        np.add.at(totals, owners[lanes], chances)
    return totals / np.maximum(1, np.diff(offsets))[:, None]


def predictions(tagger: ByteTagger | None, contents: list[bytes | None]) -> tuple[list[str], np.ndarray]:
    """Language and its probability for each text; ``und`` and 0 where there is nothing to go by."""
    langs, scores = [UNDETERMINED] * len(contents), np.zeros(len(contents))
    usable = [i for i, text in enumerate(contents) if tagger and has_letters(text)]
    for first in range(0, len(usable), 2000):
        some = usable[first : first + 2000]
        for i, row in zip(some, pooled(tagger, [contents[i] for i in some])):
            langs[i], scores[i] = tagger.languages[row.argmax()], min(1.0, row.max())
    return langs, scores


def identify(docs: DataFrame, tagger: ByteTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row, from its whole text alone.

    ``score`` is the pooled probability of the predicted language.  Texts that
    are null or hold no letter get ``und`` with score 0, and so does every text
    if there is no tagger.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = predictions(tagger, texts(batch.column(1)))
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                  ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def least_probability(held_out: DataFrame, tagger: ByteTagger | None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> float:
    """Probability below which a text fits no learned language.

    It lies halfway between the least that any labelled text of ``held_out`` gets and that of a blind guess, so texts
    like the labelled ones stay; 0 if there is nothing to go by.
    """
    if tagger is None:
        return 0.0
    found = identify(held_out.where(F.col(lang_col).isNotNull()), tagger, id_col, text_col)
    least = found.where(F.col("lang_pred") != UNDETERMINED).agg(F.min("score")).first()[0]
    return 0.0 if least is None else (least + 1 / len(tagger.languages)) / 2


def with_known_language(docs: DataFrame, tagger: ByteTagger | None, text_col: str = "text", least: float = 0.0) -> DataFrame:
    """``docs`` without the texts that are in no language: null, without letters, or of a probability below ``least``.

    Without a tagger all texts with letters stay.
    """
    column = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = texts(batch.column(column))
            if tagger is None:
                kept = [has_letters(text) for text in contents]
            else:
                kept = [lang != UNDETERMINED and score >= least for lang, score in zip(*predictions(tagger, contents))]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
