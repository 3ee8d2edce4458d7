"""Packing: exact token ids, full sequences and a steady mix of sources."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelworks.llm import packing


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def writer(definition):
    return packing.TokenWriter(definition), Tokenizer.from_str(definition)


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from("ab'sé汉1.,  \n\t\r 　\x1c\x85") | st.characters(codec="utf-8"), max_size=30))
def test_ids_are_those_of_the_definition(writer, text):
    own, whole = writer
    assert np.frombuffer(own.of(text), own.kind).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a<|endoftext|> b", " " * 10_001 + "x", "", "it's 3rd\n"])
def test_ids_of_odd_texts(writer, text):
    own, whole = writer
    assert own.ranked
    assert np.frombuffer(own.of(text), own.kind).tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("total", [0, 1, 1023, 1024, 5000, 9 * 1024 + 8 + 1])
def test_sequence_starts(total):
    starts, first = packing.sequence_starts(0, total, total)
    sizes = np.diff(np.append(starts, total)).tolist()
    assert first == 0 and sum(sizes) == total and sorted(sizes, reverse=True) == sizes
    assert all(size == 1024 or bin(size).count("1") == 1 for size in sizes)
    for cut in range(0, total, 700):
        later, number = packing.sequence_starts(cut, total, total)
        assert later.tolist() == starts[number:].tolist() and later[0] <= cut


def sequences(pieces):
    found = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        held = found.setdefault(piece.sequence_id, [])
        assert piece.offset == sum(p.length for p in held) and len(piece.ids) == 4 * piece.length
        held.append(piece)
    return [found[number] for number in range(len(found))]


def test_every_token_is_packed_once_in_the_mix_of_the_corpus(spark, definition, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 4096)  # many blocks for few rows
    draw = random.Random(3)
    sizes = {"large": 4000, "middle": 1500, "small": 700, None: 300}
    rows, number = [(-1, None, "large"), (-2, "", "tiny"), (-3, "one long text " * 3000, "middle")], 0
    for source, size in sizes.items():
        while size > 0:
            words = draw.randint(1, 60)
            rows.append((number, " ".join(draw.choice(["river", "stone", "Über", "x1"]) for _ in range(words)), source))
            number, size = number + 1, size - words
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3, "doc_id")
    pieces = packing.packed(docs).collect()
    whole = Tokenizer.from_str(definition)
    for doc_id, text, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        expected = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == expected
        assert {p.doc_tokens for p in own} == {len(expected)}
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own[:-1]]]).tolist()
    found = sequences(pieces)
    total = sum(p.length for p in pieces)
    assert [sum(p.length for p in s) for s in found[: total // 1024]] == [1024] * (total // 1024)
    assert all(bin(sum(p.length for p in s)).count("1") == 1 for s in found[total // 1024 :])
    # What a source is owed at the end of any sequence, or has had too early, is less than one turn of every source.
    sources = {doc_id: source for doc_id, _, source in rows}
    given_out, packed_so_far = dict.fromkeys([*sizes, "tiny"], 0), 0
    share = {s: sum(p.length for p in pieces if sources[p.doc_id] == s) / total for s in given_out}
    for sequence in found:
        for piece in sequence:
            given_out[sources[piece.doc_id]] += piece.length
            packed_so_far += piece.length
        assert max(abs(share[s] * packed_so_far - given_out[s]) for s in given_out) < packing.TURN * len(given_out)


def test_odd_rows(spark):
    rows = [(1, "the same text", "a"), (1, "the same text", "a"), (None, "no number", None), (2, None, "b"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "*", *[F.lit("extra").alias(name) for name in ("id", "block", "part", "of", "n", "ids", "offset")])
    found = packing.packed(docs).collect()
    assert sum(p.length for p in found) == 4 + 4 + 3 + 1 + 1
    assert {p.doc_id for p in found} == {1, 2, 3, None}
    sequences(found)
    assert packing.packed(docs.limit(0)).collect() == []
