"""Language identification: held-out accuracy, gradients and odd texts."""

import random

import numpy as np

from panelworks.llm.language import ByteTagger, identify, least_probability, train, with_known_language

WORDS = {"en": "the and with that from this have which house water".split(), "de": "der und mit dass von diese haben welche über schön".split()}


def rows(count, seed):
    rng = random.Random(seed)
    return [(seed * 1000 + i, " ".join(rng.choices(WORDS[lang], k=rng.choice([3, 40]))), lang)
            for i in range(count) for lang in [rng.choice(sorted(WORDS))]]


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    tagger = train(spark.createDataFrame([*rows(200, 1), (1, None, "en"), (2, "text", None)], schema), steps=120)
    assert tagger.languages == ["de", "en"]
    unseen = [*rows(200, 2), (1, None, "x"), (2, "", "x"), (3, "12 + 30!", "x"), (4, "the water " * 50_000, "en")]
    found = {r.doc_id: r for r in identify(spark.createDataFrame(unseen, schema), tagger).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    right = sum(found[number].lang_pred == lang for number, _, lang in unseen[:200])
    assert right >= 196
    assert all(0 <= r.score <= 1 for r in found.values())
    assert with_known_language(spark.createDataFrame(unseen, schema), tagger).count() == 201
    # Half of this text speaks for each language, so it fits neither.
    long = [(i, " ".join(WORDS[lang] * 9), lang) for i, lang in enumerate(WORDS)]
    least = least_probability(spark.createDataFrame(long, schema), tagger)
    mixed = spark.createDataFrame([*long, (9, " ".join(WORDS["en"] * 9 + WORDS["de"] * 8), None)], schema)
    assert sorted(r.doc_id for r in with_known_language(mixed, tagger, least=least).collect()) == [0, 1]


def test_without_labels_nothing_is_determined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert train(docs) is None
    assert identify(docs, None).first().lang_pred == "und"
    assert least_probability(docs, None) == 0
    assert with_known_language(docs, None).count() == 1


def test_gradients_match_differences():
    tagger = ByteTagger.initial(["a", "b"], units=3)
    for name in ("inputs", "states", "outputs", "bias"):
        setattr(tagger, name, getattr(tagger, name).astype(np.float64))
    window = np.random.default_rng(0).integers(1, 5, (6, 4))
    labels = np.array([0, 1, 1, 0])

    def loss():
        return -np.log(tagger.probabilities(window)[:, labels, np.arange(4)]).mean()

    for weights, slopes in zip((tagger.inputs, tagger.states, tagger.outputs, tagger.bias), tagger.gradients(window, labels)):
        place = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        before = weights[place]
        weights[place] = before + 1e-3
        high = loss()
        weights[place] = before - 1e-3
        low = loss()
        weights[place] = before
        assert abs((high - low) / 2e-3 - slopes[place]) < 1e-3
