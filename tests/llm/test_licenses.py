"""Licence scanning against plain searches for the same words."""

import random

from panelworks.llm.license_texts import LICENSE_TEXTS
from panelworks.llm.licenses import LicenseAutomaton, scan_licenses
from panelworks.llm.words import plain_words


def test_matching_statistics_equal_brute_force():
    rng = random.Random(2)
    templates = [" ".join(rng.choices("abc", k=12)) for _ in range(4)]
    automaton = LicenseAutomaton([(t, t) for t in templates], {"a b a": "x", "b a": "y", "c c": "z"})
    runs = {tuple(t.split()[i:j]) for t in [*templates, "a b a", "b a", "c c"] for i in range(12) for j in range(i + 1, 13)}
    words = rng.choices("abcd", k=3000)
    found = {place: length for place, length, _ in automaton.statistics([w.encode() for w in words])}
    for place in range(len(words)):
        longest = max((n for n in range(1, 13) if tuple(words[max(0, place + 1 - n) : place + 1]) in runs and n <= place + 1), default=0)
        assert found.get(place, 0) == longest
    places, _ = automaton.scan([w.encode() for w in words])
    assert sorted(places) == sorted((i, label) for phrase, label in (("a b a", "x"), ("b a", "y"), ("c c", "z"))
                                    for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


def test_the_best_fitting_of_similar_licences_is_reported():
    automaton = LicenseAutomaton([(text, label) for label, forms in LICENSE_TEXTS.items() for text in forms], {})
    notice = ("You can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
              "either version {} of the License, or (at your option) any later version. ")
    cases = {
        notice.format("Affero General Public License", 3): {"agpl-3"},
        notice.format("Lesser General Public License", 3): {"lgpl-3"},
        notice.format("General Public License", 2): {"gpl-2"},
        notice.format("Affero General Public License", 3) + "word " * 20 + notice.format("General Public License", 3): {"agpl-3", "gpl-3"},
        "licensed under the GNU General Public License": {"gpl"},
        "This text is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": {"cc-by-nd"},
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": {"cc-by-nc-sa"},
        "Licensed under CC BY-NC 4.0": {"cc-by-nc"}, "Licensed under CC BY 4.0": {"cc-by"}, "Licensed under CC0 1.0": {"cc0"},
    }
    for text, labels in cases.items():
        assert set(automaton.scan(plain_words(text.encode()))[1]) == labels, text
    for label, forms in LICENSE_TEXTS.items():
        for text in forms:
            assert set(automaton.scan(plain_words(text.encode()))[1]) == {label}, text


def test_licences_of_odd_and_long_texts(spark):
    rows = [(1, None), (2, ""), (3, "Under the MIT-License, CC BY NC"), (4, "word " * 60_000 + LICENSE_TEXTS["bsd"][0].replace("source", "code")),
            (5, "the license is to be of use in the software and this is under the terms")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [found[i].n_words for i in (1, 2)] == [0, 0]
    assert [(p.word, p.label) for p in found[3].phrases] == [(0, "mit"), (4, "cc-by-nc")]
    assert [s.label for s in found[4].spans] == ["bsd"] and found[4].spans[0].first_word == 60_000
    assert not found[5].phrases and not found[5].spans
