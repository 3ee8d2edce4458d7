"""Licence declarations in documents, found with a suffix automaton of licence wording.

The automaton holds every run of words of all templates.  A document is read
once, word by word, keeping the longest run that ends at the current word and
occurs in a template (the matching statistics).  Long runs of one template that
follow each other closely are chained into a span, and a licence is reported
when a span covers enough of its template.  Licences share much of their wording,
so words go to the template that fits them best: words skipped within a span
count against it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.license_texts import LICENSE_PHRASES, LICENSE_TEXTS
from panelworks.llm.words import plain_words, texts

SHORTEST_RUN = 3
WIDEST_GAP = 12
COVERAGE = 0.75


class LicenseAutomaton:
    """Generalised suffix automaton over the words of ``templates`` (pairs of text and label) and ``phrases``."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> a place where the state's runs end in it
        self.labels = [label for _, label in templates]
        self.sizes = []
        phrase_words = [(plain_words(phrase.encode()), label) for phrase, label in phrases.items()]
        for number, words in enumerate([plain_words(text.encode()) for text, _ in templates] + [w for w, _ in phrase_words]):
            last = 0
            for place, word in enumerate(words):
                last = self._extended(last, word)
                if number < len(templates):
                    self.ends[last].setdefault(number, place)
            if number < len(templates):
                self.sizes.append(len(words))
        order = sorted(range(1, len(self.next)), key=self.longest.__getitem__)
        for state in reversed(order):  # a run ends wherever a longer run with that ending ends
            for number, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, place)
        self.phrases: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        own: dict[int, list[tuple[int, str]]] = {}
        for words, label in phrase_words:
            state = 0
            for word in words:
                state = self.next[state][word]
            own.setdefault(state, []).append((len(words), label))
        for state in order:
            self.phrases[state] = (*self.phrases[self.link[state]], *own.get(state, ()))

    def _state(self, moves: dict[bytes, int], longest: int, link: int) -> int:
        self.next.append(moves), self.longest.append(longest), self.link.append(link), self.ends.append({})
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state holding exactly the runs of ``parent`` with ``word`` added, made apart if needed."""
        state = self.next[parent][word]
        if self.longest[state] == self.longest[parent] + 1:
            return state
        copy = self._state(dict(self.next[state]), self.longest[parent] + 1, self.link[state])
        self.link[state] = copy
        while parent >= 0 and self.next[parent].get(word) == state:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extended(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._state({}, self.longest[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(place, length, state)`` for every word at which some run of the templates ends."""
        known, moves, link, longest = self.next[0], self.next, self.link, self.longest
        state = length = 0
        for place, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in moves[state]:
                state = link[state]
                length = longest[state]
            state = moves[state][word]
            length += 1
            yield place, length, state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, tuple[float, int, int]]]:
        """Places of the phrases, and per licence its best covered span ``(coverage, first word, last word)``."""
        places, chains, fitting = [], {}, {}

        def chained(place: int, length: int, state: int) -> None:
            for number, end in self.ends[state].items():
                start = end - length + 1
                last, reached, covered, words = chains.get(number, (-WIDEST_GAP - 2, 0, 0, ()))
                if place - length - last > WIDEST_GAP or start <= reached:
                    covered, words = 0, ()
                words = (*words, *range(max(place - length, last if words else -1) + 1, place + 1))
                chains[number] = place, end, covered + length, words
                share = min(1.0, (covered + length) / self.sizes[number])
                if share >= COVERAGE:
                    fit = 2 * len(words) - (place + 1 - words[0])  # covered words less skipped ones
                    key = number, words[0]
                    fitting[key] = max(fitting.get(key, (float("-inf"),)), (fit, share, words))

        before = (-2, 0, 0)
        for here in self.statistics(words):
            place, length, state = here
            # A run is complete when the next word does not lengthen it.
            if before[1] >= SHORTEST_RUN and (place != before[0] + 1 or length != before[1] + 1):
                chained(*before)
            for size, label in self.phrases[state]:
                if size <= length:
                    places.append((place - size + 1, label))
            before = here
        if before[1] >= SHORTEST_RUN:
            chained(*before)
        spans, taken = {}, set()
        for (number, _), (_, share, words) in sorted(fitting.items(), key=lambda x: (-x[1][0], -x[1][1], x[0])):
            if 2 * len(taken.intersection(words)) > len(words):
                continue
            taken.update(words)
            if share > spans.get(self.labels[number], (0,))[0]:
                spans[self.labels[number]] = share, words[0], words[-1]
        return places, spans


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] = LICENSE_TEXTS, phrases: dict[str, str] = LICENSE_PHRASES) -> DataFrame:
    """Licences that each document declares, one row per input row.

    ``phrases`` is an array of ``(word, label)`` for every place of a declaring
    phrase; ``spans`` an array of ``(label, coverage, first_word, last_word)``,
    the best covered template span of each licence.  Both are empty for null and
    empty texts.  ``n_words`` counts the text's words.
    """
    automaton = LicenseAutomaton([(text, label) for label, forms in templates.items() for text in forms], phrases)
    phrase = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()),
                               ("last_word", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, spans = [], [], []
            for text in texts(batch.column(1)):
                words = plain_words(text)
                sizes.append(len(words))
                found, covered = automaton.scan(words)
                places.append([{"word": word, "label": label} for word, label in sorted(found)])
                spans.append([{"label": label, "coverage": share, "first_word": first, "last_word": last}
                              for label, (share, first, last) in sorted(covered.items())])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, phrase),
                                   pa.array(spans, span)], ["id", "n_words", "phrases", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(scan, "id long, n_words long, phrases array<struct<word:long,label:string>>, "
                              "spans array<struct<label:string,coverage:double,first_word:long,last_word:long>>")
            .withColumnRenamed("id", id_col))
