"""Replacing personal data by made-up data of the same kind.

Every entity is mapped by a keyed permutation of all values of its kind, script
and format: letters become letters, digits digits, a card number stays valid, a
woman's name stays one.  A permutation cannot send two values to one, so equal
entities stay equal and distinct ones distinct over the whole corpus, without
any table of the values seen.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.names import GIVEN_NAMES, SALUTATIONS, TITLES

#: Characters that may stand for one another.
ALPHABETS = (
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿß",
    "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
#: The same for surnames, where vowels replace vowels and every letter has a partner; no letter stands twice.
NAME_ALPHABETS = (
    "aeiou", "bcdfghjklmnprstvwz", "qxy", "AEIOU", "BCDFGHJKLMNPRSTVWZ", "QXY",
    "áéíóúäöüèêàâ", "ãåæëìîïòôõøùûýÿāăąēęěīōőœūůű", "çñßćčďđğģķļłńņňřśşšťźżž",
    "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØÙÚÛÜÝĀĂĄĒĘĚĪİŌŐŒŪŮŰ", "ÇÐÑÞĆČĎĐĞĢĶĻŁŃŅŇŘŚŞŠŤŹŻŽ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "ёйщъь", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШ", "ЁЙЩЪЫЬ", "ђѓєѕіїјљњћќѝўџѐ", "ЂЃЄЅІЇЈЉЊЋЌЍЎЏЀ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "ΆΈΉΊΌΎΏ")
HEX = "0123456789abcdef"
ROUNDS = 6


class Permutation:
    """Keyed permutations of ranges of integers without fixed points (a Feistel network, walked until in range)."""

    def __init__(self, key: bytes):
        self.key = key

    def _mixed(self, value: int, size: int, kind: str, numbers: range) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for number in numbers:
                seed = b"%b|%b|%d|%d|%d" % (self.key, kind.encode(), size, number, right)
                left, right = right, left ^ (int.from_bytes(hashlib.shake_256(seed).digest(half // 8 + 1)) & mask)
            # Swapped halves make the network with reversed rounds its own inverse.
            value = right << half | left
            if value < size:
                return value

    def other(self, value: int, size: int, kind: str) -> int:
        """A different value of ``range(size)``; distinct values get distinct ones."""
        if size < 2:
            return value
        place = (self._mixed(value, size, kind, range(ROUNDS)) + 1) % size
        return self._mixed(place, size, kind, range(ROUNDS - 1, -1, -1))

    def spelled(self, text: str, kind: str, alphabets: tuple[str, ...] = ALPHABETS) -> str:
        """``text`` with every character replaced within its alphabet; others stay."""
        own = [next((a for a in alphabets if c in a), c) for c in text]
        value, size = 0, 1
        for c, alphabet in zip(text, own):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value = self.other(value, size, kind + "|" + "".join(a[0] for a in own))
        letters = []
        for alphabet in reversed(own):
            value, place = divmod(value, len(alphabet))
            letters.append(alphabet[place])
        return "".join(reversed(letters))


def luhn_digit(digits: str) -> str:
    """The digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, body: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in body + country) + '00') % 97:02d}"


def _refilled(form: str, symbols: str) -> str:
    """``symbols`` put in place of the letters and digits of ``form``."""
    rest = iter(symbols)
    return "".join(next(rest) if c.isalnum() else c for c in form)


_CARD = re.compile(r"4\d{12}(?:\d{3}){0,2}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}|35\d{14}|6(?:011|4[4-9]\d|5\d\d)\d{12}")


class Replacer:
    """Finds entities in a text and spells out their surrogates."""

    def __init__(self, key: bytes):
        self.permutation = Permutation(key)
        numbered = [
            ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", self._iban),
            ("credential", r"(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)", lambda x: x[:4] + self.permutation.spelled(x[4:], "key")),
            ("credential", r"(?i:password|passwd|pwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?(?=[^\s\"']*\d)([^\s\"']{8,})",
             lambda x: self.permutation.spelled(x, "secret", (HEX,) if set(x) <= set(HEX) else ALPHABETS)),
            ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", self._ip),
            ("phone", r"(?<![\w.+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)", self._phone),
            ("phone", r"(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}(?![\w-])", self._phone),
            # National forms: with a leading 0 (French, German, British), Spanish, Russian; others after a word for telephone.
            ("phone", r"(?<![\w.+/-])0[1-9](?:[ .-]?\d{2}){4}(?![\w-])", self._phone),
            ("phone", r"(?<![\w.+/-])(?:\(0\d{2,5}\) ?|0\d{2,5}(?: ?[/-] ?| ))\d{3,8}(?:[ -]\d{2,5}){0,3}(?![\w-])", self._phone),
            ("phone", r"(?<![\w.+/-])07\d{9}(?!\w)", self._phone),
            ("phone", r"(?<![\w.+/-])[6-9]\d{2}(?: \d{2}){3}(?![\w-]| \d)", self._phone),
            ("phone", r"(?<![\w.+/-])8[ -]?(?:\(\d{3,5}\)|\d{3})[ -]?\d{1,3}-\d{2}-\d{2}(?![\w-])", self._phone),
            ("phone", r"(?i:(?<!\w)(?:tel|tél|tlf|phone|telephone|téléphone|telefon|teléfono|móvil|mobile|mobil|handy|fax|тел|телефон)[.:]{0,2} ?)"
                      r"(\(?\d(?:[ ./()-]{0,2}\d){6,13})(?!\w)", self._phone),
            ("id_number", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", lambda x: self.permutation.spelled(x, "id_number")),
            ("card", r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", self._card),
        ]
        self.numbered = [(kind, re.compile(pattern), make) for kind, pattern, make in numbered]
        self.email = re.compile(r"(?<![\w.+%-])([\w.+%-]+)@((?:[\w-]+\.)+)([^\W\d_]{2,})")
        self.given = {name: (key, i) for key, names in GIVEN_NAMES.items() for i, name in enumerate(names)}
        capital = "[A-ZÀ-ÖØ-ÞĀĂĄĆČĎĐĒĘĚĞĢĪİĶĻŁŃŅŇŌŐŒŘŚŞŠŤŪŮŰŹŻŽЀ-ЯΆΈ-ΏΑ-Ω]"
        part = rf"{capital}[\w'’-]+"
        # What follows is only looked at, as it may begin a name itself.
        self.name = re.compile(rf"(?<![^\W_])({capital}\w+)(?=(?:-{capital}\w+)?(?: {capital}\.)? (?:(?:van|von|de|del|la|du|der|den) ){{0,2}}({part}))")
        self.titled = re.compile(rf"(?<![\w-])(?:{'|'.join(TITLES)})\.? (?:(?:{'|'.join(TITLES)})\.? )*({part}(?: {part})?)")
        self.greeted = re.compile(rf"(?<!\w)(?:{'|'.join(SALUTATIONS)}),? ({capital}\w+)(?=\s*[,!:.\n])")
        self.surrogate = lru_cache(100_000)(self._surrogate)

    def _surrogate(self, make: Callable[[str], str | None], value: str) -> str | None:
        return make(value)

    def _iban(self, value: str) -> str | None:
        plain = value.replace(" ", "")
        if iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        body = self.permutation.spelled(plain[4:], "iban" + plain[:2])
        return _refilled(value, plain[:2] + iban_check(plain[:2], body) + body)

    def _ip(self, value: str) -> str | None:
        parts = [int(part) for part in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permutation.other(int.from_bytes(bytes(parts)), 2**32, "ip").to_bytes(4)))

    def _phone(self, value: str) -> str:
        # The country code stays, and so does the digit that begins national numbers.
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d{1,2}|\(?0[1-9]?|8(?=[ -]?\(|[ -]\d{3}[ -]\d{1,3}-\d\d-)|", value)[0]
        return country + self.permutation.spelled(value[len(country) :], "phone" + country)

    def _card(self, value: str) -> str | None:
        digits = re.sub(r"\D", "", value)
        if not _CARD.fullmatch(digits) or luhn_digit(digits[:-1]) != digits[-1]:
            return None
        # The first four digits name the issuer.
        body = digits[:4] + self.permutation.spelled(digits[4:-1], "card" + digits[:4])
        return _refilled(value, body + luhn_digit(body))

    def _host(self, value: str) -> str:
        return self.permutation.spelled(value, "host")

    def _local(self, value: str) -> str:
        return self.permutation.spelled(value, "mailbox")

    def _given(self, value: str) -> str:
        key, place = self.given[value]
        return GIVEN_NAMES[key][self.permutation.other(place, len(GIVEN_NAMES[key]), "|".join(key))]

    def _family(self, value: str) -> str:
        # Cyrillic and Greek surnames show the gender in their ending.
        shown = len(value) > 3 and ("а" <= value[-1] <= "я" or "ά" <= value[-1] <= "ώ")
        stem, ending = (value[:-2], value[-2:]) if shown else (value, "")
        while True:
            stem = self.permutation.spelled(stem, "family", NAME_ALPHABETS)
            # Given names are surrogates of given names only, so going on until another one comes keeps people apart.
            if stem + ending not in self.given:
                return stem + ending

    def entities(self, text: str) -> list[tuple[int, int, str, str]]:
        """``(start, end, kind, surrogate)`` of all entities, in text order, without overlaps."""
        found = []
        if "@" in text:
            for m in self.email.finditer(text):
                host = self.surrogate(self._host, m[2])
                found.append((m.start(), m.end(), "email", f"{self.surrogate(self._local, m[1])}@{host}{m[3]}"))
        if re.search(r"\d", text):
            for kind, pattern, make in self.numbered:
                for m in pattern.finditer(text):
                    group = pattern.groups
                    if (value := self.surrogate(make, m[group])) is not None:
                        found.append((*m.span(group), kind, value))
        people = {}
        for m in self.name.finditer(text):
            if m[1] in self.given:
                people[m[1]] = self._given
                people.setdefault(m[2], self._given if m[2] in self.given else self._family)
        for m in self.titled.finditer(text):
            for name in m[1].split():
                if name not in TITLES:
                    people.setdefault(name, self._given if name in self.given else self._family)
        for m in self.greeted.finditer(text):
            if m[1] in self.given:
                people[m[1]] = self._given
        if people:  # later mentions by one part of the name get the same replacement
            for m in re.finditer(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(people, key=len, reverse=True))) + r")(?!\w)", text):
                found.append((*m.span(), "name", self.surrogate(people[m[0]], m[0])))
        kept, end = [], 0
        for entity in sorted(found, key=lambda e: (e[0], -e[1])):
            if entity[0] >= end:
                kept.append(entity)
                end = entity[1]
        return kept

    def replaced(self, text: str | None) -> tuple[str | None, list[dict[str, str]]]:
        """The text with surrogates, and their kinds and values."""
        if not text:
            return text, []
        parts, end, made = [], 0, []
        for start, stop, kind, value in self.entities(text):
            parts += [text[end:start], value]
            end = stop
            made.append({"kind": kind, "surrogate": value})
        return "".join([*parts, text[end:]]) if made else text, made


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text", made_col: str | None = "surrogates") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns and all rows stay.

    Replaced are e-mail addresses, phone, card, account and identity numbers, IP
    addresses, credentials and names of persons.  Texts without any, null and
    empty texts come back unchanged.  The same ``key`` gives the same surrogates
    in every run; without it they cannot be traced back.  ``made_col`` names an
    added column with the kind and value of each surrogate, null for none; a
    column of that name in ``docs`` is replaced.
    """
    if made_col:
        docs = docs.drop(made_col)
    schema = docs.schema
    place = docs.columns.index(text_col)
    made = pa.list_(pa.struct([("kind", pa.string()), ("surrogate", pa.string())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(key.encode())
        for batch in batches:
            results = [replacer.replaced(text) for text in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([text for text, _ in results], pa.string())
            names = list(batch.schema.names)
            if made_col:
                columns.append(pa.array([found for _, found in results], made))
                names.append(made_col)
            yield pa.RecordBatch.from_arrays(columns, names)

    if made_col:
        schema = docs.select("*", F.expr("cast(array() AS array<struct<kind:string,surrogate:string>>)").alias(made_col)).schema
        schema[made_col].nullable = True
    return docs.mapInArrow(replace, schema)
