"""Near-duplicate groups against a brute-force comparison of all shingle sets."""

import random

from panelworks.llm.components import components
from panelworks.llm.near_duplicates import near_duplicates, without_near_duplicates

ODD = [(900, None, "x"), (901, "", "x"), (902, " \t\n", "x"), (903, "one two", "x"), (904, "ONE\ttwo", None), (905, "one two three", "x")]


def edited(words, places):
    return [f"new{i}" if i in places else w for i, w in enumerate(words)]


def documents():
    rng = random.Random(4)
    rows = list(ODD)
    for group in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 200, 6000]))]
        for copy in range(6):
            places = {rng.randrange(len(words)) for _ in range(copy * len(words) // 100)}
            rows.append((group * 10 + copy, " ".join(edited(words, places)), "s"))
    return rows


def expected(rows):
    sets = {}
    for number, text, _ in rows:
        words = (text or "").lower().split()
        sets[number] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {number: number for number in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return {number: (len(sets[number]), root[number], root[number] == number) for number in sets}


def test_groups_equal_brute_force(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, content string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == expected(rows)


def test_filter_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, "a b", "p"), (2, "A b", "q"), (None, "a b", "r"), (3, None, "s")], "doc_id long, text string, root string")
    assert sorted(r.root for r in without_near_duplicates(docs).collect()) == ["p", "r", "s"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}}
