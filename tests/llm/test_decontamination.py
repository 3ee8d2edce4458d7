"""Greedy string tiling and the documents found with it."""

import random

import numpy as np

from panelworks.llm.decontamination import compared_words, contaminated, tiles, without_contaminated


def brute_tiles(text, item, shortest):
    """Mark the longest common free run, again and again; returns the marked lengths."""
    free_text, free_item, found = [True] * len(text), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and free_text[i + n] and free_item[j + n]:
                    n += 1
                best = max(best, (n, i, j))
        if best[0] < shortest:
            return found
        found.append(best[0])
        for k in range(best[0]):
            free_text[best[1] + k] = free_item[best[2] + k] = False


def test_tiles_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        item = [rng.randrange(6) for _ in range(rng.randrange(3, 25))]
        text = [rng.randrange(6) for _ in range(8)] + item[len(item) // 2 :] + [9] + item[: len(item) // 2]
        found = tiles(np.array(text, np.uint64), np.array(item, np.uint64), 3)
        for i, j, n in found:
            assert text[i : i + n] == item[j : j + n]
        assert max([n for *_, n in found], default=0) == max(brute_tiles(text, item, 3), default=0)
        assert len({i + k for i, _, n in found for k in range(n)}) == sum(n for *_, n in found)


def test_case_and_punctuation_of_all_scripts_do_not_count(spark):
    items = {1: "河水在夜里上涨，到早晨已经淹到村庄低处的房屋。", 2: "L'été dernier, l'école d'Évreux n'était pas «ouverte» aux élèves - dit-on",
             3: "แม่น้ำสูงขึ้นในตอนกลางคืน", 4: "Где находится школа, в которой учился этот известный художник?"}
    copies = {1: "他说：河水在夜里上涨 到早晨，已经淹到村庄低处的房屋！", 2: "L’ÉTÉ DERNIER L’ÉCOLE D’ÉVREUX N’ÉTAIT PAS “OUVERTE” AUX ÉLÈVES — DIT-ON",
              3: "ว่า “แม่น้ำสูงขึ้น ในตอนกลางคืน”", 4: "«ГДЕ НАХОДИТСЯ ШКОЛА» — В КОТОРОЙ… УЧИЛСЯ ЭТОТ ИЗВЕСТНЫЙ ХУДОЖНИК", 5: "河水很清，村庄很小。"}
    found = contaminated(spark.createDataFrame([*copies.items()], "doc_id long, text string"),
                         spark.createDataFrame([*items.items()], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(i, i, 1.0) for i in items]
    assert compared_words("snake_case Ａ1 हिन्दी".encode()) == [w.encode() for w in ("snake", "case", "a1", "हिन्दी")]


def test_finds_whole_reordered_and_edited_items_only(spark):
    item = [f"q{i}" for i in range(40)]
    noise = [f"n{i}" for i in range(500)]
    docs = [
        (1, " ".join(noise + item + noise)), (2, " ".join(item[20:] + noise + item[:20])), (3, " ".join(noise)),
        (4, " ".join(noise + item[:15])), (5, ", ".join(item).upper()), (6, None), (7, ""), (None, " ".join(item)),
        (8, " ".join(item * 3000))]
    docs = spark.createDataFrame([(*row, "kept") for row in docs], "doc_id long, text string, item string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None), (None, " ".join(noise))], "item_id long, text string")
    found = {r.doc_id: r for r in contaminated(docs, items).collect()}
    assert sorted(found) == [1, 2, 5, 8]
    assert (found[2].n_tiles, found[2].covered_words, found[2].coverage) == (2, 40, 1.0)
    assert sorted(r.doc_id or 0 for r in without_contaminated(docs, items).collect()) == [0, 3, 4, 6, 7]
    assert contaminated(docs, items.limit(0)).count() == 0
