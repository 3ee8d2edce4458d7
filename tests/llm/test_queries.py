"""The operators as applied to the tables of a folder."""

import os

import pytest

from panelworks.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus of a few documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        1: "This text is licensed under CC BY-NC-SA 4.0", 2: "under the MIT license, as is", 3: "½ ² Ⅷ 12", 4: None, 5: "",
        6: "plain words of an english text that says where it is from", 7: "ein deutscher Text, der nichts von einer Lizenz weiß"}
    rows = [(i, text, "de" if i == 7 else "en", "ab"[i % 2]) for i, text in texts.items()]
    rows += [(i, rows[5 + i % 2][1], rows[5 + i % 2][2], "a") for i in range(100, 160)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(os.path.join(path, "documents.parquet"))
    return path


def test_license_labels_include_the_stated_ones(spark, folder):
    found = {r.doc_id: r for r in queries.license_labels(spark, folder).collect()}
    assert (found[1].base_labels, found[1].labels) == ("cc-by-nc", "cc-by-nc,cc-by-nc-sa")
    assert (found[2].base_labels, found[2].first_word, found[2].last_word, found[2].n_base, found[2].score) == ("mit", 0, 0, 1, 1.0)
    assert [(found[i].labels, found[i].n_base, found[i].first_word) for i in (3, 4, 5, 6)] == [("", 0, None)] * 4
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found.values())


def test_texts_without_letters_have_no_language(spark, folder):
    found = {r.doc_id: r.lang_pred for r in queries.document_languages(spark, folder).collect()}
    assert [found[i] for i in (3, 4, 5)] == ["und"] * 3
    assert len(found) == 67 and "und" not in {found[6], found[7]}


def test_pieces_cover_all_documents(spark, folder):
    found = queries.packed_documents(spark, folder).collect()
    assert {r.doc_id for r in found if r.start == 0} == {*range(1, 8), *range(100, 160)}
    empty = next(r for r in found if r.doc_id == 4)
    assert (empty.length, empty.doc_tokens, empty.ids_crc32) == (1, 1, 0x2144DF1C)  # of four zero bytes


def test_near_duplicate_groups(spark, folder):
    found = {r.doc_id: r for r in queries.near_duplicate_groups(spark, folder).collect()}
    assert {found[i].component_id for i in range(100, 160)} == {6, 7} and found[6].kept and not found[100].kept
    assert (found[4].n_shingles, found[4].component_id) == (0, 4)
