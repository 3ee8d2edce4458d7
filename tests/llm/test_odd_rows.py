"""Every operator on nulls, repeated rows, empty tables and columns whose names clash with its own."""

import pytest
from pyspark.sql import functions as F

from panelworks.llm import language
from panelworks.llm.decontamination import contaminated, without_contaminated
from panelworks.llm.licenses import scan_licenses
from panelworks.llm.main_text import extract_main_text
from panelworks.llm.maxent import score_texts
from panelworks.llm.mixing import mixed_documents, mixed_shares
from panelworks.llm.near_duplicates import near_duplicates, without_near_duplicates
from panelworks.llm.neighbours import nearest
from panelworks.llm.surrogates import with_surrogates
from panelworks.llm.warc import archived, normalised, read_records

#: Names that the operators use for columns of their own.
CLASHING = ["id", "item", "seeds", "root", "size", "block", "mix_shard", "mix_order", "_of", "_in", "place", "surrogates", "kept", "row", "rank", "archive"]
ROWS = [
    (1, "the same few words in a row", "en", "a"), (1, "the same few words in a row", "en", "a"),
    (2, None, None, None), (None, "a text without a number", "en", "b"), (3, "", "de", "b"), (4, "12 34", None, "a"),
    (5, "the same few words in a row", "de", None), (6, "ein ganz anderer Text mit Wörtern", "de", "")]


@pytest.fixture(scope="module")
def docs(spark):
    plain = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return plain.select("*", *[F.lit("extra").alias(name) for name in CLASHING])


OPERATORS = {
    "near_duplicates": near_duplicates,
    "languages": lambda docs: language.identify(docs, language.train(docs, steps=5)),
    "licences": scan_licenses,
    "mixed_shares": mixed_shares,
    "surrogates": lambda docs: with_surrogates(docs, "key"),
    "probabilities": lambda docs: score_texts(docs, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_row(docs, name):
    found = OPERATORS[name](docs)
    assert len(set(found.columns)) == len(found.columns)
    assert sorted(r.doc_id or 0 for r in found.collect()) == [0, 1, 1, 2, 3, 4, 5, 6]
    assert OPERATORS[name](docs.limit(0)).collect() == []


FILTERS = {
    "language": (lambda docs: language.with_known_language(docs, language.train(docs, steps=5)), [0, 1, 1, 5, 6]),
    "near_duplicates": (without_near_duplicates, [0, 1, 1, 2, 3, 4, 6]),
    "decontamination": (lambda docs: without_contaminated(docs, docs.where("doc_id = 1").select(F.col("doc_id").alias("item_id"), "text")), [0, 2, 3, 4, 6]),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_columns(docs, name):
    keep, expected = FILTERS[name]
    found = keep(docs)
    assert found.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in found.collect()) == expected
    assert keep(docs.limit(0)).collect() == []


def test_mix_replaces_columns_of_its_own_names(docs):
    mixed = mixed_documents(docs)
    assert sorted(mixed.columns) == sorted(docs.columns)
    assert dict(mixed.dtypes)["mix_shard"] == "bigint"
    assert {r.doc_id for r in mixed.collect()} <= {1, 2, 3, 4, 5, 6, None}
    assert mixed_documents(docs.limit(0)).collect() == []


def test_benchmark_items_with_clashing_columns(docs):
    items = docs.withColumn("item_id", F.col("doc_id"))
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 1), (1, 5), (5, 1), (5, 5), (6, 6)}


def test_pages(spark):
    page = "<html><body><nav><a href='/'>Home</a></nav><article><p>" + "Some words of the article, at length. " * 5 + "</p></article></body></html>"
    rows = [(1, "u", page), (2, None, page), (2, None, page), (3, "", None), (None, "u", page), (4, "line\nbreak", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1)).withColumn("payload", F.lit(2))
    texts = extract_main_text(pages)
    assert sorted((r.page_id or 0, len(r.text) > 0) for r in texts.collect()) == [(0, True), (1, True), (2, True), (2, True), (3, False), (4, False)]
    found = read_records(normalised(archived(pages))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found if r.page_id != 2) == [
        (0, "response", None), (1, "response", None), (3, "response", None), (4, "response", None)]
    assert [(r.record_type, r.refers_to) for r in found if r.page_id == 2] == [("revisit", 1)] * 2
    assert extract_main_text(pages.limit(0)).collect() == read_records(normalised(archived(pages.limit(0)))).collect() == []


def test_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]),
            (None, [1.0, 1.0]), (7, [-1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("x")).withColumn("rank", F.lit("y"))
    found = nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 2), (0, 3, 7)]
    assert nearest(vectors.limit(0), vectors.limit(0)).collect() == []
