"""Each operator applied to its table of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import language
from panelworks.llm.decontamination import contaminated
from panelworks.llm.licenses import scan_licenses
from panelworks.llm.main_text import extract_main_text
from panelworks.llm.maxent import score_texts
from panelworks.llm.mixing import mixed_shares
from panelworks.llm.near_duplicates import near_duplicates
from panelworks.llm.neighbours import nearest
from panelworks.llm.packing import packed
from panelworks.llm.surrogates import with_surrogates
from panelworks.llm.tables import read, stored
from panelworks.llm.warc import archived, normalised, offset_index, read_records

#: Session setting with the secret key of the surrogates; set it to keep them untraceable.
SURROGATE_KEY_CONF = "spark.panelworks.surrogateKey"


def _fold(parts: int) -> F.Column:
    """Fold of a document by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group and survivor flag of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read(spark, folder, "documents")
    tagger = language.train(docs.where(_fold(4) != 2))
    found = language.identify(docs, tagger)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share they hold."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Declaring phrases and licence labels of every document."""
    found = scan_licenses(read(spark, folder, "documents"))
    stated, covered, words = F.col("phrases.label"), F.col("spans.label"), F.col("phrases.word")

    def listed(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        listed(stated).alias("base_labels"), listed(F.concat(stated, covered)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"))


def mixed_document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixed_shares(read(spark, folder, "documents"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with made-up data in place of personal data, and the surrogates used."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(docs, spark.conf.get(SURROGATE_KEY_CONF, "panelworks"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to whole-file gzip archives, made seekable, and read back record by record."""
    # The whole-file streams go straight to the normaliser; only the seekable archives are kept.
    members = stored(normalised(archived(read(spark, folder, "pages"))), "members")
    stored(offset_index(members), "offsets")
    return read_records(members).drop("url", "payload")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model; a fifth of them is held out of training."""
    docs = read(spark, folder, "documents")
    scores = score_texts(docs, docs.where(_fold(5) != 1))
    return scores.withColumn("held_out", _fold(5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1,024 tokens, with a checksum of each piece's token ids."""
    pieces = packed(read(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
