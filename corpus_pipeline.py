"""From raw documents to a training mix, in stages that are written and read again.

Each stage takes the documents that the one before it kept, as a DataFrame with
the columns of ``documents``, and returns what it keeps; the last one returns
the mix itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.llm import language
from panelworks.llm.decontamination import without_contaminated
from panelworks.llm.mixing import mixed_documents
from panelworks.llm.near_duplicates import without_near_duplicates
from panelworks.llm.queries import SURROGATE_KEY_CONF
from panelworks.llm.surrogates import with_surrogates
from panelworks.llm.tables import read, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in no language, by a tagger that learns from the language labels given."""
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    tagger = language.train(docs.where(~held_out))
    return language.with_known_language(docs, tagger, least=language.least_probability(docs.where(held_out), tagger))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_contaminated(docs, read(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put made-up data in place of personal data."""
    replaced = with_surrogates(docs, spark.conf.get(SURROGATE_KEY_CONF, "panelworks"), made_col=None)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of every source up to its target weight, dealt out to output shards."""
    return mixed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
