"""Near-duplicate documents by b-bit MinHash signatures.

A document is the set of its distinct five-word shingles.  Each set gets 128
minima under random permutations.  Groups of four minima are band keys: sets
that agree in a band are candidates.  Only the low four bits of each minimum
are kept as the packed signature, from which the similarity of a candidate
pair is estimated by counting equal places, corrected for places that agree by
chance.  Pairs that may reach the threshold are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.llm.components import components
from panelworks.llm.tables import stored
from panelworks.llm.words import WordCodes, scrambled, shingles, spaced_words, texts

SHINGLE = 5
BANDS = 32  # two sets of similarity 0.75 share no band with a probability of 5e-6
ROWS = 4
BITS = 4
PLACES = BANDS * ROWS
CHANCE = 1 / 2**BITS
HUB_ROUNDS = 3
#: Places of the longer signatures that tell similar sets of a large group apart.
LONG_PLACES = 1024

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 2**32, LONG_PLACES, dtype=np.uint32) | np.uint32(1))[:, None]
_OFFSETS = _random.integers(0, 2**32, LONG_PLACES, dtype=np.uint32)[:, None]


def minima(shingle_set: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The smallest value of the set under each permutation, in blocks that fit the cache."""
    folded = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(places, 2**32 - 1, np.uint32)
    block = 2**18 // places
    for start in range(0, len(folded), block):
        np.minimum(least, (folded[start : start + block] * _FACTORS[:places] + _OFFSETS[:places]).min(axis=1), out=least)
    return least


def lowest_estimate(threshold: int, places: int) -> float:
    """The estimate that a pair at the threshold passes: it lies over four standard errors below."""
    share = threshold / 100
    return share - 4.6 * (share * (1 - share) / places) ** 0.5


def packed_bits(least: np.ndarray) -> np.ndarray:
    """Low bits of the minima, bit by bit, in 64-bit words."""
    bits = (least[None, :] >> np.arange(BITS, dtype=np.uint32)[:, None]) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), axis=1).view(np.int64).ravel()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    salts = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        sizes, contents, signatures, bands = [], [], [], []
        for text in texts(batch.column(1)):
            found = np.unique(shingles(codes.of(spaced_words(text)), SHINGLE))
            sizes.append(len(found))
            if not len(found):
                contents.append(None), signatures.append(None), bands.append(None)
                continue
            contents.append(xxhash.xxh3_128_digest(found.tobytes()))
            least = minima(found)
            signatures.append(packed_bits(least))
            halves = scrambled(least.view(np.uint64).reshape(BANDS, ROWS // 2))
            bands.append(scrambled(halves[:, 0] * np.uint64(31) + halves[:, 1] + salts).view(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
             pa.array(signatures, longs), pa.array(bands, longs)],
            ["id", "n_shingles", "content", "signature", "bands"])


def _long_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        found = [packed_bits(minima(shingles(codes.of(spaced_words(text)), SHINGLE), LONG_PLACES)) for text in texts(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "long_signature"])


def _confirmed(threshold: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()

        def shingle_set(text):
            return np.unique(shingles(codes.of(spaced_words(text)), SHINGLE))

        for batch in batches:
            keep = []
            for left, right in zip(texts(batch.column(2)), texts(batch.column(3))):
                x, y = shingle_set(left), shingle_set(right)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= threshold * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _estimate(left: str, right: str, places: int = PLACES) -> F.Column:
    """Similarity of two packed signatures: equal places, less those expected by chance."""
    words = places // 64
    differing = None
    for word in range(words):
        unequal = None
        for bit in range(BITS):
            place = bit * words + word
            bits = F.col(left)[place].bitwiseXOR(F.col(right)[place])
            unequal = bits if unequal is None else unequal.bitwiseOR(bits)
        differing = F.bit_count(unequal) if differing is None else differing + F.bit_count(unequal)
    return (1 - differing / places - CHANCE) / (1 - CHANCE)


def _links(pairs: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """Those of the candidate ``pairs(a, b)`` whose full shingle sets reach the threshold."""
    return stored(
        pairs.join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(docs.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirmed(threshold), "a long, b long"),
        "confirmed")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 75) -> DataFrame:
    """Near-duplicate group of every document.

    Documents are linked when ``100 * |A and B| >= threshold * |A or B|`` for
    their sets of distinct five-word shingles (words between ASCII white space,
    A-Z lower-cased; a shorter text is one shingle).  Null and wordless texts
    have an empty set and are linked with nothing.

    Returns one row per input row: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true for that document
    only).  A row without an id forms its own group, has no ``component_id`` and
    is kept.  Other columns of ``docs`` are ignored.

    Equal sets are reduced to one before anything else.  Within a bucket every
    set is first compared with one hub only; after these rounds most sets of a
    large group are joined, and the remaining rounds compare just those pairs of
    a bucket that still lie in different components.  No pair is left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(docs.mapInArrow(
        _sketches, "id long, n_shingles long, content binary, signature array<long>, bands array<long>"), "sketches")
    # One document stands for all with the same set.
    groups = sketches.where("content is not null and id is not null").groupBy("content").agg(F.min("id").alias("first"))
    firsts = groups.select(F.col("first").alias("id"))
    sets = stored(sketches.join(firsts, "id", "left_semi").select("id", "signature", "bands"), "sets")
    entries = sets.select("id", F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    entries = stored(entries.join(shared.select("bucket"), "bucket", "left_semi"), "buckets")
    signatures = sets.select("id", "signature")
    lowest = lowest_estimate(threshold, PLACES)

    def alike(pairs: DataFrame) -> DataFrame:
        sides = pairs.join(signatures.toDF("a", "sign_a"), "a").join(signatures.toDF("b", "sign_b"), "b")
        return sides.where(_estimate("sign_a", "sign_b") >= lowest).select("a", "b")

    roots = None
    for turn in range(HUB_ROUNDS + 1):
        if roots is None:
            members = entries.withColumn("root", F.col("id"))
        else:
            members = entries.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
                "root", F.coalesce("root", "id"))
            # Buckets within one component have nothing left to link.
            open_ = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
            members = stored(members.join(open_.where("low < high").select("bucket"), "bucket", "left_semi"), "members")
        if turn < HUB_ROUNDS:
            place = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
            order = F.struct(place.alias("place"), "id", "root")
            hubs = members.groupBy("bucket").agg(F.min(order).alias("hub"))
            pairs = members.join(hubs, "bucket").where("root <> hub.root").select(
                F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).distinct()
            pairs = alike(pairs)
        else:
            pairs = _across(members, sets, docs, threshold)
        found = _links(pairs, docs, threshold)
        if roots is None:
            roots = components(found)
        elif not found.isEmpty():
            roots = components(roots.toDF("a", "b").unionByName(found))
    joined = groups.join(roots.withColumnRenamed("node", "first"), "first", "left").select(
        "content", F.coalesce("root", "first").alias("component_id"))
    return (
        sketches.select("id", "n_shingles", "content").join(joined, "content", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
                F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _across(members: DataFrame, sets: DataFrame, docs: DataFrame, threshold: int) -> DataFrame:
    """All promising pairs of a bucket that lie in different components.

    The bucket's largest component meets only the members outside it, so a large
    joined group costs one pass per outsider, not a pass per member.  Copies of
    one text that are not quite alike enough would pass the short signatures by
    the thousand; longer ones, made for these members only, sort most of them out.
    A pair that shares several buckets is made in the first of them alone.
    """
    counts = members.groupBy("bucket", "root").count()
    largest = counts.groupBy("bucket").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    open_docs = docs.join(members.select("id").distinct(), "id", "left_semi").select("id", "text")
    longer = stored(open_docs.mapInArrow(_long_signatures, "id long, long_signature array<long>").join(sets, "id"), "long_signatures")
    members = members.join(longer, "id").join(largest, "bucket")
    outside = members.where("root <> largest").select(
        "bucket", F.col("id").alias("a"), F.col("root").alias("root_a"), F.col("signature").alias("sign_a"), F.col("long_signature").alias("long_a"),
        F.col("bands").alias("bands_a"))
    inside = members.select(
        "bucket", F.col("id").alias("b"), F.col("root").alias("root_b"), F.col("signature").alias("sign_b"), F.col("long_signature").alias("long_b"),
        F.col("bands").alias("bands_b"),
        (F.col("root") == F.col("largest")).alias("is_largest"))
    met = (F.col("root_a") != F.col("root_b")) & (F.col("is_largest") | (F.col("a") > F.col("b")))
    alike = (_estimate("sign_a", "sign_b") >= lowest_estimate(threshold, PLACES)) & (
        _estimate("long_a", "long_b", LONG_PLACES) >= lowest_estimate(threshold, LONG_PLACES))
    first = F.col("bucket") == F.array_min(F.array_intersect("bands_a", "bands_b"))
    return outside.join(inside, "bucket").where(met & alike & first).select("a", "b")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns and rows without an id stay."""
    extra = stored(near_duplicates(docs, id_col, text_col).where("not kept").select(id_col), "dropped")
    return docs.join(extra, id_col, "left_anti").select(docs.columns)
