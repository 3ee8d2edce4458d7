"""A Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it is part of it.

The leaves of each tree are cut into aligned parts of equal size, which fold
their leaves on their own.  Then the parts of a tree exchange their digests like
a butterfly: in every round groups of ``FANOUT`` neighbouring subtrees swap their
digests, part by part, and every part hashes the node above them for itself.
After the last round each part holds the digests of the tree and all that its
own leaves need for their proofs, so nothing has to be handed down again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.llm.tables import stored
from panelworks.operators.ordering import with_positions

FANOUT = 8
#: Levels of a tree that one part folds on its own.
PART_LEVELS = 3
_STEP = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; any other than the manifest's means that the row has changed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, from the leaf's level up."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _around(nodes: str, place: str) -> str:
    """The digests before and after a node in its run of ``FANOUT``."""
    own = f"cast(({place}) % {FANOUT} AS int)"
    start = f"cast(({place}) AS int) - {own}"
    return (f"named_struct('before', array_join(slice({nodes}, {start} + 1, {own}), ''), "
            f"'after', array_join(slice({nodes}, {start} + {own} + 2, {FANOUT} - 1 - {own}), ''))")


def exchange(parts: DataFrame) -> DataFrame:
    """Join the parts of every tree: ``(tree, part, node, proof)`` with the tree's root as ``node``.

    ``parts(tree, part, parts, node)`` numbers the ``parts`` of a tree from 0.  In
    round ``r`` a part stands for its subtree of ``FANOUT**r`` parts and sends the
    subtree's digest to the parts in the same place of the neighbouring subtrees.
    A last subtree with fewer parts serves the places that it lacks in turn.
    """
    most = parts.agg(F.max("parts")).first()[0] or 0
    nodes = parts.select("tree", "part", "parts", "node", F.expr(f"cast(array() AS {_STEP})").alias("proof"))
    span = 1
    while span < most:
        own = f"(part % {span}L)"
        group = f"(part - part % {span * FANOUT}L)"
        there = f"least({span}L, parts - (part - {own}))"
        to = (f"IF(parts <= {span}L, array(part), flatten(transform(sequence(0L, {FANOUT - 1}L), i -> IF({group} + i * {span}L + {own} >= parts, "
              f"cast(array() AS array<bigint>), sequence({group} + i * {span}L + {own}, least({group} + (i + 1) * {span}L, parts) - 1, {there})))))")
        sent = nodes.withColumn("to", F.explode(F.expr(to))).select(
            "tree", "to", "parts", F.struct(F.expr(f"part div {span}L").alias("subtree"), "node").alias("sent"),
            F.when(F.col("to") == F.col("part"), F.col("proof")).alias("proof"))
        met = sent.groupBy("tree", F.col("to").alias("part"), "parts").agg(
            F.array_sort(F.collect_list("sent"))["node"].alias("nodes"), F.first("proof", ignorenulls=True).alias("proof"))
        joined = F.col("parts") > span
        nodes = met.select(
            "tree", "part", "parts", F.when(joined, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("nodes")[0]).alias("node"),
            F.when(joined, F.concat("proof", F.array(F.expr(_around("nodes", f"part div {span}L % {FANOUT}"))))).otherwise(F.col("proof")).alias("proof"))
        span *= FANOUT
    return nodes.drop("parts")


def _folded_parts(leaves: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parts of up to ``FANOUT**PART_LEVELS`` consecutive leaves, with their nodes by level and the digest of each part."""
    size = FANOUT**PART_LEVELS
    cut = leaves.select("tree", F.expr(f"(position - 1) div {size}").alias("part"), F.struct("position", "id", "leaf", *keep).alias("row"))
    parts = cut.groupBy("tree", "part").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    counts = leaves.groupBy(F.col("tree").alias("of")).agg(F.expr(f"(max(position) - 1) div {size} + 1").alias("parts"))
    parts = parts.join(counts, F.col("tree").eqNullSafe(F.col("of"))).drop("of").withColumn("level0", F.col("rows")["leaf"])
    for level in range(PART_LEVELS):
        # A tree ends where one node is left; the parts of a larger tree are folded to the top.
        above = (f"transform(sequence(0, (size(level{level}) - 1) div {FANOUT}), "
                 f"i -> sha2(array_join(slice(level{level}, i * {FANOUT} + 1, {FANOUT}), ''), 256))")
        parts = parts.withColumn(f"level{level + 1}", F.expr(f"IF(parts = 1 AND size(level{level}) = 1, level{level}, {above})"))
    return parts.withColumn("node", F.col(f"level{PART_LEVELS}")[0]).drop(f"level{PART_LEVELS}")


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
                    tree_col: str = "lang", keep: Sequence[str] = ()) -> DataFrame:
    """``(id_col, leaf, subroot, root, proof)`` and the columns to ``keep``, one row per input row.

    The rows of each value of ``tree_col`` make up a tree in ascending order of
    ``id_col``; the roots of these trees, null first, make up the tree of ``root``.
    ``proof`` has for every level the digests before and after the row's own
    node, as one text each; see ``folded``.

    Null values are part of a row's digest and null ids come first.  Rows with
    equal ids are ordered by their digests, and every repeated row is a leaf.
    An empty table has an empty manifest.
    """
    kept = [f"keep{i}" for i in range(len(keep))]
    # Texts are read once; from here on only digests move.
    leaves = stored(docs.select(
        F.col(tree_col).cast("string").alias("tree"), F.col(id_col).alias("id"), row_digest(*[F.col(c) for c in columns]).alias("leaf"),
        *[F.col(column).alias(name) for column, name in zip(keep, kept)]), "leaves")
    placed = with_positions(leaves, [F.col("id").asc_nulls_first(), F.col("leaf"), *[F.col(name) for name in kept]], ["tree"], kind="long")
    parts = stored(_folded_parts(placed, kept), "parts")

    trees = stored(exchange(parts.select("tree", "part", "parts", "node")), "subtrees")
    roots = with_positions(trees.where("part = 0").select("tree", "node"), [F.col("tree").asc_nulls_first()], kind="long")
    roots = roots.select(F.lit(0).alias("all"), (F.col("position") - 1).alias("part"), "tree", F.col("node").alias("subroot"))
    tops = exchange(roots.select(F.col("all").alias("tree"), "part", F.lit(roots.count()).cast("long").alias("parts"), F.col("subroot").alias("node")))
    tops = roots.join(tops.select("part", F.col("node").alias("root"), F.col("proof").alias("top")), "part").select(
        F.col("tree").alias("top_of"), "subroot", "root", "top")
    upper = stored(trees.join(tops, F.col("tree").eqNullSafe(F.col("top_of"))).select(
        F.col("tree").alias("of"), F.col("part").alias("in"), "subroot", "root", F.concat("proof", "top").alias("upper")), "proofs")

    rows = parts.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
        "parts", *[f"level{i}" for i in range(PART_LEVELS)], "subroot", "root", "upper", F.posexplode("rows").alias("place", "row"))
    lower = [f"IF(parts = 1 AND size(level{i}) = 1, NULL, {_around(f'level{i}', f'place div {FANOUT**i}')})" for i in range(PART_LEVELS)]
    proof = F.expr(f"concat(filter(array({', '.join(lower)}), x -> x IS NOT NULL), upper)")
    return rows.select(F.col("row.id").alias(id_col), F.col("row.leaf").alias("leaf"), "subroot", "root", proof.alias("proof"),
                       *[F.col(f"row.{name}").alias(column) for name, column in zip(kept, keep)])
