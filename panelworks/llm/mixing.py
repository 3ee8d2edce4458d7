"""Mixing the sources of a corpus to target weights, as DataFrame operations only.

Every source is cut into blocks by a hash of the document id, and gets as many
block tickets as its target needs: whole passes over all of its blocks, then a
random part of one more pass.  A splitting tree hands the tickets to the output
shards: at each node the tickets of all sources are parted in two halves by a
multivariate hypergeometric draw, which is what shuffling all tickets together
would give.  A shard takes its share of each source's randomly ordered tickets
and orders its documents randomly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.llm.tables import stored
from panelworks.operators.ordering import with_positions

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
#: Blocks of a source. Only the number of documents in a block grows with the corpus.
BLOCKS = 4096
SHARDS = 64
#: Random orders in which the blocks of a source are tried.
ORDERS = 12

# One draw of a hypergeometric variable: `n` tickets are taken out of `total`, `k` of which are of the source.
# Values are visited from the most likely one upwards, then downwards, until their summed odds pass a random share of
# the sum of all; beyond 40 standard deviations the odds are zero in double precision.
_REACH = "cast(40 * sqrt(cast(n AS double) * k / total * (total - k) / total) + 40 AS bigint)"
_MODE = "cast(floor((n + 1D) * (k + 1D) / (total + 2D)) AS bigint)"
_UP = "least(n, k, mode + reach) - mode"
_DOWN = "mode - greatest(0L, n - (total - k), mode - reach)"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, evaluated once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _walk(steps: str, odds: str, start: str) -> str:
    """Sum the odds along ``steps`` values; ``found`` is the step at which the sum first passes ``share``."""
    passed = "IF(w.found IS NULL AND w.sum + w.odds * {0} > share, i, w.found)".format(odds)
    return (f"aggregate(IF({steps} < 1, cast(array() AS array<bigint>), sequence(1L, {steps})), {start}, "
            f"(w, i) -> named_struct('odds', w.odds * {odds}, 'sum', w.sum + w.odds * {odds}, 'found', {passed}))")


def _hypergeometric(random: str) -> str:
    """SQL for a draw with ``total``, ``k`` and ``n`` in scope; ``random`` is uniform in [0, 1)."""
    rise = "((k - x + 1D) * (n - x + 1D) / (x * (total - k - n + x * 1D)))"
    up = rise.replace("x", "(mode + i)")
    down = "1D / " + rise.replace("x", "(mode - i + 1)")
    start = "named_struct('odds', 1D, 'sum', {0}, 'found', cast(NULL AS bigint))"
    everything = (f"{_walk('up', up, start.format('1D'))}.sum + {_walk('down', down, start.format('0D'))}.sum"
                  .replace("share", "cast('infinity' AS double)"))
    above = _walk("up", up, start.format("1D"))
    below = _walk("down", down, start.format("above.sum"))
    pick = f"IF(share < 1, mode, IF(above.found IS NOT NULL, mode + above.found, mode - coalesce({below}.found, 0L)))"
    body = _let("share", f"({random}) * ({everything})", _let("above", above, pick))
    body = _let("up", _UP, _let("down", _DOWN, body))
    return f"IF(n = 0 OR k = 0, 0L, IF(k = total, n, {_let('mode', f'least({_MODE}, n, k)', _let('reach', _REACH, body))}))"


def _uniform(*values: str) -> str:
    return f"shiftrightunsigned(xxhash64({', '.join(values)}), 11) / 9007199254740992D"


def split_tickets(root: DataFrame, levels: int, seed: int) -> DataFrame:
    """``(shard, counts)``: the tickets of each source that every one of ``2**levels`` shards gets.

    ``root`` has one row with ``counts``, the array of all tickets by source.
    """
    random = _uniform("node", "size(a.drawn)", f"{seed}")
    draw = _let("total", "a.total", _let("n", "a.left", _hypergeometric(random)))
    drawn = (
        "aggregate(counts, named_struct('total', tickets, 'left', tickets div 2, 'drawn', cast(array() AS array<bigint>)), "
        f"(a, k) -> {_let('x', draw, '''named_struct('total', a.total - k, 'left', a.left - x, 'drawn', array_append(a.drawn, x))''')}"
        ").drawn")
    nodes = root.select(F.lit(1).cast("long").alias("node"), "counts")
    for _ in range(levels):
        nodes = (
            nodes.withColumn("tickets", F.expr("aggregate(counts, 0L, (a, x) -> a + x)"))
            .withColumn("drawn", F.expr(drawn))
            .select(F.explode(F.expr(
                "array(named_struct('node', 2 * node, 'counts', drawn), "
                "named_struct('node', 2 * node + 1, 'counts', zip_with(counts, drawn, (x, y) -> x - y)))")).alias("child"))
            .select("child.*"))
    return nodes.select((F.col("node") - 2**levels).alias("shard"), "counts")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(place, source, source_size, target)`` from ``sizes(source, source_size)``.

    The weights go to the sources in code point order, null last, and repeat.
    All targets together make up the size of all sources, but none passes
    ``MOST_PASSES`` times its source's size: what it would get beyond goes to
    the others by weight.
    """
    placed = with_positions(sizes, [F.col("source").asc_nulls_last()], name="place", kind="long").withColumn("place", F.col("place") - 1)
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighted = placed.withColumn("weight", table[(F.col("place") % len(weights)).cast("int")]).withColumn("cap", F.col("source_size") * float(MOST_PASSES))
    # What one unit of weight gets. Sources that are full below it leave more for the rest, so it rises until no other is full.
    unit, full = 0.0, -1
    while True:
        is_full = F.col("cap") < F.col("weight") * unit
        found = weighted.agg(
            F.count_if(is_full).alias("full"), F.sum("source_size").alias("all"), F.sum(F.when(is_full, F.col("cap")).otherwise(0.0)).alias("given"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("open")).first()
        if found.full == full or not found.open:
            break
        unit, full = (found.all - found.given) / found.open, found.full
    return weighted.select("place", "source", "source_size", F.least("cap", F.col("weight") * unit).alias("target"))


def _chosen_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Passes each block gets, so that every source ends near its target.

    Whole passes first.  Then blocks are taken in random order up to where the
    sum comes nearest to what is left; of several orders the best one counts.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    blocks = blocks.withColumn("passes", passes).withColumn("gap", F.col("target") - F.col("passes") * F.col("source_size"))
    tried = blocks.where("gap > 0 AND block_size > 0").select(
        "place", "block", "block_size", "gap", F.explode(F.sequence(F.lit(1), F.lit(ORDERS))).alias("order"))
    order = Window.partitionBy("place", "order").orderBy(F.xxhash64("block", "order", F.lit(seed)), "block")
    tried = tried.withColumn("turn", F.row_number().over(order)).withColumn("miss", F.abs(F.sum("block_size").over(order) - F.col("gap")))
    best = tried.groupBy("place").agg(F.min(F.struct("miss", "order", "turn")).alias("best"), F.first("gap").alias("alone"))
    best = best.where("best.miss < alone").select(F.col("place").alias("of"), "best.order", F.col("best.turn").alias("last"))
    # The same order again, now only the best one of each source.
    extra = blocks.where("gap > 0 AND block_size > 0").join(best, F.col("place") == F.col("of"))
    again = Window.partitionBy("place").orderBy(F.xxhash64("block", "order", F.lit(seed)), "block")
    extra = extra.withColumn("turn", F.row_number().over(again)).where("turn <= last").select(F.col("place").alias("of"), F.col("block").alias("in"), F.lit(1).alias("more"))
    joined = blocks.join(extra, (F.col("place") == F.col("of")) & (F.col("block") == F.col("in")), "left")
    return joined.withColumn("passes", F.col("passes") + F.coalesce("more", F.lit(0))).drop("gap", "of", "in", "more")


def _block(id_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(BLOCKS))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, shards: int = SHARDS, seed: int = 11) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix as three tables: documents, blocks and tickets.

    ``documents(id, source, size, block)`` has every input row;
    ``blocks(place, source, source_size, target, block, block_size, passes)`` says how often
    each block is taken; ``tickets(source, block, shard)`` has a row for every time.
    ``shards`` is a power of two.  The same rows always give the same mix.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        _block(id_col, seed).alias("block")), "sizes")
    cut = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "blocks")
    targets = stored(source_targets(cut.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights), "targets")
    same = cut["source"].eqNullSafe(targets["source"])
    blocks = stored(_chosen_blocks(cut.join(targets, same).drop(cut["source"]), seed), "chosen")

    each = blocks.select("place", "source", "block", F.explode(F.expr(
        "IF(passes < 1, cast(array() AS array<bigint>), sequence(1L, passes))")).alias("pass"))
    order = Window.partitionBy("place").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block", "pass")
    each = each.withColumn("turn", F.row_number().over(order))
    totals = blocks.groupBy("place").agg(F.sum("passes").alias("n"))
    root = totals.agg(F.expr("transform(array_sort(collect_list(named_struct('place', place, 'n', n))), x -> x.n)").alias("counts"))
    shares = split_tickets(root.where("size(counts) > 0"), shards.bit_length() - 1, seed).select(
        "shard", F.posexplode("counts").alias("place", "n"))
    upto = F.sum("n").over(Window.partitionBy("place").orderBy("shard"))
    ranges = shares.withColumn("last", upto).withColumn("first", F.col("last") - F.col("n")).where("n > 0")
    tickets = each.join(ranges, "place").where("turn > first AND turn <= last").select("source", "block", "shard")
    return sized, blocks, stored(tickets, "tickets")


def mixed_shares(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """What the mix takes of every document, one row per input row.

    ``(id_col, size, source_size, target, taken)``; ``taken`` counts words and
    repeats.  Null texts have size 0 and null sources are a source of their own.
    """
    sized, blocks, tickets = mixing_plan(docs, id_col, text_col, source_col, **options)
    handed_out = tickets.groupBy(F.col("source").alias("s"), F.col("block").alias("b")).agg(F.count("*").alias("times"))
    plan = stored(blocks.join(handed_out, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left").select(
        F.col("source").alias("of"), F.col("block").alias("in"), "source_size", "target", F.coalesce("times", F.lit(0)).alias("times")), "plan")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    seed: int = 11, **options) -> DataFrame:
    """The mix itself: all columns of ``docs``, a row for every time a document is taken, and its ``mix_shard``
    and ``mix_order``, a random order within the shard.  Columns of ``docs`` with these two names are replaced.

    Rows come in that order, in partitions of equal size, so files written from them hold shuffled shards."""
    _, _, tickets = mixing_plan(docs, id_col, text_col, source_col, seed=seed, **options)
    rows = docs.drop("mix_shard", "mix_order").select(F.struct("*").alias("doc"), F.col(source_col).alias("of"), _block(id_col, seed).alias("in"))
    taken = (rows.join(tickets, F.col("of").eqNullSafe(F.col("source")) & (F.col("in") == F.col("block")))
             .select("doc.*", F.col("shard").alias("mix_shard"), F.xxhash64(f"doc.{id_col}", "shard", F.lit(seed)).alias("mix_order")))
    return taken.repartitionByRange("mix_shard", "mix_order").sortWithinPartitions("mix_shard", "mix_order")
