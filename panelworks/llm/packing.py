"""Packing documents into training sequences, every stretch of which holds the corpus's mix of sources.

The documents of a source stand in a queue.  Packing is deficit round-robin:
with every window of ``SEQUENCE`` tokens each source is owed its share of them,
and once it is owed ``TURN`` tokens it is served that many, in turn with the
others.  What it is owed beyond that is carried over to the next window.

The queues are cut into blocks that hold the same share of every source, so tasks
pack blocks independently.  A source's turns follow a grid over its whole queue:
the state of the round-robin at the start of a block, what each source is still
owed included, follows from the place in the queue, and nothing is lost or reset
between tasks.  Sequences run on from one block to the next.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelworks.llm.tables import stored

SEQUENCE = 1024
#: Tokens that a source is served at a time; documents are not cut finer than that, but for the ends of sequences and blocks.
TURN = 128
#: Tokens that are packed together in memory.
BLOCK = 2**18
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level tokenizers split texts before they merge bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LONG_SPACE = re.compile(r"\s{10000}")


class TokenWriter:
    """Token ids of texts as bytes.

    Byte-level tokenizers whose merges are ranked by their ids are run by
    tiktoken, which gives the same ids several times faster; all others, and
    texts with very long runs of white space, by tokenizers.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.ranked = ranked_encoding(json.loads(definition))

    def of(self, text: str) -> bytes:
        if self.ranked and not _LONG_SPACE.search(text):
            return self.ranked.encode_to_numpy(text, allowed_special="all").astype(self.kind).tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()


def ranked_encoding(rules: dict) -> tiktoken.Encoding | None:
    """The same encoding by ranks of byte strings, or None if ``rules`` are of another kind."""
    before, model = rules.get("pre_tokenizer") or {}, rules["model"]
    if rules.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        return None
    # Vocabularies of this kind write each byte as a visible character: itself if it is one, else the next one from 256 on.
    hidden = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
    byte_of = {chr(byte): byte for byte in set(range(256)) - set(hidden)} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in rules.get("added_tokens", [])}
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged) or len(ranks) != len(merged) + 256:
        return None
    return tiktoken.Encoding("ranked", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_queues(docs: DataFrame, definition: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source") -> DataFrame:
    """``(id, source, part, before, n, ids)``: the token ids of every text, followed by ``end_id``.

    ``before`` counts the tokens of the same source that precede the row in its ``part``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, part, queued = TokenWriter(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], writer.kind).tobytes()
        for batch in batches:
            ids = [writer.of(text or "") + end for text in batch.column(2).to_pylist()]
            sizes, before = [len(x) // writer.kind.itemsize for x in ids], []
            for source, size in zip(batch.column(1).to_pylist(), sizes):
                before.append(queued[source])
                queued[source] += size
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([part] * len(ids), pa.int32()),
                                   pa.array(before, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                                  ["id", "source", "part", "before", "n", "ids"])

    columns = [F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text")]
    return docs.select(*columns).mapInArrow(encode, "id long, source string, part int, before long, n long, ids binary")


def sequence_starts(first: int, last: int, total: int, size: int = SEQUENCE) -> tuple[np.ndarray, int]:
    """Starts of the sequences that meet tokens ``first`` to ``last`` of ``total``, and the number of the first of them.

    The tokens that do not fill a last sequence are cut into powers of two, so none needs padding.
    """
    full = total // size
    rest = total - full * size
    powers = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    tail = full * size + np.cumsum([0, *powers[:-1]])
    begin = min(first // size, full)
    starts = np.arange(begin, min(-(-last // size), full)) * size
    return np.concatenate([starts, tail if powers and last > full * size else tail[:0]]).astype(np.int64), begin


def pack_block(rows: pa.Table, total: int, sequence: int = SEQUENCE, turn: int = TURN) -> pa.Table:
    """Pieces of one block of the queues, each with its sequence and the offset in it."""
    def numbers(name: str) -> np.ndarray:
        return rows.column(name).to_numpy()

    sources = rows.column("source").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    order = np.lexsort((numbers("at"), sources))
    sources, sizes, at = sources[order], numbers("n")[order], numbers("at")[order]
    # All queues one after the other: `place` counts tokens in that order.
    places = np.cumsum(sizes) - sizes
    heads = np.flatnonzero(np.diff(sources, prepend=-1))
    queue_place, queue_at = places[heads], at[heads]
    queue_end = queue_at + np.diff(np.append(queue_place, sizes.sum()))
    lead, rate = numbers("lead")[order][heads], total / numbers("source_total")[order][heads]

    # The grid of turns; `lead` lets sources of equal size take their turns in different windows.
    firsts = (queue_at + lead) // turn + 1
    cuts = (queue_end - 1 + lead) // turn - firsts + 1
    owner = np.repeat(np.arange(len(heads)), cuts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    runs = np.sort(np.concatenate([queue_place, (firsts[owner] + step) * turn - lead[owner] - queue_at[owner] + queue_place[owner]]))
    ends = np.append(runs[1:], sizes.sum())
    queue = np.searchsorted(queue_place, runs, "right") - 1
    # A turn is served in the window by whose end the source is owed all of it.
    window = ((queue_at[queue] + ends - queue_place[queue]) * rate[queue]) // sequence
    served = np.lexsort((runs, window))
    lengths = (ends - runs)[served]
    begin = int(numbers("block_start")[0])
    goes_to = begin + np.cumsum(lengths) - lengths
    shift = np.empty(len(runs), np.int64)
    shift[served] = goes_to - runs[served]

    starts, first = sequence_starts(begin, begin + int(sizes.sum()), total, sequence)
    inside = starts[starts > begin]
    broken = inside - shift[served[np.searchsorted(goes_to, inside, "right") - 1]]
    turned = runs[np.diff(shift, prepend=shift[0] - 1) != 0]  # turns that follow each other stay in one piece
    pieces = np.unique(np.concatenate([places, turned, broken]))
    lengths = np.diff(np.append(pieces, sizes.sum()))
    row = np.searchsorted(places, pieces, "right") - 1
    target = pieces + shift[np.searchsorted(runs, pieces, "right") - 1]
    number = np.searchsorted(starts, target, "right") - 1

    kind = np.dtype("<u2" if rows.column("width")[0].as_py() == 2 else "<u4")
    ids = rows.column("ids").to_pylist()
    ids = np.frombuffer(b"".join([ids[i] for i in order]), kind).astype("<u4")
    offsets = np.append(pieces, sizes.sum()).astype(np.int32) * 4
    content = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.tobytes())])
    source_row = order[row]
    return pa.table({
        "id": rows.column("id").take(pa.array(source_row)), "start": numbers("skipped")[source_row] + pieces - places[row], "length": lengths,
        "doc_tokens": numbers("doc_tokens")[source_row], "sequence_id": first + number, "offset": target - starts[number], "ids": content})


def _running(blocks: DataFrame, group: int = 4096) -> DataFrame:
    """Add ``block_start``, the tokens in all blocks before; sums of groups of blocks first, so no task sees all blocks."""
    blocks = blocks.withColumn("group", F.expr(f"block div {group}"))
    before = (Window.unboundedPreceding, -1)
    groups = blocks.groupBy("group").agg(F.sum("tokens").alias("tokens")).select(
        "group", F.coalesce(F.sum("tokens").over(Window.orderBy("group").rowsBetween(*before)), F.lit(0)).alias("group_start"))
    inner = F.coalesce(F.sum("tokens").over(Window.partitionBy("group").orderBy("block").rowsBetween(*before)), F.lit(0))
    return blocks.withColumn("inner", inner).join(groups, "group").select("block", (F.col("group_start") + F.col("inner")).alias("block_start"))


def packed(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
           source_col: str = "source") -> DataFrame:
    """Pack all ``docs`` into sequences of at most ``SEQUENCE`` tokens, one row per piece of a document.

    ``(id_col, start, length, doc_tokens, sequence_id, offset, ids)``: ``length``
    tokens of the document from its token ``start`` on lie at ``offset`` of the
    sequence; ``ids`` holds them as little-endian unsigned 32-bit numbers.  Every
    token, ``end_id`` after each text included, lies in exactly one piece.  All
    sequences are full but the last few, whose sizes are powers of two.

    ``tokenizer`` is the path of a tokenizer definition, by default the one of
    ``TOKENIZER_DIR``.  Null and empty texts are their end alone; null sources
    are a source of their own; rows with equal or null ids are packed separately.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    queues = stored(token_queues(docs, definition, end_id, id_col, text_col, source_col), "tokens")
    width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 2**16 else 4

    per_source = Window.partitionBy("source")
    earlier = per_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(queues.groupBy("source", "part").agg(F.sum("n").alias("tokens")).select(
        F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"),
        F.sum("tokens").over(per_source).alias("source_total")), "queues")
    total = parts.where("part_start = 0").agg(F.coalesce(F.sum("source_total"), F.lit(0))).first()[0]
    blocks = max(1, total // BLOCK)

    # Block b holds the tokens from `source_total * b / blocks` on of every queue. The products may pass 64 bits.
    def ratio(left: str, right: str, more: int = 0, by: str = f"{blocks}") -> str:
        return f"((cast({left} AS decimal(19,0)) * cast({right} AS decimal(19,0)) + {more}) div {by})"

    last = ratio("{0}", f"{blocks}", -1, "source_total")
    segments = (
        queues.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        .withColumn("first", F.col("part_start") + F.col("before")).withColumn("end", F.col("first") + F.col("n"))
        .withColumn("block", F.explode(F.expr(f"sequence({last.format('first + 1')}, {last.format('end')})")))
        .withColumn("at", F.greatest("first", F.expr(ratio("source_total", "block"))))
        .withColumn("upto", F.least("end", F.expr(ratio("source_total", "block + 1")))).where("upto > at")
        .withColumn("skipped", F.col("at") - F.col("first")))
    starts = stored(_running(segments.groupBy("block").agg(F.sum(F.col("upto") - F.col("at")).alias("tokens"))), "blocks")
    rows = segments.select(
        "block", "id", "source", "source_total", F.pmod(F.xxhash64("source"), F.lit(TURN)).alias("lead"), "at", (F.col("upto") - F.col("at")).alias("n"),
        "skipped", F.col("n").alias("doc_tokens"), F.expr(f"substring(ids, cast(skipped * {width} + 1 AS int), cast((upto - at) * {width} AS int))").alias("ids"),
    ).join(starts, "block").withColumn("width", F.lit(width))
    pieces = rows.groupBy("block").applyInArrow(
        lambda block: pack_block(block, total),
        "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    return pieces.withColumnRenamed("id", id_col)
