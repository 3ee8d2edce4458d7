"""Positions and competition ranks over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the full sort key instead (Spark samples
the key to pick the ranges, so a large tie is split across tasks by the
tie-breaking columns), sorted within each range and written once to the
checkpoint folder, which fixes which rows each partition holds even if an
executor is lost.  A position is then the number of rows in earlier partitions
(a small table with one row per partition and group) plus the row's index
inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.session import checkpoint_dir


def with_positions(
    df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (), name: str = "position", kind: str = "int"
) -> DataFrame:
    """Add a 1-based ``name`` that numbers rows in ``order`` within each ``partition_by`` group.

    Its type is ``kind``; groups of 2**31 rows or more need ``long``.

    ``order`` must be a total order within a group (end it with a unique key).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    pid = F.spark_partition_id()
    tagged = ranged.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_row"),
    )
    group_cols = [F.col(c).alias(f"_g{i}") for i, c in enumerate(partition_by)]
    stats = tagged.groupBy(F.col("_pid").alias("_spid"), *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    gnames = [f"_g{i}" for i in range(len(partition_by))]
    # One row per (partition, group): this window is small whatever the data size.
    before = Window.partitionBy(*gnames).orderBy("_spid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cond = [tagged["_pid"] == stats["_spid"]] + [
        tagged[c].eqNullSafe(stats[g]) for c, g in zip(partition_by, gnames)
    ]
    joined = tagged.join(stats, cond, "inner")
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(kind)
    return joined.select(*df.columns, position.alias(name))


def with_competition_rank(
    df: DataFrame,
    score: str,
    partition_by: Sequence[str] = (),
    tie_key: str = "area_code",
    name: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Add ``name`` = 1 + number of rows of the group with a strictly better non-null score.

    Ties share a rank and the next rank skips (1, 1, 3); a NULL score has no rank.
    """
    order_score = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    pos = with_positions(df, [order_score, F.col(tie_key).asc()], partition_by, "_pos")
    # The first position of each distinct score is the rank shared by its ties.
    firsts = (
        pos.where(F.col(score).isNotNull())
        .groupBy(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(partition_by)], F.col(score).alias("_rs"))
        .agg(F.min("_pos").alias(name))
    )
    cond = [pos[score] == firsts["_rs"]] + [pos[c].eqNullSafe(firsts[f"_r{i}"]) for i, c in enumerate(partition_by)]
    joined = pos.join(firsts, cond, "left")
    return joined.select(*df.columns, F.col(name).cast("int").alias(name))
