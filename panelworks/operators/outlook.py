"""Areas that once stood where another one stands now, found by an exact search for the nearest position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelworks.session import checkpoint_dir
from panelworks.spec import DEFAULT_WINDOWS, PanelWindows

FINEST = 24


def _square(column: str, level: int, shift: int | Column = 0) -> Column:
    return (F.floor(F.col(column) * F.lit(float(2**level))) + shift).cast("long")


def _start_level(places: DataFrame, crowd: int) -> int:
    """The first level at which no square holds more than ``crowd`` places."""
    level = 0
    while level < FINEST:
        squares = places.groupBy(_square("x", level), _square("y", level)).count()
        if (squares.agg(F.max("count")).first()[0] or 0) <= crowd:
            break
        level += 2
    return level


def nearest_places(queries: DataFrame, places: DataFrame, crowd: int = 64) -> DataFrame:
    """For every query the nearest place of another owner: ``queries`` with a struct ``nearest`` (NULL if there is none).

    ``queries`` have the columns ``owner, x, y``, ``places`` also ``moment`` and
    a struct ``data``; x and y lie between 0 and 1.  Equal distances go to the
    smallest owner, then the earliest moment.

    The plane is cut into squares, small enough at first that none is crowded.
    Every query looks into its own square and the eight around it.  What it
    finds within one side is the nearest place of all; the other queries go on
    with squares of twice the side, at last with one that holds everything.
    """
    checkpoint_dir(queries.sparkSession)
    # Of places at one point only the first of two owners can ever be the answer.
    firsts = places.groupBy("x", "y", "owner").agg(F.min(F.struct("moment", "data")).alias("_f"))
    at_point = firsts.groupBy("x", "y").agg(F.min(F.struct("owner", "_f")).alias("_a"))
    second = firsts.join(at_point, ["x", "y"]).where(F.col("owner") != F.col("_a.owner")).groupBy("x", "y").agg(F.min(F.struct("owner", "_f")).alias("_a"))
    places = at_point.unionByName(second).select("x", "y", F.col("_a.owner").alias("_owner"), F.col("_a._f").alias("_f")).checkpoint(eager=True)

    around = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    distance = F.sqrt((F.col("x") - F.col("_px")) * (F.col("x") - F.col("_px")) + (F.col("y") - F.col("_py")) * (F.col("y") - F.col("_py")))
    waiting, done = queries.select("owner", "x", "y"), None
    for level in range(_start_level(places, crowd), -1, -1):
        squares = places.select(
            _square("x", level).alias("_sx"), _square("y", level).alias("_sy"), F.col("x").alias("_px"), F.col("y").alias("_py"), "_owner", "_f")
        asked = waiting.withColumn("_n", around).select(
            "owner", "x", "y", _square("x", level, F.col("_n.i")).alias("_sx"), _square("y", level, F.col("_n.j")).alias("_sy"))
        best = F.min(F.struct(
            distance.alias("distance"), F.col("_owner").alias("owner"), F.col("_f.moment").alias("moment"), F.col("_f.data").alias("data"))).alias("nearest")
        found = asked.join(squares, ["_sx", "_sy"]).where(F.col("owner") != F.col("_owner")).groupBy("owner").agg(best)
        step = waiting.join(found, "owner", "left").checkpoint(eager=True)
        sure = F.lit(True) if level == 0 else F.coalesce(F.col("nearest.distance") < 1 / 2**level, F.lit(False))
        settled = step.where(sure)
        done = settled if done is None else done.unionByName(settled)
        waiting = step.where(~sure).drop("nearest")
        if waiting.isEmpty():
            break
    return done


def area_outlook(index: DataFrame, windows: PanelWindows = DEFAULT_WINDOWS, years: int = 5) -> DataFrame:
    """Who stood at least ``years`` years ago where an area stands now, and how that one then moved.

    One row per non-benchmark area of the snapshot year.  Its twin is the
    nearest earlier position of another area that is also known ``years`` years
    later; ``outlook_gap`` is the area's risk gap if it moved like its twin.
    ``index`` is read several times and should be materialised.
    """
    placed = index.where(F.col("evi_main").isNotNull() & F.col("dri").isNotNull()).select(
        F.col("area_code").alias("owner"), "year", F.col("evi_main").alias("x"), F.col("dri").alias("y"))
    later = placed.select("owner", (F.col("year") - years).alias("year"), F.col("x").alias("_x"), F.col("y").alias("_y"))
    past = placed.where(F.col("year").between(windows.analysis_first, windows.snapshot_year - years)).join(later, ["owner", "year"])
    moved = F.struct((F.col("_x") - F.col("x")).alias("evi_change"), (F.col("_y") - F.col("y")).alias("dri_change"))
    areas = index.where((F.col("year") == windows.snapshot_year) & ~F.coalesce("is_benchmark", F.lit(False)))
    own = placed.where(F.col("year") == windows.snapshot_year).join(areas.select(F.col("area_code").alias("owner")), "owner", "left_semi")
    twins = nearest_places(own, past.select("owner", "x", "y", F.col("year").alias("moment"), moved.alias("data")))
    twins = twins.select(F.col("owner").alias("area_code"), "nearest")
    return areas.join(twins, "area_code", "left").select(
        "area_code", "area_name", "risk_gap", F.col("nearest.owner").alias("twin_area_code"), F.col("nearest.moment").alias("twin_year"),
        F.col("nearest.distance").alias("distance"), F.col("nearest.data.evi_change").alias("evi_change"), F.col("nearest.data.dri_change").alias("dri_change"),
        (F.col("risk_gap") + F.col("nearest.data.evi_change") - F.col("nearest.data.dri_change")).alias("outlook_gap"))
