"""The nearest resolved complaints of the same type, for every open complaint.

The map is cut into cells, small enough that none is crowded with resolved
complaints of a type, and a position is compared with those in its own and the
eight cells around it.  It is done once it has enough neighbours that are
nearer than anything outside these cells can be; the others go on with larger
cells.  Few positions are left for the last round, which takes the whole type.

Complaints at one position are compared once, and of the resolved ones there only
as many as can be among the nearest, so a busy address adds no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicstat.operators.analytics import address_key
from civicstat.operators.history import PLAIN_DECIMAL
from civicstat.scratch import stored

EARTH = 6_371_000.0
#: Size of the first cells in degrees, about 200 metres, where they are not crowded, and of the last ones.
FIRST, LAST = 0.002, 8.0
#: By how much cells grow or shrink; a lonely position then meets few others when it goes on with larger cells.
STEP = 4
#: Most resolved complaints of a type in one of the first cells.
CROWD = 16
#: About how many of the positions to compare, each once for every cell around it, go to one task.
SHARE = 50_000
PLACE = ("type_key", "lat", "lon")


def distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres, to the centimetre."""
    a, b, c, d = (F.radians(x) for x in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return F.round(2 * EARTH * F.asin(F.sqrt(F.least(F.lit(1.0), half))), 2)


def _placed(latest: DataFrame) -> DataFrame:
    degrees = lambda name: F.when(F.col(name).rlike(PLAIN_DECIMAL), F.col(name).try_cast("decimal(30,20)")).cast("double")
    rows = latest.select(
        "complaint_id", "resolution", address_key(F.col("complaint_type")).alias("type_key"),
        degrees("latitude").alias("lat"), degrees("longitude").alias("lon"),
    )
    # Adding zero turns a negative zero into zero, which is the same place.
    return rows.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).withColumns({n: F.col(n) + 0.0 for n in ("lat", "lon")})


def cell_sizes(resolved: DataFrame) -> list[float]:
    """Sizes of the cells to search, beginning with the largest ones that are not crowded.

    The busier the map, the smaller they are, so a position is compared with as
    many others in a large table as in a small one.
    """
    first = FIRST
    while first > 1e-6:
        cells = resolved.groupBy("type_key", F.floor(F.col("there_lat") / first), F.floor(F.col("there_lon") / first)).count()
        if (cells.agg(F.max("count")).first()[0] or 0) <= CROWD:
            break
        first /= STEP
    sizes = [first]
    while sizes[-1] < LAST:
        sizes.append(sizes[-1] * STEP)
    return sizes


def nearest_resolved_complaints(latest: DataFrame, nearest: int = 3) -> DataFrame:
    """``complaint_id, rank, resolved_id, distance_m, resolution``, for up to ``nearest`` resolved complaints each.

    ``latest`` has ``latitude`` and ``longitude`` as text; complaints without a
    usable position are left out.  Equal distances rank by the resolved one's id.
    """
    placed = stored(_placed(latest), "placed-complaints")
    by_id = Window.partitionBy(*PLACE).orderBy("complaint_id")
    resolved = stored(
        placed.where(F.col("resolution") != "").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= nearest).select(
            "type_key", F.col("lat").alias("there_lat"), F.col("lon").alias("there_lon"), F.col("complaint_id").alias("resolved_id"), "resolution"
        ),
        "resolved-places",
    )
    left = stored(placed.where(F.col("resolution") == "").select(*PLACE).distinct(), "open-places")

    by_distance = Window.partitionBy(*PLACE).orderBy("distance_m", "resolved_id")
    done = []
    for size in (*cell_sizes(resolved), None):
        here, there, keys = left, resolved, ["type_key"]
        if size:
            cell = lambda name, size=size: F.floor(F.col(name) / size)
            around = lambda name, size=size: F.explode(F.sequence(cell(name, size) - 1, cell(name, size) + 1))
            here = left.withColumn("row", around("lat")).withColumn("column", around("lon"))
            there = resolved.withColumns({"row": cell("there_lat"), "column": cell("there_lon")})
            keys += ["row", "column"]
        metres = distance(F.col("lat"), F.col("lon"), F.col("there_lat"), F.col("there_lon"))
        # Every position meets several others, so tasks are dealt by positions, not by the size of the tables.
        tasks = max(placed.sparkSession.sparkContext.defaultParallelism, left.count() * 9 // SHARE)
        here, there = here.repartition(tasks, *keys), there.repartition(tasks, *keys)
        found = (
            here.join(there.hint("merge"), keys).withColumn("distance_m", metres).withColumn("rank", F.row_number().over(by_distance))
            .where(F.col("rank") <= nearest).select(*PLACE, "rank", "resolved_id", "distance_m", "resolution")
        )
        if not size:
            done.append(found)
            break
        # Nothing outside the cells is nearer than this; cells do not go round the date line.
        reach = EARTH * F.asin(F.cos(F.radians("lat")) * F.sin(F.radians(F.lit(size)))) * 0.999 - 0.01
        sure = (F.max("rank") == nearest) & (F.max("distance_m") < reach) & (F.abs("lon") + 2 * size < 180)
        found = stored(found, "nearest-found")
        settled = stored(found.groupBy(*PLACE).agg(sure.alias("sure")).where("sure").select(*PLACE), "nearest-settled")
        done.append(found.join(settled, list(PLACE)))
        left = stored(left.join(settled, list(PLACE), "left_anti"), "open-places")
        if left.isEmpty():
            break

    every = done[0]
    for more in done[1:]:
        every = every.unionByName(more)
    return placed.where(F.col("resolution") == "").select("complaint_id", *PLACE).join(every, list(PLACE)).select(
        "complaint_id", "rank", "resolved_id", "distance_m", "resolution"
    )
