"""Nearest-station matching of airports by great-circle distance.

Spark has no spatial join, and comparing every airport with every station is
quadratic. Instead both sides become points on the unit sphere, bucketed into
cubes, and airports are equi-joined to the stations of the 27 cubes around them.

The exact match has cubes of many sizes: every level halves the cube side, and one
station stands for each cube. Each airport measures its distance to those of the
cubes close by at every level. The least distance bounds that of the nearest
station, so the 27 cubes of the finest level whose side is no shorter hold it, ties
included. An airport in a dense city thus searches a few streets and one on an
island an ocean, in the same pass. Only one just outside a crowded place meets many
stations. At the coarsest level all cubes are neighbours, so no radius limit applies.

The approximate match uses one cube size for the whole globe. A match closer than
the cube side is final; the other airports go to the next round with a larger one.

Results are stored as tables in the shared work folder, so a lost executor never
replays earlier work.

Ties (equal distance) go to the station with the least ``station_ord``, the
catalog line. Every airport row (``line_no``) gets its own match, so repeated
codes give repeated rows. No stations give no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.functions.geo import haversine_km, km_for_chord, unit_vector
from aerowx.session import job_folder

# Airports matched by one task of a round (each meets a few hundred candidate stations).
AIRPORTS_PER_TASK = 2_000
# Station rows below which the station side of a round is broadcast.
STATION_BROADCAST_ROWS = 2_000_000
# Relative margin on the acceptance radius that absorbs rounding of the vectors.
_EXACT_MARGIN = 1e-7
# The same for stations at the airport's own position.
_LEAST_CHORD = 1e-9
# Cube sides of the exact match run from 4 (the whole globe) to 4 / 2 ** 18 (about 100 m).
_LEVELS = 19
_OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
_AXES = ("_x", "_y", "_z")
# What the number of a cube grows by from one to the next along each axis.
_NEXT = (1 << 36, 1 << 18, 1)


def _with_vector(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_vector(F.col(lat), F.col(lon))
    return df.withColumns({"_x": x, "_y": y, "_z": z})


def _cells(s: float):
    return [F.floor(F.col(c) / F.lit(s)).cast("long") for c in ("_x", "_y", "_z")]


def _airport_partitions(spark, airport_count: int) -> int:
    """Enough partitions for the rounds' airport side, but no empty ones for a small catalog."""
    ceiling = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(ceiling, -(-airport_count // AIRPORTS_PER_TASK)))


def _start_chord(station_count: int) -> float:
    """A cube side of a few mean station spacings, so most airports finish in round one."""
    if station_count <= 0:
        return 2.5
    return min(2.5, max(1e-4, 4.0 * math.sqrt(4.0 * math.pi / station_count)))


def _grid_rounds(airports: DataFrame, stations: DataFrame, accept, growth: float) -> DataFrame:
    """Run the growing-cube rounds; ``accept(dist_col, s)`` decides when a match is final."""
    spark = airports.sparkSession
    folder = job_folder(spark, "nearest-station")

    st = _with_vector(stations, "s_lat", "s_lon").select(
        "station_ord", "station", "s_lat", "s_lon", "_x", "_y", "_z").persist()
    ap = _with_vector(airports, "a_lat", "a_lon").select(
        "line_no", "airport", "a_lat", "a_lon", "_x", "_y", "_z").persist()

    # One job counts both sides and fills both caches.
    sizes = (st.select(F.lit(1).alias("_s"), F.lit(0).alias("_a"))
             .unionByName(ap.select(F.lit(0).alias("_s"), F.lit(1).alias("_a")))
             .agg(F.sum("_s").alias("s"), F.sum("_a").alias("a")).first())
    n_stations, n_remaining = int(sizes["s"] or 0), int(sizes["a"] or 0)
    s = _start_chord(n_stations)
    # Airports are clustered by line_no up front, so the candidate pairs (made
    # next to them by a broadcast of the bounded station side) are reduced to
    # one match per airport without shuffling the pairs.
    small_stations = n_stations <= STATION_BROADCAST_ROWS
    remaining = ap.repartition(_airport_partitions(spark, n_remaining), "line_no")
    done: list[DataFrame] = []
    while True:
        final = s > 2.0
        cx, cy, cz = _cells(s)
        st_cells = st.select("station_ord", "station", "s_lat", "s_lon",
                             cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))
        offsets = F.explode(F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k)) for i, j, k in _OFFSETS]))
        ap_cells = (remaining
                    .select("line_no", "airport", "a_lat", "a_lon",
                            cx.alias("_cx"), cy.alias("_cy"), cz.alias("_cz"), offsets.alias("_o"))
                    .select("line_no", "airport", "a_lat", "a_lon",
                            (F.col("_cx") + F.col("_o")[0]).alias("cx"),
                            (F.col("_cy") + F.col("_o")[1]).alias("cy"),
                            (F.col("_cz") + F.col("_o")[2]).alias("cz")))
        pairs = ap_cells.join(F.broadcast(st_cells) if small_stations else st_cells, ["cx", "cy", "cz"])
        dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("s_lat"), F.col("s_lon"))
        best = (pairs
                .select("line_no", "airport", "a_lat", "a_lon",
                        F.struct(dist.alias("station_dist"), "station_ord", "station",
                                 "s_lat", "s_lon").alias("m"))
                .groupBy("line_no", "airport", "a_lat", "a_lon")
                .agg(F.min("m").alias("m"))
                .select("line_no", "airport", "a_lat", "a_lon", "m.station", "m.station_ord",
                        "m.s_lat", "m.s_lon", "m.station_dist"))
        ok = F.lit(True) if final else accept(F.col("station_dist"), s)
        path = f"{folder}/round={len(done)}"
        best.withColumn("_ok", ok).write.mode("overwrite").parquet(path)
        best = spark.read.parquet(path).where("_ok").drop("_ok")
        done.append(best)
        if final:
            break
        # Airports without any candidate are absent from the round's table,
        # so what is left is what was left minus what this round accepted.
        n_remaining -= best.count()
        if n_remaining == 0:
            break
        remaining = remaining.join(best.select("line_no"), "line_no", "left_anti")
        s *= growth
    st.unpersist()
    ap.unpersist()
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def _place(axis: str) -> Column:
    """A coordinate in cube sides of the row's ``level``."""
    return F.col(axis) * F.pow(F.lit(2.0), "level") / 4.0


def _cube() -> Column:
    """The cube of the row's ``level`` that holds its point, as one number; ``_NEXT`` leads to the cubes beside it."""
    code = F.col("level").cast("long")
    for axis in _AXES:
        code = code * (1 << 18) + F.floor(_place(axis)).cast("long") + (1 << 17)
    return code


def _and_beside(points: DataFrame, steps: list[Column]) -> DataFrame:
    """Each row once for every step, with its ``cube`` so far away."""
    return points.withColumn("_step", F.explode(F.array(*steps))).withColumn("cube", F.col("cube") + F.col("_step"))


def candidate_stations(airports: DataFrame, stations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every airport row beside the stations among which its nearest one is; columns as in ``nearest_station``."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level")
    hint = F.broadcast if stations.count() * _LEVELS <= STATION_BROADCAST_ROWS else lambda side: side
    st = _with_vector(stations, "s_lat", "s_lon").select("*", levels).withColumn("cube", _cube())
    ap = _with_vector(airports, "a_lat", "a_lon")
    position = [*by, "a_lat", "a_lon"]

    # The own cube and those beside its nearer faces hold every station within half a side.
    nearer = {f"_next{axis}": F.when(_place(axis) - F.floor(_place(axis)) < 0.5, -step).otherwise(step)
              for axis, step in zip(_AXES, _NEXT)}
    near = ap.select(*position, *_AXES, levels).withColumns({"cube": _cube(), **nearer})
    near = _and_beside(near, [sum((F.col(c) for c, o in zip(nearer, offset) if o), F.lit(0).cast("long"))
                              for offset in _OFFSETS if min(offset) >= 0])
    one_each = st.groupBy(*by, "cube").agg(F.min(F.struct(*_AXES)).alias("s"))
    chord = F.sqrt(sum(F.pow(F.col(axis) - F.col("s")[axis], 2) for axis in _AXES))
    bound = near.join(hint(one_each), [*by, "cube"]).groupBy(*position).agg(F.min(chord).alias("chord"))

    finest = F.floor(F.log2(4.0 / (F.col("chord") * (1.0 + _EXACT_MARGIN) + _LEAST_CHORD)))
    level = F.greatest(F.least(finest, F.lit(_LEVELS - 1)), F.lit(0))
    # The few bytes of the airports would otherwise go to one task, which would then measure all distances.
    tasks = _airport_partitions(airports.sparkSession, airports.count())
    bounded = ap.join(bound, position).repartition(tasks, *by, "line_no")
    searched = _and_beside(bounded.withColumn("level", level).withColumn("cube", _cube()),
                           [F.lit(sum(o * step for o, step in zip(offset, _NEXT))) for offset in _OFFSETS])
    return (searched.select(*by, "line_no", "airport", "a_lat", "a_lon", "cube")
            .join(hint(st.select(*by, "station_ord", "station", "s_lat", "s_lon", "cube")), [*by, "cube"]).drop("cube"))


def nearest_station(airports: DataFrame, stations: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The exact nearest station of every airport row.

    ``airports``: ``line_no, airport, a_lat, a_lon``; ``stations``:
    ``station_ord, station, s_lat, s_lon``. Returns ``line_no, airport, a_lat,
    a_lon, station, station_ord, s_lat, s_lon, station_dist`` (km). If both sides
    have columns ``by``, only rows that agree in them are matched.
    """
    path = job_folder(airports.sparkSession, "nearest-station")
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("s_lat"), F.col("s_lon"))
    keys = [*by, "line_no", "airport", "a_lat", "a_lon"]
    # Kept, so that the catalogs are parsed once and not for each use of a coordinate.
    airports, stations = airports.persist(), stations.persist()
    (candidate_stations(airports, stations, by)
     .groupBy(*keys).agg(F.min(F.struct(dist.alias("station_dist"), "station_ord", "station", "s_lat", "s_lon")).alias("m"))
     .select(*keys, "m.station", "m.station_ord", "m.s_lat", "m.s_lon", "m.station_dist")
     .write.mode("overwrite").parquet(path))
    airports.unpersist()
    stations.unpersist()
    return airports.sparkSession.read.parquet(path)


def approx_nearest_station(airports: DataFrame, stations: DataFrame, eps: float = 0.01,
                           floor_km: float = 1.0, growth: float = 4.0) -> DataFrame:
    """A station at most ``(1 + eps) * d_min + floor_km`` away from every airport row.

    A round accepts the nearest station seen if it is at most that much farther
    than the distance no unseen station can beat, so fewer airports need another
    round than for the exact match. The reported distance is the true one.
    """
    def accept(dist, s):
        return dist <= F.lit((1.0 + eps) * km_for_chord(s) * (1.0 - _EXACT_MARGIN) + floor_km)
    return _grid_rounds(airports, stations, accept, growth)
