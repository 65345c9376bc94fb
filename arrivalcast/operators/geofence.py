"""Geofence: which pings lie within a radius of a station, and exits and visits.

The distance join is written as an equi-join on a spatial grid.  Positions
are placed on a sphere and space is cut into cubes as wide as the radius;
each station version is copied to its cube and the 26 around it, so every
ping within the radius of a station shares a cube with one of the copies.
The station side is tiny and broadcast after a size check, so pings are never
shuffled for the join; the exact haversine test then runs on the few pairs
that share a cube.  Station versions are matched to the ping's moment, so a
station moved, renamed or deleted later does not change earlier hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, cube_cell, haversine_m
from ..functions.timefn import millis_between
from ..session import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from .sequence import day_bucket, neighbours

FENCE_RADIUS_M = 50.0

HIT_COLUMNS = ["ping_id", "vehicle_id", "route", "moment", "station_id", "meters"]

_NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def station_cells(stations: DataFrame, radius_m: float = FENCE_RADIUS_M) -> DataFrame:
    """Each station version copied to its cube and the 26 neighbouring cubes."""
    cx, cy, cz = cube_cell("lat", "lon", radius_m)
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz"))
                        for a, b, c in _NEIGHBOUR_OFFSETS])
    return (
        stations.select(
            "station_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"),
            "valid_from", "valid_to", cx.alias("_x"), cy.alias("_y"), cz.alias("_z"),
            F.explode(offsets).alias("_o"))
        .select("station_id", "s_lat", "s_lon", "valid_from", "valid_to",
                (F.col("_x") + F.col("_o.dx")).alias("cx"),
                (F.col("_y") + F.col("_o.dy")).alias("cy"),
                (F.col("_z") + F.col("_o.dz")).alias("cz"))
    )


def geofence_join(pings: DataFrame, stations: DataFrame, radius_m: float = FENCE_RADIUS_M,
                  time_col: str = "moment", broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  keep: list[str] | None = None) -> DataFrame:
    """Every (ping, station version) pair within ``radius_m`` metres, inclusive.

    ``stations`` holds versions with ``station_id, lat, lon, valid_from,
    valid_to``; a version matches when ``valid_from <= time < valid_to`` (an
    open ``valid_to`` is null).  Distance is great-circle on a sphere of
    radius 6,371,000 m.  Returns the ping columns in ``keep`` (all by default)
    plus ``station_id``, ``meters`` and the station position ``s_lat, s_lon``.
    """
    cells = bounded_broadcast(station_cells(stations, radius_m), broadcast_rows)
    cx, cy, cz = cube_cell("lat", "lon", radius_m)
    p = pings.withColumns({"cx": cx, "cy": cy, "cz": cz})
    t = F.col(time_col)
    cond = ((p["cx"] == cells["cx"]) & (p["cy"] == cells["cy"]) & (p["cz"] == cells["cz"])
            & (cells["valid_from"] <= t)
            & (cells["valid_to"].isNull() | (t < cells["valid_to"])))
    joined = p.join(cells, cond, "inner")
    meters = haversine_m(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"), EARTH_RADIUS_M)
    cols = keep if keep is not None else pings.columns
    return (joined.select(*[p[c] for c in cols], cells["station_id"], cells["s_lat"], cells["s_lon"],
                          meters.alias("meters"))
            .where(F.col("meters") <= F.lit(radius_m)))


def geofence_hits(clean: DataFrame, stations: DataFrame, radius_m: float = FENCE_RADIUS_M) -> DataFrame:
    """Hits: each clean ping within the fence radius of a station present at its moment.

    A ping near two stations gives two rows; a dwelling vehicle gives a hit
    for every ping.  Clean pings are already one row per ``ping_id``.
    """
    return geofence_join(clean, stations, radius_m).select(*HIT_COLUMNS)


def _sequenced_hits(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits with their ping's place in the vehicle's (moment, ping_id) order.

    ``prev`` and ``next`` are the vehicle's adjacent clean pings; ``pos`` is
    the 1-based position.  Ping order is computed per vehicle and day.
    """
    track = clean.select("vehicle_id", "ping_id", "moment", day_bucket("moment").alias("_day"))
    seq = neighbours(track, ["vehicle_id"], "_day", ["moment", "ping_id"],
                     ["ping_id", "moment"], position="pos")
    seq = seq.select("vehicle_id", "ping_id", "pos",
                     F.col("prev.ping_id").alias("prev_ping_id"),
                     F.col("next.ping_id").alias("next_ping_id"),
                     F.col("next.moment").alias("next_moment"))
    return hits.join(seq, ["vehicle_id", "ping_id"], "inner")


def station_runs(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """Maximal runs of consecutive pings of a vehicle that all hit one station.

    A hit starts a run when the vehicle's previous ping did not hit that
    station, and ends one when the next ping does not.  The k-th start of a
    (vehicle, station) pairs with its k-th end.
    """
    sh = _sequenced_hits(clean, hits)
    pairs = hits.select(F.col("ping_id").alias("_pid"), F.col("station_id").alias("_sid"))
    starts = sh.join(pairs, (sh["prev_ping_id"] == pairs["_pid"]) & (sh["station_id"] == pairs["_sid"]),
                     "left_anti")
    ends = sh.join(pairs, (sh["next_ping_id"] == pairs["_pid"]) & (sh["station_id"] == pairs["_sid"]),
                   "left_anti")
    k = F.row_number().over(Window.partitionBy("vehicle_id", "station_id").orderBy("pos"))
    s = starts.select("vehicle_id", "station_id", k.alias("k"),
                      F.col("ping_id").alias("first_ping_id"), "route",
                      F.col("moment").alias("arrived"), F.col("pos").alias("first_pos"))
    e = ends.select("vehicle_id", "station_id", k.alias("k"),
                    F.col("ping_id").alias("last_ping_id"), F.col("moment").alias("departed"),
                    F.col("pos").alias("last_pos"), "next_ping_id", "next_moment")
    return s.join(e, ["vehicle_id", "station_id", "k"], "inner")


def station_visits(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """One row per visit: arrival, departure, ping count and dwell per vehicle and station."""
    r = station_runs(clean, hits)
    return r.select(
        "vehicle_id", "station_id", "first_ping_id", "route", "arrived", "departed",
        (F.col("last_pos") - F.col("first_pos") + 1).cast("long").alias("pings"),
        millis_between("arrived", "departed").alias("dwell_ms"),
    )


def geofence_exits(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """The ping at which a vehicle has left a station's range.

    One row per ping p and station s where p's previous ping hit s and p does
    not; a vehicle whose last ping is still in range gives no exit.
    """
    r = station_runs(clean, hits)
    return (r.where(F.col("next_ping_id").isNotNull())
             .select("vehicle_id", F.col("next_ping_id").alias("ping_id"),
                     F.col("next_moment").alias("moment"), "station_id"))
