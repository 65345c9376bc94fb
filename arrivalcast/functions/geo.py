"""Geometry as native Column expressions (no Python UDF).

Spark has no geohash or great-circle distance function, so both are spelled
out with arithmetic and bit operations that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6_371_000.0

# The standard geohash base-32 alphabet (digits, then letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cell_index(value: Column, low: float, high: float, bits: int) -> Column:
    """Index of the ``2**bits`` equal slices of [low, high] holding ``value``.

    Equal to repeated bisection where a value at or above a midpoint takes the
    upper half; ``high`` itself falls in the last slice.
    """
    n = 1 << bits
    idx = F.floor((value - F.lit(low)) / F.lit(high - low) * F.lit(float(n))).cast("long")
    clamped = F.least(F.greatest(idx, F.lit(0).cast("long")), F.lit(n - 1).cast("long"))
    # greatest/least skip nulls, so keep a null input null explicitly.
    return F.when(value.isNotNull(), clamped)


def _geohash_from_cells(x: Column, y: Column, precision: int) -> Column:
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2

    def bit(i: int) -> Column:
        # i counts from the most significant bit of the interleaved code;
        # even positions hold longitude bits.
        if i % 2 == 0:
            v, b = x, lon_bits - 1 - i // 2
        else:
            v, b = y, lat_bits - 1 - i // 2
        return F.shiftright(v, b).bitwiseAND(F.lit(1))

    chars = []
    for k in range(precision):
        digit = sum((F.shiftleft(bit(5 * k + m), 4 - m) for m in range(1, 5)), bit(5 * k) * 16)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (digit + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)


def _check_precision(precision: int) -> None:
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")


def geohash(lat, lon, precision: int = 7) -> Column:
    """Standard base-32 geohash of (lat, lon) with ``precision`` characters.

    Bits interleave starting with longitude; each bit halves the interval
    and is 1 at or above the midpoint.  Null when either input is null.
    On large inputs prefer :func:`with_geohash`, which computes the two cell
    indices once per row instead of once per bit.
    """
    _check_precision(precision)
    lat, lon = _col(lat), _col(lon)
    total = 5 * precision
    x = _cell_index(lon, -180.0, 180.0, (total + 1) // 2)
    y = _cell_index(lat, -90.0, 90.0, total // 2)
    return F.when(lat.isNotNull() & lon.isNotNull(), _geohash_from_cells(x, y, precision))


# SPREAD_BYTE[b] holds the 8 bits of b moved to the even bit positions of a
# 16-bit value (bit i goes to bit 2i), the building block of the Morton-code
# bit interleave.
SPREAD_BYTE = [sum(((b >> i) & 1) << (2 * i) for i in range(8)) for b in range(256)]


def _spread(v: Column) -> Column:
    """The low 24 bits of ``v`` moved to the even bit positions of a long.

    Three table lookups, each reading ``v`` once, so the expression stays
    small however the optimizer inlines it.
    """
    table = F.array(*[F.lit(x).cast("long") for x in SPREAD_BYTE])
    parts = []
    for k in range(3):
        byte = F.shiftright(v, 8 * k).bitwiseAND(F.lit(255)).cast("int")
        parts.append(F.shiftleft(F.element_at(table, byte + 1), 16 * k))
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2])


def with_geohash_code(df: DataFrame, lat: str = "lat", lon: str = "lon", out: str = "cell",
                      precision: int = 7) -> DataFrame:
    """Add the geohash cell of (lat, lon) as its ``5 * precision``-bit integer code.

    The code identifies the cell exactly as the text does, but grouping,
    shuffling and joining on a long is far cheaper than on a string; render
    the text with :func:`geohash_text` once rows have been aggregated.
    """
    _check_precision(precision)
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    if lon_bits > 24:
        raise ValueError("with_geohash_code supports up to 9 characters")
    staged = df.withColumns({"_gh_x": _cell_index(F.col(lon), -180.0, 180.0, lon_bits),
                             "_gh_y": _cell_index(F.col(lat), -90.0, 90.0, lat_bits)})
    x, y = _spread(F.col("_gh_x")), _spread(F.col("_gh_y"))
    # Longitude holds the most significant bit of the interleaved code.
    code = x.bitwiseOR(F.shiftleft(y, 1)) if total % 2 else F.shiftleft(x, 1).bitwiseOR(y)
    known = F.col("_gh_x").isNotNull() & F.col("_gh_y").isNotNull()
    return staged.withColumn(out, F.when(known, code)).drop("_gh_x", "_gh_y")


def geohash_text(code, precision: int = 7) -> Column:
    """The geohash text of a cell code made by :func:`with_geohash_code`."""
    _check_precision(precision)
    c = _col(code)
    chars = [F.substring(F.lit(GEOHASH_ALPHABET),
                         (F.shiftright(c, 5 * (precision - 1 - k)).bitwiseAND(F.lit(31)) + 1).cast("int"),
                         F.lit(1))
             for k in range(precision)]
    return F.when(c.isNotNull(), F.concat(*chars))


def with_geohash(df: DataFrame, lat: str = "lat", lon: str = "lon", out: str = "geohash",
                 precision: int = 7) -> DataFrame:
    """Add the geohash text of (lat, lon) as column ``out``."""
    if precision > 9:
        return df.withColumn(out, geohash(lat, lon, precision))
    code_col = f"_gh_code_{out}"
    return (with_geohash_code(df, lat, lon, code_col, precision)
            .withColumn(out, geohash_text(code_col, precision)).drop(code_col))


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres by the haversine formula."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def cube_cell(lat, lon, side_m: float, radius_m: float = EARTH_RADIUS_M) -> list[Column]:
    """Integer cube coordinates of a point on the sphere, cubes ``side_m`` wide.

    A chord is never longer than its arc, so two points whose great-circle
    distance is at most ``side_m`` lie in the same or in adjacent cubes along
    each axis.  This holds everywhere, the poles and the date line included,
    which is what makes the grid equi-join of the geofence exact.
    """
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    r = F.lit(radius_m)
    x = r * F.cos(phi) * F.cos(lam)
    y = r * F.cos(phi) * F.sin(lam)
    z = r * F.sin(phi)
    return [F.floor(c / F.lit(side_m)).cast("int") for c in (x, y, z)]


def segment_key(route, geohash_col, station) -> Column:
    """The model key as text: route, cell and station joined by '/', e.g. 66/9myhjbx/7."""
    return F.concat_ws("/", _col(route).cast("string"), _col(geohash_col),
                       _col(station).cast("string"))

