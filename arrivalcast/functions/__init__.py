"""Column functions: geohash, distances, strict id parsing, time arithmetic."""

from .geo import (EARTH_RADIUS_M, GEOHASH_ALPHABET, cube_cell, geohash, haversine_m,
                  segment_key, with_geohash, with_geohash_code, geohash_text)
from .ids import (PLAIN_INTEGER, parse_int32, parse_int64, register_sql_functions,
                  string_to_int)
from .timefn import div_trunc, floor_seconds, millis_between, utc_date

__all__ = [
    "EARTH_RADIUS_M", "GEOHASH_ALPHABET", "cube_cell", "geohash", "haversine_m", "segment_key", "with_geohash", "with_geohash_code", "geohash_text",
    "PLAIN_INTEGER", "parse_int32", "parse_int64", "register_sql_functions", "string_to_int",
    "div_trunc", "floor_seconds", "millis_between", "utc_date",
]
