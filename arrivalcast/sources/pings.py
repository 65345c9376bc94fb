"""Vehicle position pings: cleaning, deduplication and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefn import utc_date

PING_COLUMNS = ["ping_id", "vehicle_id", "route", "name", "moment", "lat", "lon", "ingest_ts"]


def ping_problem() -> F.Column:
    """Why a ping cannot be used, or null when it is clean."""
    return (
        F.when(F.col("vehicle_id").isNull(), F.lit("missing vehicle_id"))
        .when(F.col("route").isNull(), F.lit("missing route"))
        .when(F.col("moment").isNull(), F.lit("missing moment"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing position"))
        .when(~F.col("lat").between(-90.0, 90.0), F.lit("latitude out of range"))
        .when(~F.col("lon").between(-180.0, 180.0), F.lit("longitude out of range"))
    )


def usable_pings(pings: DataFrame) -> DataFrame:
    """Pings that pass every check, with their UTC ``day``; copies are not removed."""
    return pings.where(ping_problem().isNull()).select(*PING_COLUMNS, utc_date("moment").alias("day"))


def clean_pings(pings: DataFrame) -> DataFrame:
    """Usable pings, each ``ping_id`` once, with the UTC ``day`` of ``moment``.

    Values are copied unchanged: ids and names are not trimmed or case-folded,
    (0, 0) positions and unknown routes are kept.  Filtering comes before the
    deduplicating shuffle so that rejected rows are never shuffled; redelivered
    records are exact copies, so keeping any one of them is exact.
    """
    return (
        pings.where(ping_problem().isNull())
        .dropDuplicates(["ping_id"])
        .select(*PING_COLUMNS, utc_date("moment").alias("day"))
    )


def ping_quarantine(pings: DataFrame) -> DataFrame:
    """Every distinct unusable ping with the reason it failed."""
    return (
        pings.withColumn("reason", ping_problem())
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["ping_id"])
        .select(*PING_COLUMNS, "reason")
    )
