"""Vehicle arrival prediction on Spark.

From vehicle position pings and a station changelog alone, the library
detects station arrivals with a geofence join, deduces which stations each
route serves, learns mean travel times from each geohash cell to each
station, predicts arrival times for every ping, and serves a per-station
arrivals board.  Every operator is a DataFrame function, so the same code
runs over stored history in batch and over live logs with Structured
Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
