"""stationlens: analytics for networks of sensor stations on Spark.

Cleaning and enrichment of time-stamped readings, station, line and hourly reports, a composite
pollution index with anomaly flags, network ranking and diffusion over the station graph,
next-reading forecasts with tree ensembles, and event-time window scoring of live feeds.
"""

__version__ = "0.1.0"
